"""Archives, rankings, anniversaries and the monthly history of the workforce."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.changelog import apply_changes, partial_undo
from tessera.plans import changelog, marks, schema_changes, workforce
from tessera.sources.tables import read_table
from tests import fixtures
from tests.compare import assert_same

CASES = [
    (schema_changes.employee_archive, schema_changes.EMPLOYEE_ARCHIVE_SQL),
    (marks.term_rankings, marks.TERM_RANKINGS_SQL),
    (workforce.service_anniversaries, workforce.SERVICE_ANNIVERSARIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_workforce_of_each_month_equals_a_replay_up_to_its_end(spark, small_dir):
    base, log = read_table(spark, small_dir, "employees"), read_table(spark, small_dir, "emp_changes")
    survivors = partial_undo(log)
    rows = changelog.workforce_months(base, survivors).orderBy("month").collect()
    low, high = survivors.agg(F.min("op_ts"), F.max("op_ts")).first()
    assert (rows[0]["month"], rows[-1]["month"]) == (low.date().replace(day=1), high.date().replace(day=1))
    headcount = base.count()
    for row in rows:
        headcount += row["joined"] - row["departed"]
        assert row["headcount"] == headcount
    for row in (rows[0], rows[len(rows) // 2], rows[-1]):
        end = (row["month"] + dt.timedelta(days=32)).replace(day=1)
        then = apply_changes(base, survivors.where(F.col("op_ts") < F.lit(end).cast("timestamp_ntz")))
        assert tuple(then.agg(F.count(F.lit(1)), F.coalesce(F.sum("salary"), F.lit(0))).first()) == (row["headcount"], row["total_salary"])


def test_who_comes_and_goes_within_a_month_counts_in_neither(spark):
    staff = fixtures.employees(spark, [{"employee_id": 1, "last_name": "A", "salary": 40}])
    log = fixtures.change_log(spark, [
        (1, 1, "INSERT", None, 2, 10), (2, 1, "DELETE", None, 2, None), (3, 1, "UPDATE", None, 1, None), (40 * 86400, 1, "INSERT", None, 3, 5)])
    rows = [tuple(r) for r in changelog.workforce_months(staff, log).orderBy("month").collect()]
    assert rows == [(dt.date(2024, 1, 1), 1, 0, 0, 0), (dt.date(2024, 2, 1), 2, 1, 0, 5)]
