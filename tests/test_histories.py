"""Jobs that follow privileges, balances, salaries and teams over time or depth."""

import pytest
from pyspark.sql import functions as F
from tessera.operators.sequences import latest_before, running_sums
from tessera.plans import changelog
from tests import fixtures


def test_salary_periods_of_one_employee(spark):
    staff = fixtures.employees(spark, [{"employee_id": 1, "last_name": "A", "salary": 40}])
    log = fixtures.change_log(spark, [
        (1, 1, "INSERT", None, 1, 45), (2, 1, "UPDATE", None, 1, 50), (3, 1, "UPDATE", None, 1, 60), (4, 1, "DELETE", None, 1, None),
        (5, 1, "UPDATE", None, 1, 70), (6, 1, "INSERT", None, 1, None), (7, 1, "UPDATE", None, 2, 5), (8, 1, "UPDATE", None, None, 5)])
    rows = changelog.salary_periods(staff, log).orderBy("version").collect()
    assert [(r["version"], r["seq"], r["salary"] and int(r["salary"])) for r in rows] == [(1, 2, 50), (2, 3, 60), (3, 6, None)]
    assert [r["valid_to"] and r["valid_to"].second for r in rows] == [3, 4, None]


@pytest.mark.parametrize("ranges", [60, 9, 1, None])
def test_running_values_do_not_depend_on_the_ranges(spark, ranges):
    rows = [(None if i % 5 == 0 else i % 3, None if i == 8 else i * i, i if i % 4 == 0 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, at long, v long")
    sums = running_sums(df, ["k"], ["at"], {"s": F.col("v")}, ranges=ranges)
    both = latest_before(sums, ["k"], ["at"], F.col("v"), "last", ranges=ranges).collect()
    in_order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0))
    expected = set()
    for n, (k, at, v) in enumerate(in_order):
        earlier = [r[2] for r in in_order[:n] if r[0] == k and r[2] is not None]
        expected.add((k, at, v, sum(earlier) + (v or 0), earlier[-1] if earlier else None))
    assert {tuple(r) for r in both} == expected and len(both) == len(rows)
