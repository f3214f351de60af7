"""Applicants turned into employees.  All names and addresses are made up."""

import datetime as dt
import json

from tessera.plans import onboarding
from tessera.sources.tables import read_table
from tests import fixtures
from tests.compare import assert_same


def _forms(spark, rows):
    """(form_id, day, payload fields, start_text) as applicants' forms."""
    return spark.createDataFrame(
        [(i, None, dt.datetime(2025, 1, day), json.dumps(fields), start) for i, day, fields, start in rows],
        "form_id bigint, employee_id bigint, submitted_at timestamp_ntz, payload string, start_text string")


def test_onboarding_matches_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(onboarding.applicant_onboarding(spark, folder), folder, onboarding.APPLICANT_ONBOARDING_SQL)


def test_the_first_acceptable_applicant_gets_the_address(spark):
    employees = fixtures.employees(spark, [{"employee_id": 7, "last_name": "Old", "email": "OLD@x.org", "salary": 100}])
    departments = spark.createDataFrame([(3, " Sales "), (2, "sales"), (9, "Other")], "department_id bigint, department_name string")
    who = lambda name, email, **more: {"name": name, "email": email, "dept": "SALES", **more}
    forms = _forms(spark, [
        (1, 3, who("Ann  de Vries", "a@x.org"), "1-2-2025"),
        (2, 2, who("Ann Other", "A@x.org", salary=500), "1-2-2025"),
        (3, 4, who("Late Ann", "A@X.org"), "1-2-2025"),
        (4, 1, who("Mono", "old@x.org"), "31-2-2025"),
        (5, 5, who("Bo Li", "b@x.org"), "1-2-2025"),
    ])
    rows = {r["form_id"]: r for r in onboarding.onboard(forms, employees, departments).collect()}
    assert {i: (r["employee_id"], r["failed_rules"]) for i, r in rows.items()} == {
        1: (8, []), 2: (None, ["salary_too_high"]), 3: (None, ["email_taken"]),
        4: (None, ["email_taken", "hire_date_missing", "last_name_missing"]), 5: (9, [])}
    assert (rows[1]["first_name"], rows[1]["last_name"], rows[1]["department_id"]) == ("Ann", "de Vries", 2)


def test_outputs_are_stored_and_a_second_run_accepts_nobody(spark, small_dir, scratch):
    out = f"{scratch}/onboarding"
    result = onboarding.applicant_onboarding(spark, small_dir, out)
    accepted = result.where("employee_id is not null").count()
    before, enlarged = read_table(spark, small_dir, "employees"), spark.read.parquet(f"{out}/employees")
    assert accepted > 0 and enlarged.count() == before.count() + accepted
    forms = read_table(spark, small_dir, "intake_forms")
    kept = spark.read.parquet(f"{out}/quarantine")
    assert kept.count() == result.count() - accepted
    assert kept.join(forms, ["form_id", "payload"], "left_anti").isEmpty()
    again = onboarding.onboard(forms, enlarged, read_table(spark, small_dir, "departments"))
    assert again.where("employee_id is not null").isEmpty()
