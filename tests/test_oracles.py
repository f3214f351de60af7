"""Each job against its reference SQL run in DuckDB, on the small tables and on the
copy with NULLs, repeated rows and repeated keys."""

import pytest

from tessera.plans import hr_reports as hr
from tests.compare import assert_same

CASES = [
    ("dept_job_rollup", hr.dept_job_rollup, hr.DEPT_JOB_ROLLUP_SQL),
    ("dept_job_cube", hr.dept_job_cube, hr.DEPT_JOB_CUBE_SQL),
    ("dept_job_grouping_sets", hr.dept_job_grouping_sets, hr.DEPT_JOB_GROUPING_SETS_SQL),
    ("department_headcount", hr.department_headcount, hr.DEPARTMENT_HEADCOUNT_SQL),
    ("department_payroll", hr.department_payroll, hr.DEPARTMENT_PAYROLL_SQL),
    ("department_report", hr.department_report, hr.DEPARTMENT_REPORT_SQL),
    ("top_three_distinct_salaries", hr.top_three_distinct_salaries, hr.TOP_THREE_DISTINCT_SALARIES_SQL),
    ("top_earner_per_department", hr.top_earner_per_department, hr.TOP_EARNER_PER_DEPARTMENT_SQL),
    ("earliest_hires", hr.earliest_hires, hr.EARLIEST_HIRES_SQL),
    ("above_department_average", hr.above_department_average, hr.ABOVE_DEPARTMENT_AVERAGE_SQL),
    ("departments_above_company_average", hr.departments_above_company_average, hr.DEPARTMENTS_ABOVE_COMPANY_AVERAGE_SQL),
    ("salary_share", hr.salary_share, hr.SALARY_SHARE_SQL),
    ("top_salaries_with_ties", hr.top_salaries_with_ties, hr.TOP_SALARIES_WITH_TIES_SQL),
    ("top_departments_by_total", hr.top_departments_by_total, hr.TOP_DEPARTMENTS_BY_TOTAL_SQL),
    ("highest_paid_record", hr.highest_paid_record, hr.HIGHEST_PAID_RECORD_SQL),
    ("tenure_by_department", hr.tenure_by_department, hr.TENURE_BY_DEPARTMENT_SQL),
    ("all_commission_departments", hr.all_commission_departments, hr.ALL_COMMISSION_DEPARTMENTS_SQL),
    ("departments_without_staff", hr.departments_without_staff, hr.DEPARTMENTS_WITHOUT_STAFF_SQL),
    ("direct_report_counts", hr.direct_report_counts, hr.DIRECT_REPORT_COUNTS_SQL),
    ("join_reconcile", hr.join_reconcile, hr.JOIN_RECONCILE_SQL),
    ("manager_chain", hr.manager_chain, hr.MANAGER_CHAIN_SQL),
    ("manager_comparisons", hr.manager_comparisons, hr.MANAGER_COMPARISONS_SQL),
    ("employee_department_detail", hr.employee_department_detail, hr.EMPLOYEE_DEPARTMENT_DETAIL_SQL),
    ("it_department_staff", hr.it_department_staff, hr.IT_DEPARTMENT_STAFF_SQL),
    ("employee_search", hr.employee_search, hr.EMPLOYEE_SEARCH_SQL),
    ("job_titles", hr.job_titles, hr.JOB_TITLES_SQL),
    ("pay_bands", hr.pay_bands, hr.PAY_BANDS_SQL),
    ("payroll_net", hr.payroll_net, hr.PAYROLL_NET_SQL),
    ("payroll_bonus", hr.payroll_bonus, hr.PAYROLL_BONUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import row_changes as rc

ROW_CHANGE_CASES = [
    ("department_raise", rc.department_raise, rc.DEPARTMENT_RAISE_SQL),
    ("salary_to_department_average", rc.salary_to_department_average, rc.SALARY_TO_DEPARTMENT_AVERAGE_SQL),
    ("raise_below_average", rc.raise_below_average, rc.RAISE_BELOW_AVERAGE_SQL),
    ("guarded_update", rc.guarded_update, rc.GUARDED_UPDATE_SQL),
    ("delete_orphans", rc.delete_orphans, rc.DELETE_ORPHANS_SQL),
    ("delete_top_earners", rc.delete_top_earners, rc.DELETE_TOP_EARNERS_SQL),
    ("delete_set_null", rc.delete_set_null, rc.DELETE_SET_NULL_SQL),
    ("dedup_change_log", rc.dedup_change_log, rc.DEDUP_CHANGE_LOG_SQL),
    ("dedup_people", rc.dedup_people, rc.DEDUP_PEOPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", ROW_CHANGE_CASES, ids=[c[0] for c in ROW_CHANGE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_row_change_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import notes_text as nt

TEXT_CASES = [
    ("word_frequency", nt.word_frequency, nt.WORD_FREQUENCY_SQL),
    ("char_frequency", nt.char_frequency, nt.CHAR_FREQUENCY_SQL),
    ("text_profile", nt.text_profile, nt.TEXT_PROFILE_SQL),
    ("token_lengths", nt.token_lengths, nt.TOKEN_LENGTHS_SQL),
    ("token_extremes", nt.token_extremes, nt.TOKEN_EXTREMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", TEXT_CASES, ids=[c[0] for c in TEXT_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import people as pp
from tessera.plans import quality_checks as qc

PEOPLE_QUALITY_CASES = [
    ("valid_emails", pp.valid_emails, pp.VALID_EMAILS_SQL),
    ("mask_emails", pp.mask_emails, pp.MASK_EMAILS_SQL),
    ("format_phones", pp.format_phones, pp.FORMAT_PHONES_SQL),
    ("salary_revision", pp.salary_revision, pp.SALARY_REVISION_SQL),
    ("salary_expense", pp.salary_expense, pp.SALARY_EXPENSE_SQL),
    ("validate_table", qc.validate_table, qc.VALIDATE_TABLE_SQL),
    ("hr_load_validate", qc.hr_load_validate, qc.HR_LOAD_VALIDATE_SQL),
    ("repair_and_validate", qc.repair_and_validate, qc.REPAIR_AND_VALIDATE_SQL),
    ("foreign_key_check", qc.foreign_key_check, qc.FOREIGN_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", PEOPLE_QUALITY_CASES, ids=[c[0] for c in PEOPLE_QUALITY_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_people_and_quality_match_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import changelog as clg

CHANGELOG_CASES = [
    ("changelog_committed", clg.changelog_committed, clg.CHANGELOG_COMMITTED_SQL),
    ("changelog_partial_undo", clg.changelog_partial_undo, clg.CHANGELOG_PARTIAL_UNDO_SQL),
    ("new_hire_append", clg.new_hire_append, clg.NEW_HIRE_APPEND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHANGELOG_CASES, ids=[c[0] for c in CHANGELOG_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_changelog_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import schema_changes as sc

TABLE_CASES = [
    ("employees_schema_change", sc.employees_schema_change, sc.EMPLOYEES_SCHEMA_CHANGE_SQL),
    ("load_summary", sc.load_summary, sc.LOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", TABLE_CASES, ids=[c[0] for c in TABLE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_table_jobs_match_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)

from tessera.plans import workforce as wf

WORKFORCE_CASES = [
    ("managers_of_many", wf.managers_of_many, wf.MANAGERS_OF_MANY_SQL),
    ("large_department_staff", wf.large_department_staff, wf.LARGE_DEPARTMENT_STAFF_SQL),
    ("headcount_by_year", wf.headcount_by_year, wf.HEADCOUNT_BY_YEAR_SQL),
    ("hire_calendar", wf.hire_calendar, wf.HIRE_CALENDAR_SQL),
    ("best_paid_department_staff", wf.best_paid_department_staff, wf.BEST_PAID_DEPARTMENT_STAFF_SQL),
    ("wide_pay_spread", wf.wide_pay_spread, wf.WIDE_PAY_SPREAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", WORKFORCE_CASES, ids=[c[0] for c in WORKFORCE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_workforce_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, table_dir), table_dir, sql)
