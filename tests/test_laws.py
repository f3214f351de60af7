"""Laws the jobs must obey, checked on the odd tables."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators import rowchange
from tessera.plans import hr_reports, notes_text, row_changes
from tessera.sources.tables import read_table
from tests.compare import spark_rows


def _rows(df):
    return Counter(spark_rows(df)[1])


def test_dedup_jobs_are_idempotent(spark, odd_dir):
    log = read_table(spark, odd_dir, "emp_changes")
    once = rowchange.dedup_exact(log)
    assert _rows(rowchange.dedup_exact(once)) == _rows(once)
    assert set(_rows(once)) == set(_rows(log))
    emp = read_table(spark, odd_dir, "employees")
    people = row_changes.dedup_people_of(emp)
    again = row_changes.dedup_people_of(emp.join(people.select("employee_id"), "employee_id", "left_semi"))
    assert _rows(again) == _rows(people)


def test_deleted_plus_kept_is_the_input(spark, odd_dir):
    emp, dept = read_table(spark, odd_dir, "employees"), read_table(spark, odd_dir, "departments")
    kept = row_changes.delete_orphans_of(emp, dept)
    removed = emp.where(F.col("department_id").isNotNull()).join(dept.select("department_id"), "department_id", "left_anti")
    cols = ["employee_id", "department_id", "salary"]
    assert _rows(kept.select(cols)) + _rows(removed.select(cols)) == _rows(emp.select(cols))


def test_frequency_totals(spark, odd_dir):
    notes = read_table(spark, odd_dir, "intake_forms")
    chars = notes_text.char_frequency(spark, odd_dir).agg(F.sum("occurrences")).first()[0]
    assert chars == notes.agg(F.sum(F.char_length("notes"))).first()[0]
    words = notes_text.word_frequency(spark, odd_dir).agg(F.sum("occurrences")).first()[0]
    assert words == notes.agg(F.sum(F.size(tokens("notes")))).first()[0]


def test_salary_shares_add_up_to_100(spark, odd_dir):
    total = hr_reports.salary_share(spark, odd_dir).agg(F.sum("pct_of_total")).first()[0]
    assert abs(total - 100.0) < 1e-6


def test_update_keeps_row_count(spark, odd_dir):
    emp = read_table(spark, odd_dir, "employees")
    assert row_changes.department_raise(spark, odd_dir).count() == emp.count()
    assert row_changes.guarded_update(spark, odd_dir).count() == emp.count()
