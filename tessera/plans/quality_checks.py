"""Integrity checks on the employee tables: rule sets, load validation, repair, references.

Rules are plain values (``tessera.operators.quality``); every check runs as one pass
over the rows plus one join per key rule, and reports violations instead of enforcing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws
from tessera.operators import quality as Q
from tessera.session import new_output_dir, write_parquet
from tessera.sources.tables import read_declared, read_table

MIN_HIRE_DATE = dt.date(1900, 1, 1)
MAX_LAST_NAME = 25


def employee_rules(employees: DataFrame, departments: DataFrame, full: bool = True) -> list:
    """The employee rule set; ``full`` adds the last-name length and score range rules."""
    rules = [
        Q.RowRule("first_name_not_null", F.col("first_name").isNull() | (trim_ws("first_name") == "")),
        Q.RowRule("salary_positive", F.col("salary") <= 0),
        Q.RowRule("hire_date_from_1900", F.col("hire_date") < F.lit(MIN_HIRE_DATE)),
        Q.ForeignKeyRule("department_fk", "department_id", departments, "department_id"),
        Q.ForeignKeyRule("manager_fk", "manager_id", employees, "employee_id"),
        Q.UniqueRule("employee_id_unique", ("employee_id",)),
    ]
    if full:
        rules += [
            Q.RowRule("last_name_max_25", F.char_length("last_name") > MAX_LAST_NAME),
            Q.RowRule("score_0_100", (F.col("performance_score") < 0) | (F.col("performance_score") > 100)),
        ]
    return rules


RULE_NAMES = ["first_name_not_null", "salary_positive", "hire_date_from_1900", "department_fk",
              "manager_fk", "employee_id_unique", "last_name_max_25", "score_0_100"]


def validate_table(spark, root):
    """Violation count for each of the eight employee rules, zeros included."""
    emp, dept = read_table(spark, root, "employees"), read_table(spark, root, "departments")
    tagged = Q.failed_rules(emp, employee_rules(emp, dept))
    return Q.violation_counts(tagged, RULE_NAMES)


_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_RULE_FLAGS_SQL = f"""
  (e.first_name IS NULL OR trim(e.first_name, {_WS}) = '') AS first_name_not_null,
  coalesce(e.salary <= 0, false) AS salary_positive,
  coalesce(e.hire_date < DATE '1900-01-01', false) AS hire_date_from_1900,
  (e.department_id IS NOT NULL AND e.department_id NOT IN (SELECT department_id FROM departments)) AS department_fk,
  (e.manager_id IS NOT NULL AND e.manager_id NOT IN (SELECT employee_id FROM employees)) AS manager_fk,
  ((SELECT count(*) FROM employees x WHERE x.employee_id = e.employee_id) > 1) AS employee_id_unique,
  coalesce(length(e.last_name) > 25, false) AS last_name_max_25,
  coalesce(e.performance_score < 0 OR e.performance_score > 100, false) AS score_0_100
"""

VALIDATE_TABLE_SQL = f"""
WITH f AS (SELECT {_RULE_FLAGS_SQL} FROM employees e)
SELECT rule, violations FROM (
  SELECT 'first_name_not_null' AS rule, count(*) FILTER (WHERE first_name_not_null) AS violations FROM f
  UNION ALL SELECT 'salary_positive', count(*) FILTER (WHERE salary_positive) FROM f
  UNION ALL SELECT 'hire_date_from_1900', count(*) FILTER (WHERE hire_date_from_1900) FROM f
  UNION ALL SELECT 'department_fk', count(*) FILTER (WHERE department_fk) FROM f
  UNION ALL SELECT 'manager_fk', count(*) FILTER (WHERE manager_fk) FROM f
  UNION ALL SELECT 'employee_id_unique', count(*) FILTER (WHERE employee_id_unique) FROM f
  UNION ALL SELECT 'last_name_max_25', count(*) FILTER (WHERE last_name_max_25) FROM f
  UNION ALL SELECT 'score_0_100', count(*) FILTER (WHERE score_0_100) FROM f) t
"""


def _failed_list_sql(names: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {n} THEN '{n}' END" for n in names)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


def hr_load_validate(spark, root, out=None):
    """Read both files under declared schemas (failing on a mismatch), test the load rules on
    every employee row, and write accepted rows and quarantined rows to separate tables."""
    emp = read_declared(spark, root, "employees")
    dept = read_declared(spark, root, "departments")
    tagged = Q.failed_rules(emp, employee_rules(emp, dept, full=False))
    tagged = tagged.withColumn("accepted", F.size("failed_rules") == 0)
    out = out or new_output_dir(spark, "hr_load_validate")
    stored = write_parquet(tagged, f"{out}/checked")
    write_parquet(stored.where("accepted").drop("failed_rules", "accepted"), f"{out}/clean")
    write_parquet(stored.where("NOT accepted").drop("accepted"), f"{out}/quarantine")
    return stored.select("employee_id", "failed_rules", "accepted")


_LOAD_RULES = RULE_NAMES[:6]

HR_LOAD_VALIDATE_SQL = f"""
WITH f AS (SELECT e.employee_id, {_RULE_FLAGS_SQL} FROM employees e)
SELECT employee_id, {_failed_list_sql(_LOAD_RULES)} AS failed_rules,
       len({_failed_list_sql(_LOAD_RULES)}) = 0 AS accepted
FROM f
"""


def repair_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Clean-up changes, all computed from the original row: trimmed names, normalised job
    codes and unknown departments cleared."""
    known = departments.select(F.col("department_id").alias("_dept")).distinct().withColumn("_known", F.lit(True))
    joined = employees.join(known, F.col("department_id") == F.col("_dept"), "left")
    return joined.select(*[
        trim_ws("first_name").alias("first_name") if c == "first_name"
        else trim_ws("last_name").alias("last_name") if c == "last_name"
        else F.upper(trim_ws("job_id")).alias("job_id") if c == "job_id"
        else F.when(F.col("_known"), F.col("department_id")).alias("department_id") if c == "department_id"
        else F.col(c)
        for c in employees.columns
    ])


def repair_and_validate(spark, root, out=None):
    """Repair a batch, check only the end state, and split accepted from rejected rows."""
    emp, dept = read_table(spark, root, "employees"), read_table(spark, root, "departments")
    repaired = repair_employees(emp, dept)
    tagged = Q.failed_rules(repaired, employee_rules(repaired, dept)).withColumn("accepted", F.size("failed_rules") == 0)
    out = out or new_output_dir(spark, "repair_and_validate")
    stored = write_parquet(tagged, f"{out}/checked")
    write_parquet(stored.where("accepted").drop("failed_rules", "accepted"), f"{out}/accepted")
    write_parquet(stored.where("NOT accepted").drop("accepted"), f"{out}/quarantine")
    return stored.select("employee_id", "first_name", "last_name", "job_id", "department_id", "failed_rules", "accepted")


REPAIR_AND_VALIDATE_SQL = f"""
WITH r AS (
  SELECT e.* REPLACE (trim(e.first_name, {_WS}) AS first_name, trim(e.last_name, {_WS}) AS last_name,
                      upper(trim(e.job_id, {_WS})) AS job_id,
                      CASE WHEN e.department_id IN (SELECT department_id FROM departments) THEN e.department_id END AS department_id)
  FROM employees e),
f AS (
  SELECT e.employee_id, e.first_name, e.last_name, e.job_id, e.department_id,
    (e.first_name IS NULL OR trim(e.first_name, {_WS}) = '') AS first_name_not_null,
    coalesce(e.salary <= 0, false) AS salary_positive,
    coalesce(e.hire_date < DATE '1900-01-01', false) AS hire_date_from_1900,
    (e.department_id IS NOT NULL AND e.department_id NOT IN (SELECT department_id FROM departments)) AS department_fk,
    (e.manager_id IS NOT NULL AND e.manager_id NOT IN (SELECT employee_id FROM r)) AS manager_fk,
    ((SELECT count(*) FROM r x WHERE x.employee_id = e.employee_id) > 1) AS employee_id_unique,
    coalesce(length(e.last_name) > 25, false) AS last_name_max_25,
    coalesce(e.performance_score < 0 OR e.performance_score > 100, false) AS score_0_100
  FROM r e)
SELECT employee_id, first_name, last_name, job_id, department_id, {_failed_list_sql(RULE_NAMES)} AS failed_rules,
       len({_failed_list_sql(RULE_NAMES)}) = 0 AS accepted
FROM f
"""


def foreign_key_check(spark, root):
    """Employee references to departments and managers that point at nothing."""
    emp, dept = read_table(spark, root, "employees"), read_table(spark, root, "departments")
    return Q.dangling_references(emp, "employee_id", [
        ("department_id", dept, "department_id"),
        ("manager_id", emp, "employee_id"),
    ])


FOREIGN_KEY_CHECK_SQL = """
SELECT employee_id, 'department_id' AS ref_column, department_id AS ref_value FROM employees
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT employee_id, 'manager_id', manager_id FROM employees
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees)
"""
