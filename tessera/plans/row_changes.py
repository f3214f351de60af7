"""Bulk row changes on ``employees`` and ``departments``.

Each job returns the table's next state (or the part of it the report shows).  Jobs
that must persist the change write to a fresh folder under the shared root and never
over their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import round_half_up
from tessera.functions.text import norm_key
from tessera.operators import rowchange
from tessera.session import new_output_dir, write_parquet
from tessera.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


# -- UPDATE ------------------------------------------------------------------

def department_raise_of(employees: DataFrame, department_id: int = 50, amount: int = 500) -> DataFrame:
    """Raise every salary of one department by a fixed amount; NULL salaries stay NULL."""
    raised = rowchange.update_where(
        employees, F.col("department_id") == department_id, {"salary": F.col("salary") + F.lit(amount)}
    )
    return raised.select("employee_id", "department_id", "salary")


def department_raise(spark, root):
    """Raise every salary of department 50 by 500."""
    return department_raise_of(_emp(spark, root))


DEPARTMENT_RAISE_SQL = """
SELECT employee_id, department_id, CASE WHEN department_id = 50 THEN salary + 500 ELSE salary END AS salary
FROM employees
"""


def salary_to_department_average_of(employees: DataFrame) -> DataFrame:
    """Set each salary to its department's pre-update mean (half up to cents); NULL department keeps its salary."""
    means = (
        employees.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
        .select("department_id",
                F.when(F.col("n") > 0, round_half_up(F.col("s").cast("decimal(38,10)") / F.col("n"), 2)).alias("mean"))
    )
    changed = rowchange.update_from_group(employees, "department_id", "salary", means, "mean")
    return changed.select("employee_id", "department_id", "salary")


def salary_to_department_average(spark, root):
    """Set each salary to its department's pre-update mean."""
    return salary_to_department_average_of(_emp(spark, root))


SALARY_TO_DEPARTMENT_AVERAGE_SQL = """
SELECT e.employee_id, e.department_id,
       CASE WHEN e.department_id IS NULL THEN e.salary
            ELSE CAST(round(a.s / a.n, 2) AS DECIMAL(8,2)) END AS salary
FROM employees e
LEFT JOIN (SELECT department_id, CAST(sum(salary) AS DECIMAL(38,10)) AS s, count(salary) AS n
           FROM employees GROUP BY department_id) a ON e.department_id = a.department_id
"""


def raise_below_average_of(employees: DataFrame, pct: int = 10) -> DataFrame:
    """10% raise (half up to cents) for salaries below the company mean of the original table."""
    company = employees.agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
    below = F.col("salary") * company.select("n").scalar() < company.select("s").scalar()
    after = rowchange.update_where(
        employees.withColumn("salary_before", F.col("salary")),
        below,
        {"salary": round_half_up(F.col("salary") * (F.lit(100 + pct).cast("decimal(5,0)") / 100), 2)},
    )
    return after.select("employee_id", "salary_before", F.col("salary").alias("salary_after"))


def raise_below_average(spark, root):
    """10% raise for salaries below the company mean."""
    return raise_below_average_of(_emp(spark, root))


RAISE_BELOW_AVERAGE_SQL = """
SELECT employee_id, salary AS salary_before,
       CASE WHEN salary * (SELECT count(salary) FROM employees) < (SELECT sum(salary) FROM employees)
            THEN CAST(round(salary * 1.10, 2) AS DECIMAL(8,2)) ELSE salary END AS salary_after
FROM employees
"""

GUARD_DEPARTMENT = 10
GUARD_FACTOR = "1.50"
GUARD_LIMIT = 5


def guarded_update_of(employees: DataFrame, department_id: int = GUARD_DEPARTMENT, factor: str = GUARD_FACTOR,
                      limit: int = GUARD_LIMIT) -> DataFrame:
    """Multiply the salaries of one department by ``factor`` only if at most ``limit`` rows would change.

    Rows without a salary count, and stay without one."""
    wide = employees.withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    raised = F.round(F.col("salary") * F.lit(factor).cast("decimal(6,2)"), 2)
    out = rowchange.guarded_update(wide, F.col("department_id") == department_id, {"salary": raised}, limit)
    return out.select("employee_id", "salary", "affected_count", "applied")


def guarded_update(spark, root):
    """Raise department 10's salaries by half only if at most 5 rows change; report the count."""
    return guarded_update_of(_emp(spark, root))


GUARDED_UPDATE_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE department_id = 10) AS n FROM employees)
SELECT e.employee_id,
       CAST(CASE WHEN e.department_id = 10 AND c.n <= 5 THEN round(e.salary * 1.50, 2) ELSE e.salary END AS DECIMAL(10,2)) AS salary,
       c.n AS affected_count, c.n <= 5 AS applied
FROM employees e, c
"""


# -- DELETE ------------------------------------------------------------------

def delete_orphans_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees left after removing those whose department is not on file."""
    kept = rowchange.delete_orphans(employees, "department_id", departments, "department_id")
    return kept.select("employee_id", "department_id", "salary")


def delete_orphans(spark, root):
    """Remove employees whose department is not on file; keep those with no department."""
    return delete_orphans_of(_emp(spark, root), _dept(spark, root))


DELETE_ORPHANS_SQL = """
SELECT employee_id, department_id, salary FROM employees
WHERE NOT (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments))
"""


def delete_top_earners_of(employees: DataFrame, n: int = 5) -> DataFrame:
    """Employees left after removing the ``n`` best paid."""
    kept = rowchange.delete_top_n(
        employees, "employee_id", [F.col("salary").desc_nulls_last(), F.col("employee_id").asc()], n
    )
    return kept.select("employee_id", "salary")


def delete_top_earners(spark, root):
    """Remove the five best-paid employees (NULL salary lowest, lower id first on ties)."""
    return delete_top_earners_of(_emp(spark, root))


DELETE_TOP_EARNERS_SQL = """
SELECT employee_id, salary FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employees ORDER BY salary DESC NULLS LAST, employee_id LIMIT 5)
"""


def delete_set_null_of(employees: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete departments without a manager and clear those departments on their employees.

    Returns (remaining departments, updated employees).
    """
    deleted = departments.where(F.col("manager_id").isNull()).select("department_id").withColumn("_gone", F.lit(True))
    remaining = departments.where(F.col("manager_id").isNotNull())
    cleared = (
        employees.join(deleted, "department_id", "left")
        .withColumn("department_id", F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("department_id")))
        .select(*employees.columns)
    )
    return remaining, cleared


def delete_set_null(spark, root, out=None):
    """ON DELETE SET NULL: writes both tables to a new folder and returns each employee's department after."""
    remaining, cleared = delete_set_null_of(_emp(spark, root), _dept(spark, root))
    out = out or new_output_dir(spark, "delete_set_null")
    write_parquet(remaining, f"{out}/departments")
    stored = write_parquet(cleared, f"{out}/employees")
    return stored.select("employee_id", "department_id")


DELETE_SET_NULL_SQL = """
SELECT employee_id,
       CASE WHEN department_id IN (SELECT department_id FROM departments WHERE manager_id IS NULL) THEN NULL
            ELSE department_id END AS department_id
FROM employees
"""


# -- De-duplication ----------------------------------------------------------

def dedup_change_log(spark, root):
    """One copy of each distinct change-log row."""
    return rowchange.dedup_exact(read_table(spark, root, "emp_changes"))


DEDUP_CHANGE_LOG_SQL = "SELECT DISTINCT * FROM emp_changes"


def dedup_people_of(employees: DataFrame) -> DataFrame:
    """One record per e-mail address (trimmed, case-folded), keeping the lowest employee id."""
    kept = rowchange.dedup_keep_lowest(employees, norm_key("email"), "employee_id")
    return kept.select("employee_id", "email")


def dedup_people(spark, root):
    """One employee record per e-mail address, lowest id kept."""
    return dedup_people_of(_emp(spark, root))


DEDUP_PEOPLE_SQL = """
SELECT employee_id, email FROM employees e
WHERE email IS NULL
   OR employee_id = (SELECT min(x.employee_id) FROM employees x
                     WHERE lower(trim(x.email, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = lower(trim(e.email, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))))
"""
