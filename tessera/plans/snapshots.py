"""Jobs over two states of the employees table: today's and an earlier backup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import rowchange as rc
from tessera.session import new_output_dir, write_parquet
from tessera.sources.tables import read_table

DEFAULT_DEPARTMENT = 50
TOP_SALARY = 10000


def corrected_backup(backup: DataFrame, employees: DataFrame) -> DataFrame:
    """Fill missing departments, refresh names in the default one from ``employees``, set the salary
    of the highest employee id and remove everyone hired on the earliest date."""
    filled = rc.fill_null(backup, "department_id", DEFAULT_DEPARTMENT)
    named = rc.update_from_lookup(filled, F.col("department_id") == DEFAULT_DEPARTMENT, "employee_id", employees, ["first_name", "last_name"])
    paid = rc.update_where(named, rc.at_extreme(backup, "employee_id", highest=True), {"salary": F.lit(TOP_SALARY)})
    return rc.delete_where(paid, rc.at_extreme(backup, "hire_date", highest=False))


def backup_corrections(spark, root, out=None):
    """The employee backup with a batch of corrections applied, written to a new location."""
    fixed = corrected_backup(read_table(spark, root, "employees_backup"), read_table(spark, root, "employees"))
    return write_parquet(fixed, (out or new_output_dir(spark, "backup_corrections")) + "/employees_backup")


BACKUP_CORRECTIONS_SQL = """
SELECT b.employee_id,
       CASE WHEN coalesce(b.department_id, 50) = 50 THEN e.first_name ELSE b.first_name END AS first_name,
       CASE WHEN coalesce(b.department_id, 50) = 50 THEN e.last_name ELSE b.last_name END AS last_name,
       b.email, b.phone_number, b.hire_date, b.job_id,
       CAST(CASE WHEN b.employee_id = (SELECT max(employee_id) FROM employees_backup) THEN 10000 ELSE b.salary END AS DECIMAL(8,2)) AS salary,
       b.commission_pct, b.manager_id, coalesce(b.department_id, 50) AS department_id, b.performance_score, b.experience
FROM employees_backup b LEFT JOIN employees e ON b.employee_id = e.employee_id
WHERE b.hire_date IS NULL OR b.hire_date > (SELECT min(hire_date) FROM employees_backup)
"""


def department_transfers(spark, root):
    """People whose department differs between the backup and today, with both department names."""
    old = read_table(spark, root, "employees_backup").select("employee_id", F.col("department_id").alias("old_department_id"))
    new = read_table(spark, root, "employees").select("employee_id", F.col("department_id").alias("new_department_id"))
    moved = old.join(new, "employee_id").where(~F.col("old_department_id").eqNullSafe(F.col("new_department_id")))
    names = read_table(spark, root, "departments")
    for side in ("old", "new"):
        moved = moved.join(names.select(
            F.col("department_id").alias(f"{side}_department_id"), F.col("department_name").alias(f"{side}_department_name"),
        ), f"{side}_department_id", "left")
    return moved.select("employee_id", "old_department_id", "old_department_name", "new_department_id", "new_department_name")


DEPARTMENT_TRANSFERS_SQL = """
SELECT employee_id, b.department_id AS old_department_id,
       (SELECT department_name FROM departments d WHERE d.department_id = b.department_id) AS old_department_name,
       e.department_id AS new_department_id,
       (SELECT department_name FROM departments d WHERE d.department_id = e.department_id) AS new_department_name
FROM employees_backup b JOIN employees e USING (employee_id)
WHERE b.department_id IS DISTINCT FROM e.department_id
"""


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys that joined, left or changed between two states of a table, with the changed columns' names."""
    columns = sorted(c for c in after.columns if c != key)
    old, new = (df.select(F.col(key), F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full")
    changed = F.array_compact(F.array(*(
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns)))
    one_sided = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left")
    return both.select(
        key, F.coalesce(one_sided, F.lit("changed")).alias("change"),
        F.when(one_sided.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where("change != 'changed' OR size(changed_columns) > 0")


def snapshot_differences(spark, root):
    """Who joined, who left and which columns changed since the backup."""
    return differences(read_table(spark, root, "employees_backup"), read_table(spark, root, "employees"), "employee_id")


SNAPSHOT_DIFFERENCES_SQL = """
SELECT employee_id, 'joined' AS change, CAST([] AS VARCHAR[]) AS changed_columns FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employees_backup)
UNION ALL
SELECT employee_id, 'left', [] FROM employees_backup WHERE employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL
SELECT employee_id, 'changed', list(name ORDER BY name) FROM (
  SELECT employee_id, unnest(['commission_pct', 'department_id', 'email', 'experience', 'first_name', 'hire_date', 'job_id',
                              'last_name', 'manager_id', 'performance_score', 'phone_number', 'salary']) AS name,
         unnest([b.commission_pct IS DISTINCT FROM e.commission_pct, b.department_id IS DISTINCT FROM e.department_id,
                 b.email IS DISTINCT FROM e.email, b.experience IS DISTINCT FROM e.experience,
                 b.first_name IS DISTINCT FROM e.first_name, b.hire_date IS DISTINCT FROM e.hire_date,
                 b.job_id IS DISTINCT FROM e.job_id, b.last_name IS DISTINCT FROM e.last_name,
                 b.manager_id IS DISTINCT FROM e.manager_id, b.performance_score IS DISTINCT FROM e.performance_score,
                 b.phone_number IS DISTINCT FROM e.phone_number, b.salary IS DISTINCT FROM e.salary]) AS differs
  FROM employees_backup b JOIN employees e USING (employee_id)) t
WHERE differs GROUP BY employee_id
"""
