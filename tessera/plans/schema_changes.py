"""Table-level jobs: the employees schema change and a load summary over several tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import schema as S
from tessera.session import cut_lineage, new_output_dir
from tessera.sources.tables import read_table

STATUS_DEFAULT = "ACTIVE"


def employees_next_schema(employees: DataFrame) -> DataFrame:
    """Add status (default ACTIVE), backfill annual_salary, rename phone_number, retype the
    score to text, and drop commission and experience; every row is kept."""
    df = S.add_column_default(employees, "status", "string", STATUS_DEFAULT)
    df = S.backfill_column(df, "annual_salary", F.col("salary") * 12, "decimal(10,2)")
    df = S.rename_column(df, "phone_number", "phone")
    df = S.retype_column(df, "performance_score", "string")
    df = S.drop_columns(df, "commission_pct", "experience")
    return df.select("employee_id", "first_name", "last_name", "email", "phone", "hire_date", "job_id", "salary",
                     "manager_id", "department_id", "performance_score", "status", "annual_salary")


def rewrite_employees(spark: SparkSession, employees: DataFrame, table: str, location: str) -> DataFrame:
    """Write the rewritten rows to ``location`` as a new table and swap it in under ``table``.

    Later inserts that omit ``status`` get 'ACTIVE' from the column default.
    """
    staging = f"{table}__next_{uuid.uuid4().hex[:12]}"
    S.store_as_table(spark, employees_next_schema(employees), staging, location, {"status": STATUS_DEFAULT})
    S.swap_in(spark, staging, table)
    return spark.table(table)


def employees_schema_change(spark, root):
    """Store employees as a table, rewrite it under the next schema and swap the new one in under its name."""
    name = f"employees_{uuid.uuid4().hex[:12]}"
    location = new_output_dir(spark, "employees_schema_change")
    S.store_as_table(spark, read_table(spark, root, "employees"), name, location + "/before")
    return rewrite_employees(spark, spark.table(name), name, location + "/employees")


EMPLOYEES_SCHEMA_CHANGE_SQL = """
SELECT employee_id, first_name, last_name, email, phone_number AS phone, hire_date, job_id, salary, manager_id,
       department_id, CAST(performance_score AS VARCHAR) AS performance_score, 'ACTIVE' AS status,
       CAST(salary * 12 AS DECIMAL(10,2)) AS annual_salary
FROM employees
"""


def archive_employees(spark: SparkSession, backup: DataFrame, employees: DataFrame, table: str, location: str) -> DataFrame:
    """Store ``backup`` as the archive ``table`` with new columns, then insert the employees it lacks.

    Rows of the backup get their salary band; rows inserted later get the new default 'Medium'.
    """
    band = F.when(F.col("salary") < 5000, "Low").when(F.col("salary") <= 10000, "Medium").otherwise("High")
    extended = S.add_columns(backup, {"created_by": "string", "created_date": "date"})
    S.store_as_table(spark, S.backfill_column(extended, "salary_band", band, "string"), table, location)
    S.set_column_default(spark, table, "salary_band", "Medium")
    # Stored first: a table can't be read while rows are inserted into it.
    missing = cut_lineage(employees.join(backup.select("employee_id"), "employee_id", "left_anti").select(*employees.columns))
    spark.sql(f"INSERT INTO {table} ({', '.join(employees.columns)}) SELECT * FROM {{missing}}", missing=missing)
    return spark.table(table)


def employee_archive(spark, root):
    """The employee backup as an archive with new columns and the employees it lacked."""
    name = f"employee_archive_{uuid.uuid4().hex[:12]}"
    location = new_output_dir(spark, "employee_archive") + "/archive"
    return archive_employees(spark, read_table(spark, root, "employees_backup"), read_table(spark, root, "employees"), name, location)


EMPLOYEE_ARCHIVE_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS created_by, CAST(NULL AS DATE) AS created_date,
       CASE WHEN salary < 5000 THEN 'Low' WHEN salary <= 10000 THEN 'Medium' ELSE 'High' END AS salary_band
FROM employees_backup
UNION ALL
SELECT *, NULL, NULL, 'Medium' FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM employees_backup)
"""

# Tables counted by the load summary, and the load batch size.
LOAD_TABLES = ["employees", "departments", "emp_changes", "ledger_entries", "invoice_lines"]
LOAD_BATCH_SIZE = 10000


def load_summary_of(tables: dict[str, DataFrame], batch_size: int = LOAD_BATCH_SIZE) -> DataFrame:
    """Number of tables, their total row count and the batches of ``batch_size`` needed to load them."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name)) for name, df in tables.items()
    ])
    return counts.agg(
        F.count(F.lit(1)).alias("table_count"),
        F.sum("n").cast("bigint").alias("total_rows"),
    ).withColumn("batches", F.ceil(F.col("total_rows") / F.lit(batch_size)).cast("bigint"))


def load_summary(spark, root):
    """Table count, total rows and 10000-row batches for the load set."""
    return load_summary_of({t: read_table(spark, root, t) for t in LOAD_TABLES}, LOAD_BATCH_SIZE)


LOAD_SUMMARY_SQL = """
WITH c AS (
  SELECT count(*) AS n FROM employees UNION ALL SELECT count(*) FROM departments
  UNION ALL SELECT count(*) FROM emp_changes UNION ALL SELECT count(*) FROM ledger_entries
  UNION ALL SELECT count(*) FROM invoice_lines)
SELECT count(*) AS table_count, CAST(sum(n) AS BIGINT) AS total_rows, CAST(ceil(sum(n) / 10000) AS BIGINT) AS batches FROM c
"""
