"""Read named Parquet tables from a root folder, optionally under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("salary", T.DecimalType(8, 2)),
    T.StructField("commission_pct", T.DecimalType(2, 2)),
    T.StructField("manager_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("performance_score", T.IntegerType()),
    T.StructField("experience", T.IntegerType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
])

EMP_CHANGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("savepoint", T.StringType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("salary", T.DecimalType(8, 2)),
    T.StructField("op_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("entry_ts", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
])

ACCESS_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

DECLARED = {
    "employees": EMPLOYEES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "emp_changes": EMP_CHANGES_SCHEMA,
    "ledger_entries": LEDGER_SCHEMA,
    "access_requests": ACCESS_REQUESTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def read_declared(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table and fail unless its stored schema equals the declared one.

    Only file metadata is inspected, so the check costs no data scan.  Nullability is
    ignored: Parquet writers differ in how they record it.
    """
    declared = schema or DECLARED[name]
    df = read_table(spark, root, name)
    stored = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in declared.fields]
    if stored != wanted:
        raise SchemaMismatch(f"{name}: stored columns {stored} differ from declared {wanted}")
    return df
