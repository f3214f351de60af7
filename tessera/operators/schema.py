"""Schema changes as DataFrame rewrites, and swapping a rebuilt table in under its name.

Parquet tables cannot rename, retype or drop columns in place, so a schema change is a
projection written to a new location; the catalog entry is then switched over by
renaming (the previous table is kept under a retired name, never deleted).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_column_default(df: DataFrame, name: str, dtype: str, default) -> DataFrame:
    """Add a column whose default also fills the existing rows."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns that read NULL on existing rows."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns.items()})


def backfill_column(df: DataFrame, name: str, expr: Column, dtype: str) -> DataFrame:
    """Add a column and fill it from an expression over the row."""
    return df.withColumn(name, expr.cast(dtype))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column, keeping its type, position and values."""
    return df.withColumnRenamed(old, new)


def retype_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Change a column's type in place (position kept); values that do not convert fail the job."""
    return df.withColumn(name, F.col(name).cast(dtype))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, keeping every row."""
    return df.drop(*names)


def ddl_of(schema: T.StructType, defaults: dict | None = None) -> str:
    """Column list for CREATE TABLE, with DEFAULT clauses for later inserts."""
    defaults = defaults or {}
    parts = []
    for f in schema.fields:
        clause = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in defaults:
            value = defaults[f.name]
            literal = "'" + str(value).replace("'", "''") + "'" if isinstance(value, str) else str(value)
            clause += f" DEFAULT {literal}"
        parts.append(clause)
    return ", ".join(parts)


def store_as_table(spark: SparkSession, df: DataFrame, name: str, location: str, defaults: dict | None = None) -> None:
    """Create a Parquet table at ``location`` with column defaults and insert ``df`` by position."""
    spark.sql(f"CREATE TABLE {name} ({ddl_of(df.schema, defaults)}) USING parquet LOCATION '{location}'")
    df.write.insertInto(name)


def set_column_default(spark: SparkSession, table: str, column: str, value) -> None:
    """Change the default that later inserts into ``table`` get for ``column``; stored rows stay as they are."""
    literal = "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    spark.sql(f"ALTER TABLE {table} ALTER COLUMN {column} SET DEFAULT {literal}")


def swap_in(spark: SparkSession, new_name: str, name: str) -> str | None:
    """Give table ``new_name`` the name ``name``; an existing ``name`` is retired, not dropped.

    Returns the retired name, or None when there was no table to retire.
    """
    retired = None
    if spark.catalog.tableExists(name):
        retired = f"{name}__retired_{uuid.uuid4().hex[:12]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {retired}")
    spark.sql(f"ALTER TABLE {new_name} RENAME TO {name}")
    return retired
