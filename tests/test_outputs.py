"""Jobs that persist tables: what they write, and the guarantees around writing."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.plans import changelog as clg
from tessera.plans import people, quality_checks, row_changes, schema_changes
from tessera.sources.tables import SchemaMismatch, read_declared, read_table


def _new(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_declared_schema_mismatch_fails(spark, scratch):
    folder = _new(scratch, "bad_tables")
    # made-up rows: department_id stored as text instead of bigint
    spark.createDataFrame([("10", "Ops", 1, 1400)], "department_id string, department_name string, manager_id bigint, location_id bigint") \
        .write.parquet(os.path.join(folder, "departments.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, folder, "departments")


def test_hr_load_validate_splits_rows(spark, odd_dir, scratch):
    out = _new(scratch, "load")
    checked = quality_checks.hr_load_validate(spark, odd_dir, out)
    clean = spark.read.parquet(out + "/clean")
    quarantine = spark.read.parquet(out + "/quarantine")
    n = read_table(spark, odd_dir, "employees").count()
    assert clean.count() + quarantine.count() == n == checked.count()
    assert clean.columns == read_table(spark, odd_dir, "employees").columns
    assert quarantine.where(F.size("failed_rules") == 0).count() == 0
    assert quarantine.count() > 0 and clean.count() > 0


def test_repair_and_validate_writes_both_sides(spark, odd_dir, scratch):
    out = _new(scratch, "repair")
    result = quality_checks.repair_and_validate(spark, odd_dir, out)
    accepted = spark.read.parquet(out + "/accepted")
    assert accepted.count() == result.where("accepted").count()
    assert spark.read.parquet(out + "/quarantine").count() == result.where("NOT accepted").count()
    assert accepted.where(F.col("job_id") != F.upper(F.trim("job_id"))).count() == 0


def test_delete_set_null_writes_reduced_departments(spark, odd_dir, scratch):
    out = _new(scratch, "setnull")
    row_changes.delete_set_null(spark, odd_dir, out)
    depts = spark.read.parquet(out + "/departments")
    assert depts.where(F.col("manager_id").isNull()).count() == 0
    assert depts.count() == read_table(spark, odd_dir, "departments").where(F.col("manager_id").isNotNull()).count()
    gone = [r[0] for r in read_table(spark, odd_dir, "departments").where(F.col("manager_id").isNull()).select("department_id").collect()]
    assert spark.read.parquet(out + "/employees").where(F.col("department_id").isin(gone)).count() == 0


def test_salary_revision_writes_revised_table(spark, small_dir, scratch):
    out = _new(scratch, "revision")
    report = people.salary_revision(spark, small_dir, out)
    stored = spark.read.parquet(out + "/employees")
    assert stored.columns == read_table(spark, small_dir, "employees").columns
    joined = stored.join(report.select("employee_id", "revised_salary"), "employee_id")
    assert joined.where(~F.col("salary").eqNullSafe(F.col("revised_salary"))).count() == 0


def test_new_hire_append_twice_appends_nothing_new(spark, odd_dir, scratch):
    table = _new(scratch, "hires") + "/employees"
    read_table(spark, odd_dir, "employees").write.parquet(table)
    log = read_table(spark, odd_dir, "emp_changes")
    once = clg.append_new_hires(spark, table, log).count()
    twice = clg.append_new_hires(spark, table, log).count()
    assert once == twice > read_table(spark, odd_dir, "employees").count()
    assert spark.read.parquet(table).groupBy("employee_id").count().where("count > 1").count() == 0


def test_schema_change_swaps_table_and_defaults_status(spark, small_dir, scratch):
    name = "staff_" + uuid.uuid4().hex[:8]
    emp = read_table(spark, small_dir, "employees")
    # An older table under the same name is retired, not dropped.
    spark.sql(f"CREATE TABLE {name} (employee_id BIGINT) USING parquet LOCATION '{_new(scratch, 'old')}'")
    table = schema_changes.rewrite_employees(spark, emp, name, _new(scratch, "schema"))
    assert table.count() == emp.count()
    assert "status" in table.columns and "commission_pct" not in table.columns and "phone" in table.columns
    spark.sql(f"INSERT INTO {name} (employee_id, last_name, job_id) VALUES (999999, 'Made-up', 'OPS_CLERK')")
    assert spark.table(name).where("employee_id = 999999").first()["status"] == "ACTIVE"
    retired = [t.name for t in spark.catalog.listTables() if t.name.startswith(name + "__retired_")]
    assert len(retired) == 1
