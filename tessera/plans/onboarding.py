"""Applicants' intake forms turned into employees.

An applicant is a form without an employee id.  Every form is checked; those that pass are
numbered and appended to the employees table, the others go to a quarantine table with their
payload as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_valid_email, trim_ws
from tessera.operators.quality import splittable
from tessera.operators.sequences import running_sums
from tessera.plans.intake import INTAKE_INGEST_SQL, ingest_payloads, parse_day_month_year
from tessera.session import cut_lineage, new_output_dir, write_parquet
from tessera.sources.tables import EMPLOYEES_SCHEMA, read_table

ARRIVAL = ["submitted_at", "form_id"]


def read_applicants(forms: DataFrame, departments: DataFrame) -> DataFrame:
    """Names, contact details, hire date, salary and department of every applicant; NULL where the form gives none."""
    words = F.filter(F.split("name", "\\s+"), lambda word: word != "")
    typed = ingest_payloads(forms.where("employee_id is null"), "start_text").withColumn("words", words)
    by_name = splittable(departments.groupBy(F.lower(trim_ws("department_name")).alias("dept_key")).agg(F.min("department_id").alias("department_id")))
    return typed.withColumn("dept_key", F.lower(trim_ws("dept"))).join(by_name, "dept_key", "left").select(
        *ARRIVAL, F.get("words", F.lit(0)).alias("first_name"),
        F.when(F.size("words") > 1, F.array_join(F.slice("words", 2, F.size("words")), " ")).alias("last_name"),
        "email", "phone", parse_day_month_year("start_text").alias("hire_date"), "salary", "department_id", "payload")


def check_applicants(applicants: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``failed_rules``, sorted by name; an applicant with none is accepted.

    Of several applicants with one e-mail address, the first to pass all other rules gets it, and
    the later ones find it taken.
    """
    address = F.lower("email").alias("address")
    on_file = splittable(employees.where("email is not null").select(address).distinct()).withColumn("on_file", F.lit(True))
    highest = employees.agg(F.max("salary")).scalar()
    rule = lambda broken, name: F.when(broken, F.lit(name))
    checked = cut_lineage(applicants.withColumn("address", address).join(on_file, "address", "left").withColumn("others", F.array_compact(F.array(
        rule(~is_valid_email("email"), "email_invalid"), rule(F.col("hire_date").isNull(), "hire_date_missing"),
        rule(F.col("last_name").isNull(), "last_name_missing"), rule(F.col("salary") > highest, "salary_too_high")))))
    first = splittable(checked.where("on_file is null and size(others) = 0").groupBy("address").agg(F.min(F.struct(*ARRIVAL)).alias("first")))
    taken = F.col("on_file").isNotNull() | F.coalesce(F.struct(*ARRIVAL) > F.col("first"), F.lit(False))
    return checked.join(first, "address", "left").withColumn(
        "failed_rules", F.array_sort(F.array_compact(F.array_append("others", rule(taken, "email_taken"))))
    ).drop("address", "on_file", "others", "first")


def number_accepted(checked: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``employee_id``: accepted applicants continue the ids on file in order of arrival, without gaps."""
    accepted = F.when(F.size("failed_rules") == 0, 1)
    highest = F.coalesce(employees.agg(F.max("employee_id")).scalar(), F.lit(0))
    return running_sums(checked, [], ARRIVAL, {"place": accepted}).withColumn(
        "employee_id", F.when(accepted == 1, highest + F.col("place"))).drop("place")


def onboard(forms: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """All applicants with their new ``employee_id`` or ``failed_rules``, payload included."""
    return number_accepted(check_applicants(read_applicants(forms, departments), employees), employees)


def as_employees(applicants: DataFrame) -> DataFrame:
    """The accepted applicants as rows of the employees table; columns that no form fills are NULL."""
    given = {"phone_number": "phone"} | {c: c for c in applicants.columns}
    return applicants.where("employee_id is not null").select(*[
        (F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in EMPLOYEES_SCHEMA])


def applicant_onboarding(spark, root, out=None):
    """Check all applicants, append the accepted to a stored employees table and quarantine the rejected."""
    folder = out or new_output_dir(spark, "applicant_onboarding")
    employees = write_parquet(read_table(spark, root, "employees"), f"{folder}/employees")
    applicants = cut_lineage(onboard(read_table(spark, root, "intake_forms"), employees, read_table(spark, root, "departments")))
    write_parquet(applicants.where("employee_id is null").select("form_id", "submitted_at", "payload", "failed_rules"), f"{folder}/quarantine")
    as_employees(applicants).write.mode("append").parquet(f"{folder}/employees")
    return applicants.select("form_id", "employee_id", "first_name", "last_name", "email", "phone", "hire_date", "salary",
                             "department_id", "failed_rules")


_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

APPLICANT_ONBOARDING_SQL = rf"""
WITH typed AS ({INTAKE_INGEST_SQL}),
a AS (
  SELECT t.*, list_filter(regexp_split_to_array(t.name, '[\s\x0B]+'), lambda w: w <> '') AS words,
         CASE WHEN regexp_full_match(trim(start_text, {_WS}), '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
              THEN CAST(try_strptime(trim(start_text, {_WS}), '%d-%m-%Y') AS DATE) END AS hire_date,
         (SELECT min(department_id) FROM departments d
          WHERE lower(trim(d.department_name, {_WS})) = lower(trim(t.dept, {_WS}))) AS department_id,
         coalesce(lower(t.email) IN (SELECT lower(email) FROM employees WHERE email IS NOT NULL), false) AS on_file
  FROM typed t JOIN intake_forms f ON f.form_id = t.form_id WHERE t.employee_id IS NULL),
r AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(email, '[^@]+@[^@]*\.[^@]*'), false) THEN 'email_invalid' END,
      CASE WHEN hire_date IS NULL THEN 'hire_date_missing' END,
      CASE WHEN coalesce(len(words), 0) < 2 THEN 'last_name_missing' END,
      CASE WHEN salary > (SELECT max(salary) FROM employees) THEN 'salary_too_high' END], lambda x: x IS NOT NULL) AS others
  FROM a),
t AS (
  SELECT *, on_file OR coalesce(count(*) FILTER (WHERE len(others) = 0 AND NOT on_file) OVER (
           PARTITION BY lower(email) ORDER BY submitted_at, form_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
           AND email IS NOT NULL, false) AS taken
  FROM r),
c AS (SELECT *, list_sort(CASE WHEN taken THEN list_append(others, 'email_taken') ELSE others END) AS failed_rules FROM t)
SELECT form_id, CASE WHEN len(failed_rules) = 0 THEN CAST((SELECT max(employee_id) FROM employees)
         + count(*) FILTER (WHERE len(failed_rules) = 0) OVER (ORDER BY submitted_at, form_id) AS BIGINT) END AS employee_id,
       words[1] AS first_name, CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') END AS last_name,
       email, phone, hire_date, salary, department_id, failed_rules
FROM c
"""
