"""Employee record clean-up and pay revision: names, e-mails, phones, salary revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.bands import band
from tessera.functions.money import round_half_even
from tessera.functions.text import clean_name, format_phone, is_valid_email, join_names, mask_email
from tessera.session import new_output_dir, write_parquet
from tessera.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def clean_names_of(employees: DataFrame) -> DataFrame:
    """Cleaned first and last names and the full name per employee."""
    first, last = clean_name("first_name"), clean_name("last_name")
    return employees.select("employee_id", first.alias("first_name"), last.alias("last_name"),
                            join_names(first, last).alias("full_name"))


def clean_names(spark, root):
    """Trimmed, space-collapsed, title-cased names and a full name."""
    return clean_names_of(_emp(spark, root))


def mask_emails(spark, root):
    """E-mail addresses with the user part starred after its first character."""
    return _emp(spark, root).select("employee_id", mask_email("email").alias("masked_email"))


def valid_emails(spark, root):
    """Employees whose e-mail has one '@', a non-empty user part and a '.' in the domain."""
    return _emp(spark, root).where(is_valid_email("email")).select("employee_id", "email")


VALID_EMAILS_SQL = r"""
SELECT employee_id, email FROM employees WHERE regexp_full_match(email, '[^@]+@[^@]*\.[^@]*')
"""

MASK_EMAILS_SQL = """
SELECT employee_id,
       CASE WHEN email IS NULL THEN NULL
            WHEN length(email) - length(replace(email, '@', '')) = 0 THEN email
            WHEN length(email) - length(replace(email, '@', '')) = 1 AND strpos(email, '@') > 1
              THEN substr(email, 1, 1) || repeat('*', strpos(email, '@') - 2) || substr(email, strpos(email, '@'))
            ELSE NULL END AS masked_email
FROM employees
"""


def format_phones(spark, root):
    """Ten-digit phone numbers as ddd-ddd-dddd, anything else 'invalid'."""
    return _emp(spark, root).select("employee_id", "phone_number", format_phone("phone_number").alias("formatted"))


FORMAT_PHONES_SQL = """
SELECT employee_id, phone_number,
       CASE WHEN phone_number IS NULL THEN NULL
            WHEN regexp_full_match(phone_number, '[0-9]{10}')
              THEN substr(phone_number, 1, 3) || '-' || substr(phone_number, 4, 3) || '-' || substr(phone_number, 7, 4)
            ELSE 'invalid' END AS formatted
FROM employees
"""

# Raise by performance score: (lowest score, raise percent), best first; below 70 (or NULL) gets 0.
RAISE_TIERS = [(90, 15), (80, 10), (70, 5)]


def revise_salaries(employees: DataFrame) -> DataFrame:
    """Adds raise_pct and revised_salary (half-even to whole units); the input is unchanged."""
    pct = band(F.col("performance_score"), RAISE_TIERS, 0).cast("int")
    revised = round_half_even(F.col("salary") * (F.lit(100).cast("decimal(5,0)") + pct) / F.lit(100), 0).cast("decimal(10,2)")
    return employees.withColumn("raise_pct", pct).withColumn("revised_salary", revised)


def salary_revision(spark, root, out=None):
    """Revision report per employee; the revised employees table is written to a new folder."""
    revised = revise_salaries(_emp(spark, root))
    table = revised.withColumn("salary", F.col("revised_salary").cast("decimal(8,2)")).drop("raise_pct", "revised_salary")
    write_parquet(table, (out or new_output_dir(spark, "salary_revision")) + "/employees")
    return revised.select("employee_id", "salary", "performance_score", "raise_pct", "revised_salary")


SALARY_REVISION_SQL = """
SELECT employee_id, salary, performance_score,
       CASE WHEN performance_score >= 90 THEN 15 WHEN performance_score >= 80 THEN 10
            WHEN performance_score >= 70 THEN 5 ELSE 0 END AS raise_pct,
       CAST(round_even(salary * (100 + CASE WHEN performance_score >= 90 THEN 15 WHEN performance_score >= 80 THEN 10
            WHEN performance_score >= 70 THEN 5 ELSE 0 END) * 0.01, 0) AS DECIMAL(10,2)) AS revised_salary
FROM employees
"""


def salary_expense_of(employees: DataFrame) -> DataFrame:
    """Current and revised salary totals and their difference (0 when empty)."""
    revised = revise_salaries(employees)
    sums = revised.agg(F.sum("salary").alias("c"), F.sum("revised_salary").alias("r"))
    cur = F.coalesce(F.col("c"), F.lit(0)).cast("decimal(20,2)")
    rev = F.coalesce(F.col("r"), F.lit(0)).cast("decimal(20,2)")
    return sums.select(cur.alias("current_total"), rev.alias("revised_total"), (rev - cur).cast("decimal(20,2)").alias("additional"))


def salary_expense(spark, root):
    """Salary expense now, after the performance revision, and the difference."""
    return salary_expense_of(_emp(spark, root))


SALARY_EXPENSE_SQL = f"""
WITH r AS ({SALARY_REVISION_SQL})
SELECT CAST(coalesce(sum(salary), 0) AS DECIMAL(20,2)) AS current_total,
       CAST(coalesce(sum(revised_salary), 0) AS DECIMAL(20,2)) AS revised_total,
       CAST(coalesce(sum(revised_salary), 0) - coalesce(sum(salary), 0) AS DECIMAL(20,2)) AS additional
FROM r
"""
