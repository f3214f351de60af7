"""Further workforce reports over ``employees`` and ``departments``: managers of larger
teams, staff of larger departments, headcount per year, hiring calendar, the staff of the
best-paid department and departments with a wide pay spread."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def managers_of_many_of(employees: DataFrame, more_than: int = 2) -> DataFrame:
    """Employees managing more than ``more_than`` direct reports (a semi join to a grouped count)."""
    teams = employees.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports")
    ).where(F.col("direct_reports") > more_than)
    return employees.join(teams.withColumnRenamed("manager_id", "employee_id"), "employee_id", "inner").select(
        "employee_id", "first_name", "last_name", "direct_reports"
    )


def managers_of_many(spark, root):
    """Employees who manage more than two people, with their team size."""
    return managers_of_many_of(_emp(spark, root))


MANAGERS_OF_MANY_SQL = """
SELECT e.employee_id, e.first_name, e.last_name,
       (SELECT count(*) FROM employees r WHERE r.manager_id = e.employee_id) AS direct_reports
FROM employees e
WHERE e.employee_id IN (SELECT manager_id FROM employees WHERE manager_id IS NOT NULL
                        GROUP BY manager_id HAVING count(*) > 2)
"""


def large_department_staff_of(employees: DataFrame, more_than: int = 5) -> DataFrame:
    """Employees of departments with more than ``more_than`` employees; NULL departments count as none."""
    sizes = employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("department_size")
    ).where(F.col("department_size") > more_than)
    return employees.join(sizes, "department_id", "inner").select("employee_id", "department_id", "department_size")


def large_department_staff(spark, root):
    """Employees of departments with more than five employees, with the department size."""
    return large_department_staff_of(_emp(spark, root))


LARGE_DEPARTMENT_STAFF_SQL = """
SELECT e.employee_id, e.department_id,
       (SELECT count(*) FROM employees x WHERE x.department_id = e.department_id) AS department_size
FROM employees e
WHERE (SELECT count(*) FROM employees x WHERE x.department_id = e.department_id) > 5
"""


def headcount_by_year_of(employees: DataFrame) -> DataFrame:
    """Employees hired by the end of each year, from the first hire's year to the last one's.

    Hires are counted per year first, so only a row per year takes part in the running total.
    NULL hire dates contribute nothing."""
    hires = employees.where("hire_date is not null").groupBy(F.year("hire_date").alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    years = hires.agg(F.min("year").alias("low"), F.max("year").alias("high")).where("low is not null").select(
        F.explode(F.sequence("low", "high")).alias("year"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return years.join(hires, "year", "left").select("year", F.sum(F.coalesce("hires", F.lit(0))).over(so_far).alias("headcount"))


def headcount_by_year(spark, root):
    """Number of employees hired by the end of each year."""
    return headcount_by_year_of(_emp(spark, root))


HEADCOUNT_BY_YEAR_SQL = """
SELECT CAST(y AS INTEGER) AS year, (SELECT count(*) FROM employees WHERE year(hire_date) <= y) AS headcount
FROM (SELECT unnest(generate_series(min(year(hire_date)), max(year(hire_date)))) AS y FROM employees) t
"""


def hire_calendar_of(employees: DataFrame) -> DataFrame:
    """Hire year, whether it is a leap year, and whether the hire date fell on a weekend."""
    y = F.year("hire_date")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    weekend = F.dayofweek("hire_date").isin(1, 7)
    return employees.select("employee_id", "hire_date", y.alias("hire_year"), leap.alias("leap_year"), weekend.alias("weekend_hire"))


def hire_calendar(spark, root):
    """Per employee: hire year, leap-year flag and weekend-hire flag."""
    return hire_calendar_of(_emp(spark, root))


HIRE_CALENDAR_SQL = """
SELECT employee_id, hire_date, year(hire_date) AS hire_year,
       (year(hire_date) % 4 = 0 AND year(hire_date) % 100 <> 0) OR year(hire_date) % 400 = 0 AS leap_year,
       dayofweek(hire_date) IN (0, 6) AS weekend_hire
FROM employees
"""


def best_paid_department_staff_of(employees: DataFrame) -> DataFrame:
    """Staff of the single department with the highest total salary (lowest id on ties)."""
    totals = employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.sum("salary").alias("total_salary")
    )
    best = totals.where(F.col("total_salary").isNotNull()).orderBy(
        F.col("total_salary").desc(), F.col("department_id")
    ).limit(1)
    return employees.join(F.broadcast(best), "department_id", "inner").select(
        "employee_id", "department_id", "salary", "total_salary"
    )


def best_paid_department_staff(spark, root):
    """Employees of the department with the highest total salary."""
    return best_paid_department_staff_of(_emp(spark, root))


BEST_PAID_DEPARTMENT_STAFF_SQL = """
WITH t AS (SELECT department_id, sum(salary) AS total_salary FROM employees
           WHERE department_id IS NOT NULL GROUP BY department_id HAVING sum(salary) IS NOT NULL
           ORDER BY total_salary DESC, department_id LIMIT 1)
SELECT e.employee_id, e.department_id, e.salary, t.total_salary FROM employees e JOIN t ON e.department_id = t.department_id
"""

SPREAD_THRESHOLD = 10000


def wide_pay_spread_of(employees: DataFrame, departments: DataFrame, threshold: int = SPREAD_THRESHOLD) -> DataFrame:
    """Departments whose highest and lowest salary differ by more than ``threshold`` (HAVING on a spread)."""
    spread = employees.groupBy("department_id").agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")
    ).where(F.col("max_salary") - F.col("min_salary") > threshold)
    return spread.join(departments.select("department_id", "department_name"), "department_id", "inner").select(
        "department_id", "department_name", "min_salary", "max_salary",
        (F.col("max_salary") - F.col("min_salary")).alias("spread"),
    )


def wide_pay_spread(spark, root):
    """Departments whose salary range is wider than 10000."""
    return wide_pay_spread_of(_emp(spark, root), read_table(spark, root, "departments"))


WIDE_PAY_SPREAD_SQL = """
SELECT d.department_id, d.department_name, min(e.salary) AS min_salary, max(e.salary) AS max_salary,
       max(e.salary) - min(e.salary) AS spread
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
HAVING max(e.salary) - min(e.salary) > 10000
"""


def pay_arithmetic_of(employees: DataFrame, unit: int = 1000) -> DataFrame:
    """Integer and row-wise arithmetic on pay: monthly pay (half-even cents), thousands and
    remainder by floor division, the larger and smaller of salary and commission pay,
    and bit flags of the performance score."""
    s = F.col("salary")
    commission_pay = (s * F.coalesce(F.col("commission_pct"), F.lit(0))).cast("decimal(10,2)")
    remainder = ((s % unit) + unit) % unit
    score, years = F.col("performance_score"), F.col("experience")
    return employees.select(
        "employee_id",
        F.bround(s / 12, 2).cast("decimal(10,2)").alias("monthly"),
        ((s - remainder) / unit).cast("bigint").alias("thousands"),
        remainder.cast("decimal(8,2)").alias("remainder"),
        F.greatest(s, commission_pay).alias("larger_pay"),
        F.least(s, commission_pay).alias("smaller_pay"),
        (score.bitwiseAND(1) == 1).alias("odd_score"),
        score.bitwiseOR(years).alias("score_or_years"),
        score.bitwiseXOR(years).alias("score_xor_years"),
        F.bitwise_not(score).alias("score_not"),
        F.shiftleft(score, 1).alias("score_doubled"),
        F.shiftright(score, 1).alias("score_halved"),
    )


def pay_arithmetic(spark, root):
    """Monthly pay, floor division by thousands, larger and smaller pay part, and score bit flags."""
    return pay_arithmetic_of(_emp(spark, root))


PAY_ARITHMETIC_SQL = """
SELECT employee_id, CAST(round_even(salary / 12, 2) AS DECIMAL(10,2)) AS monthly,
       CAST((salary - ((salary % 1000) + 1000) % 1000) / 1000 AS BIGINT) AS thousands,
       CAST(((salary % 1000) + 1000) % 1000 AS DECIMAL(8,2)) AS remainder,
       greatest(salary, CAST(salary * coalesce(commission_pct, 0) AS DECIMAL(10,2))) AS larger_pay,
       least(salary, CAST(salary * coalesce(commission_pct, 0) AS DECIMAL(10,2))) AS smaller_pay,
       (performance_score & 1) = 1 AS odd_score, performance_score | experience AS score_or_years,
       xor(performance_score, experience) AS score_xor_years, ~performance_score AS score_not,
       performance_score * 2 AS score_doubled, CAST(floor(performance_score / 2) AS INTEGER) AS score_halved
FROM employees
"""


def employee_text_search(spark, root):
    """Employees found by a prefix, a suffix, a substring or a letter at a fixed place."""
    tests = {
        "ends_n": F.col("last_name").endswith("n"),
        "has_clerk": F.col("job_id").contains("CLERK"),
        "second_a": F.col("first_name").like("_a%"),
        "starts_j": F.col("first_name").startswith("J"),
    }
    matched = F.array_compact(F.array(*(F.when(met, F.lit(name)) for name, met in tests.items())))
    staff = read_table(spark, root, "employees").select("employee_id", "first_name", "last_name", "job_id", matched.alias("matched"))
    return staff.where(F.size("matched") > 0)


EMPLOYEE_TEXT_SEARCH_SQL = """
SELECT employee_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(job_id) AS job_id,
       list(test ORDER BY test) AS matched
FROM (SELECT *, 'starts_j' AS test FROM employees WHERE left(first_name, 1) = 'J'
      UNION ALL SELECT *, 'second_a' FROM employees WHERE substr(first_name, 2, 1) = 'a'
      UNION ALL SELECT *, 'ends_n' FROM employees WHERE right(last_name, 1) = 'n'
      UNION ALL SELECT *, 'has_clerk' FROM employees WHERE strpos(job_id, 'CLERK') > 0) t
GROUP BY employee_id
"""


def service_anniversaries_of(employees: DataFrame, as_of: dt.date = dt.date(2025, 12, 31), step: int = 5) -> DataFrame:
    """Every ``step``-th anniversary of each hire date up to ``as_of``; 29 February falls on the 28th in other years."""
    reached = F.lit(as_of.year) - F.year("hire_date")
    years = employees.where(reached >= step).select("employee_id", "hire_date", F.explode(F.sequence(F.lit(step), reached, F.lit(step))).alias("years"))
    return years.select("employee_id", "years", F.add_months("hire_date", F.col("years") * 12).alias("anniversary")).where(
        F.col("anniversary") <= as_of)


def service_anniversaries(spark, root):
    """Every fifth anniversary of service that an employee has reached, for long-service awards."""
    return service_anniversaries_of(_emp(spark, root))


SERVICE_ANNIVERSARIES_SQL = """
SELECT employee_id, CAST(y AS INTEGER) AS years, CAST(hire_date + to_years(CAST(y AS INTEGER)) AS DATE) AS anniversary
FROM employees, generate_series(5, 200, 5) t(y)
WHERE hire_date + to_years(CAST(y AS INTEGER)) <= DATE '2025-12-31'
"""
