"""Read-only reports over ``employees`` and ``departments``.

Design notes for scale: departments are few and employees many, so statistics per
department are computed as grouped aggregates (map-side partial aggregation, one small
row per department) and joined back, never as windows partitioned by department (that
would funnel a whole department - possibly a third of all rows - into one task).
Top-k questions use ``orderBy().limit()`` (per-partition top-k, then a merge), and the
small top-k side of a join is broadcast because its size is bounded by k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.bands import band, recode
from tessera.functions.money import round_half_even, round_half_up
from tessera.functions.text import join_names, trim_ws
from tessera.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


# ---------------------------------------------------------------------------
# Subtotals: ROLLUP, CUBE, GROUPING SETS
# ---------------------------------------------------------------------------

def _headcount_and_pay(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("emp_count"),
        F.sum("salary").alias("total_salary"),
        F.grouping("department_id").cast("int").alias("is_dept_total"),
        F.grouping("job_id").cast("int").alias("is_job_total"),
    )


def dept_job_rollup_of(employees: DataFrame) -> DataFrame:
    """Headcount and pay per (department, job), per department, and in total."""
    return _headcount_and_pay(employees.rollup("department_id", "job_id"))


def dept_job_cube_of(employees: DataFrame) -> DataFrame:
    """Headcount and pay for every combination of department and job subtotals."""
    return _headcount_and_pay(employees.cube("department_id", "job_id"))


def dept_job_grouping_sets_of(employees: DataFrame) -> DataFrame:
    """Headcount and pay per department and, separately, per job."""
    return employees.groupingSets([["department_id"], ["job_id"]], "department_id", "job_id").agg(
        F.count(F.lit(1)).alias("emp_count"),
        F.sum("salary").alias("total_salary"),
        F.when(F.grouping("job_id") == 1, F.lit("department")).otherwise(F.lit("job")).alias("grouping_level"),
    )


def dept_job_rollup(spark, root):
    """Headcount and pay per (department, job), department subtotals and a grand total, with subtotal flags."""
    return dept_job_rollup_of(_emp(spark, root))


def dept_job_cube(spark, root):
    """Headcount and pay for every combination of department and job subtotals."""
    return dept_job_cube_of(_emp(spark, root))


def dept_job_grouping_sets(spark, root):
    """Headcount and pay per department and, separately, per job, in one pass."""
    return dept_job_grouping_sets_of(_emp(spark, root))


DEPT_JOB_ROLLUP_SQL = """
SELECT department_id, job_id, count(*) AS emp_count, sum(salary) AS total_salary, 0 AS is_dept_total, 0 AS is_job_total
FROM employees GROUP BY department_id, job_id
UNION ALL
SELECT department_id, NULL, count(*), sum(salary), 0, 1 FROM employees GROUP BY department_id
UNION ALL
SELECT NULL, NULL, count(*), sum(salary), 1, 1 FROM employees
"""

DEPT_JOB_CUBE_SQL = """
SELECT department_id, job_id, count(*) AS emp_count, sum(salary) AS total_salary,
       CAST(grouping(department_id) AS INTEGER) AS is_dept_total,
       CAST(grouping(job_id) AS INTEGER) AS is_job_total
FROM employees GROUP BY CUBE (department_id, job_id)
"""

DEPT_JOB_GROUPING_SETS_SQL = """
SELECT department_id, job_id, count(*) AS emp_count, sum(salary) AS total_salary,
       CASE WHEN grouping(job_id) = 1 THEN 'department' ELSE 'job' END AS grouping_level
FROM employees GROUP BY GROUPING SETS ((department_id), (job_id))
"""


# ---------------------------------------------------------------------------
# Per-department statistics
# ---------------------------------------------------------------------------

def department_stats(employees: DataFrame) -> DataFrame:
    """One row per non-NULL department_id with counts and sums (partial aggregation)."""
    return (
        employees.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("salary").alias("salary_sum"),
            F.count("salary").alias("n_salaries"),
            F.min("salary").alias("salary_min"),
            F.max("salary").alias("salary_max"),
            F.count("commission_pct").alias("n_commissions"),
            F.sum("performance_score").alias("score_sum"),
            F.count("performance_score").alias("n_scores"),
        )
    )


def department_headcount_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and pay statistics per department, empty departments with zero counts."""
    stats = department_stats(employees)
    return departments.join(stats, "department_id", "left").select(
        "department_id",
        "department_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("emp_count"),
        F.coalesce("salary_sum", F.lit(0)).cast("decimal(18,2)").alias("total_salary"),
        F.col("salary_min").alias("min_salary"),
        F.col("salary_max").alias("max_salary"),
        F.when(F.col("n_salaries") > 0, F.col("salary_sum").cast("double") / F.col("n_salaries")).alias("avg_salary"),
        F.coalesce("n_commissions", F.lit(0)).cast("bigint").alias("commission_count"),
    )


def department_headcount(spark, root):
    """Headcount and pay statistics for every department, empty departments included."""
    return department_headcount_of(_emp(spark, root), _dept(spark, root))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.department_id, d.department_name, count(e.employee_id) AS emp_count,
       coalesce(sum(e.salary), 0) AS total_salary, min(e.salary) AS min_salary, max(e.salary) AS max_salary,
       CAST(sum(e.salary) AS DOUBLE) / count(e.salary) AS avg_salary,
       count(e.commission_pct) AS commission_count
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


def department_payroll_of(employees: DataFrame, departments: DataFrame, min_headcount: int = 3,
                          min_avg_salary: int = 8000) -> DataFrame:
    """Departments with more than ``min_headcount`` rows and a mean salary above ``min_avg_salary``.

    The employee side is aggregated before the join, so the join sees one row per
    department; the mean test is done exactly in decimals (sum > bound * count).
    """
    stats = department_stats(employees)
    return (
        stats.join(departments.select("department_id", "department_name"), "department_id", "inner")
        .where((F.col("n_rows") > min_headcount) & (F.col("salary_sum") > F.lit(min_avg_salary) * F.col("n_salaries")))
        .select(
            "department_id",
            "department_name",
            F.col("n_rows").alias("headcount"),
            F.col("salary_sum").cast("decimal(18,2)").alias("total_salary"),
            (F.col("salary_sum").cast("double") / F.col("n_salaries")).alias("avg_salary"),
        )
    )


def department_payroll(spark, root):
    """Total and mean salary for departments with more than three employees and mean pay above 8000."""
    return department_payroll_of(_emp(spark, root), _dept(spark, root))


DEPARTMENT_PAYROLL_SQL = """
SELECT d.department_id, d.department_name, count(*) AS headcount, sum(e.salary) AS total_salary,
       CAST(sum(e.salary) AS DOUBLE) / count(e.salary) AS avg_salary
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
HAVING count(*) > 3 AND avg(e.salary) > 8000
"""

COMPANY_NAME = "Tessera Holdings"


def department_report_of(employees: DataFrame, departments: DataFrame, company: str = COMPANY_NAME) -> DataFrame:
    """Report card per department: title, headcount, total and mean pay, mean score (0 when empty)."""
    stats = department_stats(employees)
    mean_salary = round_half_even(F.col("salary_sum").cast("decimal(38,10)") / F.col("n_salaries"), 2)
    mean_score = round_half_even(F.col("score_sum").cast("decimal(38,10)") / F.col("n_scores"), 2)
    return departments.join(stats, "department_id", "left").select(
        "department_id",
        F.concat(F.lit(company + " - "), F.col("department_name"), F.lit(" Department Report")).alias("title"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("employee_count"),
        F.coalesce("salary_sum", F.lit(0)).cast("decimal(18,2)").alias("total_salary"),
        F.coalesce(F.when(F.col("n_salaries") > 0, mean_salary).cast("double"), F.lit(0.0)).alias("average_salary"),
        F.coalesce(F.when(F.col("n_scores") > 0, mean_score).cast("double"), F.lit(0.0)).alias("average_score"),
    )


def department_report(spark, root):
    """Per-department report card with zeros for empty departments."""
    return department_report_of(_emp(spark, root), _dept(spark, root))


def _half_even_hundredths_sql(num: str, den: str) -> str:
    """DuckDB text for num / den rounded half to even at two places, in exact integer arithmetic."""
    q = f"(CAST(({num}) * 100 AS HUGEINT) // ({den}))"
    r = f"(CAST(({num}) * 100 AS HUGEINT) % ({den}))"
    return (f"CAST({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100")


DEPARTMENT_REPORT_SQL = f"""
SELECT d.department_id, '{COMPANY_NAME} - ' || d.department_name || ' Department Report' AS title,
       count(e.employee_id) AS employee_count, coalesce(sum(e.salary), 0) AS total_salary,
       CASE WHEN count(e.salary) > 0 THEN {_half_even_hundredths_sql("sum(e.salary)", "count(e.salary)")} ELSE 0 END AS average_salary,
       CASE WHEN count(e.performance_score) > 0
            THEN {_half_even_hundredths_sql("sum(e.performance_score)", "count(e.performance_score)")} ELSE 0 END AS average_score
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


# ---------------------------------------------------------------------------
# Ranking within departments
# ---------------------------------------------------------------------------

def top_distinct_salaries_of(employees: DataFrame, n: int = 3) -> DataFrame:
    """Employees whose salary is among the ``n`` highest distinct salaries of their department.

    Distinct (department, salary) pairs are ranked, so the window sees at most one row
    per salary value and Spark's per-partition group limit keeps only ``n`` of them
    before the shuffle.  Rows with a NULL department or salary compare with nothing:
    no salary is above them, so they are kept with rank 1.
    """
    known = employees.where(F.col("department_id").isNotNull() & F.col("salary").isNotNull())
    w = Window.partitionBy("department_id").orderBy(F.col("salary").desc())
    top = (
        known.select("department_id", "salary").distinct()
        .withColumn("salary_rank", F.dense_rank().over(w))
        .where(F.col("salary_rank") <= n)
    )
    ranked = known.join(top, ["department_id", "salary"], "inner")
    unranked = employees.where(F.col("department_id").isNull() | F.col("salary").isNull()).withColumn("salary_rank", F.lit(1))
    cols = ["employee_id", "department_id", "salary", F.col("salary_rank").cast("int").alias("salary_rank")]
    return ranked.select(*cols).unionByName(unranked.select(*cols))


def top_three_distinct_salaries(spark, root):
    """Employees whose salary is among the three highest distinct salaries of their department."""
    return top_distinct_salaries_of(_emp(spark, root), 3)


TOP_THREE_DISTINCT_SALARIES_SQL = """
SELECT e.employee_id, e.department_id, e.salary,
       CAST(1 + (SELECT count(DISTINCT x.salary) FROM employees x
                 WHERE x.department_id = e.department_id AND x.salary > e.salary) AS INTEGER) AS salary_rank
FROM employees e
WHERE (SELECT count(DISTINCT x.salary) FROM employees x
       WHERE x.department_id = e.department_id AND x.salary > e.salary) < 3
"""


def top_earner_per_department_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The best-paid employee per department (NULL salary lowest, lowest id on ties).

    ``max_by`` over an ordering struct is an ordinary aggregate, so each partition
    sends one candidate per department to the shuffle.
    """
    order_key = F.struct(F.col("salary").isNotNull(), F.col("salary"), -F.col("employee_id"))
    best = (
        employees.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.max_by(F.struct("employee_id", "first_name", "last_name", "salary"), order_key).alias("best"))
    )
    return best.join(departments.select("department_id", "department_name"), "department_id", "inner").select(
        "department_id", "department_name", "best.employee_id", "best.first_name", "best.last_name", "best.salary"
    )


def top_earner_per_department(spark, root):
    """The best-paid employee of each department (lowest id on ties)."""
    return top_earner_per_department_of(_emp(spark, root), _dept(spark, root))


TOP_EARNER_PER_DEPARTMENT_SQL = """
SELECT department_id, department_name, employee_id, first_name, last_name, salary FROM (
  SELECT d.department_id, d.department_name, e.employee_id, e.first_name, e.last_name, e.salary,
         row_number() OVER (PARTITION BY d.department_id ORDER BY e.salary DESC NULLS LAST, e.employee_id) AS rn
  FROM employees e JOIN departments d ON e.department_id = d.department_id) t
WHERE rn = 1
"""


def earliest_hires_of(employees: DataFrame) -> DataFrame:
    """Employees hired first in their department, ties kept; NULL department or date compares with nothing."""
    first = employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.min("hire_date").alias("first_hire")
    )
    e = employees.join(first, "department_id", "left")
    keep = F.col("department_id").isNull() | F.col("hire_date").isNull() | (F.col("hire_date") <= F.col("first_hire"))
    return e.where(keep).select("employee_id", "department_id", "hire_date")


def earliest_hires(spark, root):
    """Employees hired first in their department, ties kept."""
    return earliest_hires_of(_emp(spark, root))


EARLIEST_HIRES_SQL = """
SELECT e.employee_id, e.department_id, e.hire_date FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees x WHERE x.department_id = e.department_id AND x.hire_date < e.hire_date)
"""


def above_department_average_of(employees: DataFrame) -> DataFrame:
    """Employees paid more than their department's mean salary (compared exactly in decimals)."""
    stats = department_stats(employees).where(F.col("n_salaries") > 0)
    return (
        employees.where(F.col("salary").isNotNull())
        .join(stats.select("department_id", "salary_sum", "n_salaries"), "department_id", "inner")
        .where(F.col("salary") * F.col("n_salaries") > F.col("salary_sum"))
        .select("employee_id", "department_id", "salary",
                (F.col("salary_sum").cast("double") / F.col("n_salaries")).alias("dept_avg"))
    )


def above_department_average(spark, root):
    """Employees paid more than their department's mean salary."""
    return above_department_average_of(_emp(spark, root))


ABOVE_DEPARTMENT_AVERAGE_SQL = """
SELECT e.employee_id, e.department_id, e.salary, a.dept_avg
FROM employees e
JOIN (SELECT department_id, CAST(sum(salary) AS DOUBLE) / count(salary) AS dept_avg, sum(salary) AS s, count(salary) AS n
      FROM employees WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(salary) > 0) a
  ON e.department_id = a.department_id
WHERE e.salary * a.n > a.s
"""


def departments_above_company_average_of(employees: DataFrame) -> DataFrame:
    """Departments whose mean salary exceeds the company mean (exact decimal comparison)."""
    company = employees.agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
    company_sum = company.select("s").scalar()
    company_n = company.select("n").scalar()
    stats = department_stats(employees).where(F.col("n_salaries") > 0)
    return stats.where(F.col("salary_sum") * company_n > company_sum * F.col("n_salaries")).select(
        "department_id",
        (F.col("salary_sum").cast("double") / F.col("n_salaries")).alias("avg_salary"),
        (company_sum.cast("double") / company_n).alias("company_avg"),
    )


def departments_above_company_average(spark, root):
    """Departments whose mean salary exceeds the company mean."""
    return departments_above_company_average_of(_emp(spark, root))


DEPARTMENTS_ABOVE_COMPANY_AVERAGE_SQL = """
SELECT department_id, CAST(sum(salary) AS DOUBLE) / count(salary) AS avg_salary,
       (SELECT CAST(sum(salary) AS DOUBLE) / count(salary) FROM employees) AS company_avg
FROM employees WHERE department_id IS NOT NULL
GROUP BY department_id
HAVING count(salary) > 0
   AND sum(salary) * (SELECT count(salary) FROM employees) > (SELECT sum(salary) FROM employees) * count(salary)
"""


def salary_share_of(employees: DataFrame) -> DataFrame:
    """Each salary as a percentage of the company total (a scalar subquery, not a global window)."""
    total = employees.agg(F.sum("salary")).scalar()
    pct = F.when(total != 0, F.col("salary").cast("double") / total.cast("double") * 100)
    return employees.select("employee_id", "salary", pct.alias("pct_of_total"))


def salary_share(spark, root):
    """Each salary as a percentage of the company total."""
    return salary_share_of(_emp(spark, root))


SALARY_SHARE_SQL = """
SELECT employee_id, salary,
       CASE WHEN (SELECT sum(salary) FROM employees) <> 0
            THEN CAST(salary AS DOUBLE) / CAST((SELECT sum(salary) FROM employees) AS DOUBLE) * 100 END AS pct_of_total
FROM employees
"""


def top_salaries_with_ties_of(employees: DataFrame, k: int = 10) -> DataFrame:
    """Employees whose salary equals a salary of the ``k`` best-paid rows (ties beyond k kept)."""
    top = employees.where(F.col("salary").isNotNull()).orderBy(F.col("salary").desc()).limit(k).select("salary")
    return employees.join(F.broadcast(top.distinct()), "salary", "left_semi").select("employee_id", "salary")


def top_salaries_with_ties(spark, root):
    """Employees whose salary equals a salary of the ten best-paid rows."""
    return top_salaries_with_ties_of(_emp(spark, root), 10)


TOP_SALARIES_WITH_TIES_SQL = """
SELECT employee_id, salary FROM employees
WHERE salary IN (SELECT salary FROM employees WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 10)
"""


def top_departments_by_total_of(employees: DataFrame, k: int = 3) -> DataFrame:
    """Department groups whose total salary is among the ``k`` highest totals, ties kept."""
    totals = employees.groupBy("department_id").agg(F.sum("salary").alias("total_salary"))
    top = totals.where(F.col("total_salary").isNotNull()).orderBy(F.col("total_salary").desc()).limit(k)
    return totals.join(F.broadcast(top.select("total_salary").distinct()), "total_salary", "left_semi").select(
        "department_id", "total_salary"
    )


def top_departments_by_total(spark, root):
    """Departments whose total salary is among the three highest totals, ties kept."""
    return top_departments_by_total_of(_emp(spark, root), 3)


TOP_DEPARTMENTS_BY_TOTAL_SQL = """
WITH t AS (SELECT department_id, sum(salary) AS total_salary FROM employees GROUP BY department_id)
SELECT department_id, total_salary FROM t
WHERE total_salary IN (SELECT total_salary FROM t WHERE total_salary IS NOT NULL ORDER BY total_salary DESC LIMIT 3)
"""


def highest_paid_record_of(employees: DataFrame) -> DataFrame:
    """The whole record of the best-paid employee (lowest id on ties); no row without salaries."""
    return (
        employees.where(F.col("salary").isNotNull())
        .orderBy(F.col("salary").desc(), F.col("employee_id").asc())
        .limit(1)
        .select("employee_id", "first_name", "last_name", "department_id", "job_id", "salary", "performance_score")
    )


def highest_paid_record(spark, root):
    """The whole record of the best-paid employee."""
    return highest_paid_record_of(_emp(spark, root))


HIGHEST_PAID_RECORD_SQL = """
SELECT employee_id, first_name, last_name, department_id, job_id, salary, performance_score
FROM employees WHERE salary IS NOT NULL ORDER BY salary DESC, employee_id LIMIT 1
"""

TENURE_AS_OF = dt.date(2026, 1, 1)


def tenure_by_department_of(employees: DataFrame, as_of: dt.date = TENURE_AS_OF) -> DataFrame:
    """Mean years of service per department (NULL is a group) as of a fixed date."""
    years = F.months_between(F.lit(as_of), F.col("hire_date"), roundOff=False) / 12
    return employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg(years).alias("avg_tenure_years"),
    )


def tenure_by_department(spark, root):
    """Mean years of service per department as of a fixed date."""
    return tenure_by_department_of(_emp(spark, root))


TENURE_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS employees,
       avg(((year(DATE '2026-01-01') - year(hire_date)) * 12 + (month(DATE '2026-01-01') - month(hire_date))
            + CASE WHEN day(DATE '2026-01-01') = day(hire_date)
                     OR (last_day(DATE '2026-01-01') = DATE '2026-01-01' AND last_day(hire_date) = hire_date) THEN 0
                   ELSE (day(DATE '2026-01-01') - day(hire_date)) / 31.0 END) / 12.0) AS avg_tenure_years
FROM employees GROUP BY department_id
"""


# ---------------------------------------------------------------------------
# Departments with or without staff
# ---------------------------------------------------------------------------

def all_commission_departments_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments with staff where every employee has a commission."""
    stats = employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("commission_pct").isNull()).alias("without_commission"),
    )
    return (
        departments.join(stats, "department_id", "inner")
        .where(F.col("without_commission") == 0)
        .select("department_id", "department_name", "headcount")
    )


def all_commission_departments(spark, root):
    """Departments with staff in which everyone earns a commission."""
    return all_commission_departments_of(_emp(spark, root), _dept(spark, root))


ALL_COMMISSION_DEPARTMENTS_SQL = """
SELECT d.department_id, d.department_name,
       (SELECT count(*) FROM employees e WHERE e.department_id = d.department_id) AS headcount
FROM departments d
WHERE EXISTS (SELECT 1 FROM employees e WHERE e.department_id = d.department_id)
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.department_id = d.department_id AND e.commission_pct IS NULL)
"""


def departments_without_staff_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments no employee row points at (the employee side is reduced to distinct ids first)."""
    staffed = employees.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    return departments.join(staffed, "department_id", "left_anti").select("department_id", "department_name", "manager_id")


def departments_without_staff(spark, root):
    """Departments no employee belongs to."""
    return departments_without_staff_of(_emp(spark, root), _dept(spark, root))


DEPARTMENTS_WITHOUT_STAFF_SQL = """
SELECT d.department_id, d.department_name, d.manager_id FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.department_id = d.department_id)
"""


def direct_report_counts_of(employees: DataFrame) -> DataFrame:
    """Direct reports and distinct jobs among them for every employee, zero included."""
    reports = employees.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_distinct("job_id").alias("distinct_jobs"),
    )
    return (
        employees.select("employee_id")
        .join(reports.withColumnRenamed("manager_id", "employee_id"), "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce("distinct_jobs", F.lit(0)).cast("bigint").alias("distinct_jobs"),
        )
    )


def direct_report_counts(spark, root):
    """Direct reports and distinct jobs among them for every employee."""
    return direct_report_counts_of(_emp(spark, root))


DIRECT_REPORT_COUNTS_SQL = """
SELECT e.employee_id,
       (SELECT count(*) FROM employees r WHERE r.manager_id = e.employee_id) AS direct_reports,
       (SELECT count(DISTINCT r.job_id) FROM employees r WHERE r.manager_id = e.employee_id) AS distinct_jobs
FROM employees e
"""


# ---------------------------------------------------------------------------
# Joins: reconcile, manager lookups, detail
# ---------------------------------------------------------------------------

def join_reconcile_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Full reconciliation of employees and departments on department_id.

    Written as a left join (employees to the small departments table) plus the
    departments no employee matches, instead of a full outer join: both halves keep
    the large side streaming and let the small side be broadcast, and a department
    holding a third of all employees does not become one sort-merge task.
    """
    d = departments.select("department_id", "department_name")
    matched_or_emp = employees.select("employee_id", "department_id").join(
        d.withColumn("_hit", F.lit(True)), "department_id", "left"
    )
    left_part = matched_or_emp.select(
        "employee_id",
        "department_id",
        "department_name",
        F.when(F.col("_hit"), F.lit("Matched")).otherwise(F.lit("Emp Only")).alias("match_status"),
    )
    staffed = employees.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    dept_only = d.join(staffed, "department_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("employee_id"), "department_id", "department_name", F.lit("Dept Only").alias("match_status")
    )
    return left_part.unionByName(dept_only)


def join_reconcile(spark, root):
    """Employees and departments reconciled: matched, employee only, department only."""
    return join_reconcile_of(_emp(spark, root), _dept(spark, root))


JOIN_RECONCILE_SQL = """
SELECT employee_id, department_id, department_name, 'Matched' AS match_status
FROM employees JOIN (SELECT department_id, department_name FROM departments) d USING (department_id)
UNION ALL
SELECT employee_id, department_id, NULL, 'Emp Only' FROM employees
WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT NULL, department_id, department_name, 'Dept Only' FROM departments
WHERE department_id NOT IN (SELECT department_id FROM employees WHERE department_id IS NOT NULL)
"""


def _managers(employees: DataFrame) -> DataFrame:
    return employees.select(
        F.col("employee_id").alias("m_id"),
        F.col("first_name").alias("m_first"),
        F.col("last_name").alias("m_last"),
        F.col("manager_id").alias("m_manager_id"),
        F.col("salary").alias("m_salary"),
        F.col("hire_date").alias("m_hire_date"),
        F.col("job_id").alias("m_job_id"),
        F.col("department_id").alias("m_department_id"),
    )


def manager_chain_of(employees: DataFrame) -> DataFrame:
    """Each employee with the manager's name and the manager's manager id."""
    joined = employees.join(_managers(employees), F.col("manager_id") == F.col("m_id"), "left")
    return joined.select(
        "employee_id",
        "manager_id",
        F.when(F.col("m_id").isNotNull(), join_names("m_first", "m_last")).alias("manager_name"),
        F.col("m_manager_id").alias("grand_manager_id"),
    )


def manager_chain(spark, root):
    """Each employee with the manager's name and the manager's manager."""
    return manager_chain_of(_emp(spark, root))


MANAGER_CHAIN_SQL = """
SELECT e.employee_id, e.manager_id,
       CASE WHEN m.employee_id IS NOT NULL THEN concat_ws(' ', m.first_name, m.last_name) END AS manager_name,
       m.manager_id AS grand_manager_id
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id
"""


def manager_comparisons_of(employees: DataFrame) -> DataFrame:
    """Compare each employee having a known manager with that manager (NULL when either side is NULL)."""
    joined = employees.join(_managers(employees), F.col("manager_id") == F.col("m_id"), "inner")
    return joined.select(
        "employee_id",
        "manager_id",
        (F.col("salary") > F.col("m_salary")).alias("paid_more"),
        (F.col("hire_date") < F.col("m_hire_date")).alias("hired_earlier"),
        (F.col("job_id") == F.col("m_job_id")).alias("same_job"),
        (F.col("department_id") == F.col("m_department_id")).alias("same_department"),
    )


def manager_comparisons(spark, root):
    """Each employee compared with their manager on pay, hire date, job and department."""
    return manager_comparisons_of(_emp(spark, root))


MANAGER_COMPARISONS_SQL = """
SELECT e.employee_id, e.manager_id, e.salary > m.salary AS paid_more, e.hire_date < m.hire_date AS hired_earlier,
       e.job_id = m.job_id AS same_job, e.department_id = m.department_id AS same_department
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
"""


def employee_department_detail_of(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee with department name ('No Dept' on a miss), manager name and manager's department."""
    d = departments.select("department_id", "department_name")
    md = departments.select(F.col("department_id").alias("md_id"), F.col("department_name").alias("md_name"))
    joined = (
        employees.join(d, "department_id", "left")
        .join(_managers(employees), F.col("manager_id") == F.col("m_id"), "left")
        .join(md, F.col("m_department_id") == F.col("md_id"), "left")
    )
    return joined.select(
        "employee_id",
        F.coalesce("department_name", F.lit("No Dept")).alias("department_name"),
        F.when(F.col("m_id").isNotNull(), join_names("m_first", "m_last")).alias("manager_name"),
        F.col("md_name").alias("manager_department_name"),
    )


def employee_department_detail(spark, root):
    """Each employee with department, manager and manager's department names."""
    return employee_department_detail_of(_emp(spark, root), _dept(spark, root))


EMPLOYEE_DEPARTMENT_DETAIL_SQL = """
SELECT e.employee_id, coalesce(d.department_name, 'No Dept') AS department_name,
       CASE WHEN m.employee_id IS NOT NULL THEN concat_ws(' ', m.first_name, m.last_name) END AS manager_name,
       md.department_name AS manager_department_name
FROM employees e
LEFT JOIN departments d ON e.department_id = d.department_id
LEFT JOIN employees m ON e.manager_id = m.employee_id
LEFT JOIN departments md ON m.department_id = md.department_id
"""


def it_department_staff_of(employees: DataFrame, departments: DataFrame, name: str = "IT") -> DataFrame:
    """Employees of the department(s) whose trimmed, upper-cased name equals ``name``."""
    wanted = departments.where(F.upper(trim_ws("department_name")) == name.upper()).select("department_id")
    return employees.join(wanted, "department_id", "left_semi").select("employee_id", "first_name", "last_name", "department_id")


def it_department_staff(spark, root):
    """Employees of the IT department, matched by name regardless of case and padding."""
    return it_department_staff_of(_emp(spark, root), _dept(spark, root))


IT_DEPARTMENT_STAFF_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.department_id FROM employees e
WHERE e.department_id IN (SELECT department_id FROM departments WHERE upper(trim(department_name, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'IT')
"""


def search_by_example(df: DataFrame, columns: list[str], equals: dict) -> DataFrame:
    """Keep rows equal to every given field value (NULL matches only NULL); return ``columns``.

    Conditions are Column expressions, never SQL text built from the values.
    """
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return df.where(cond).select(*columns)


EMPLOYEE_SEARCH_EQUALS = {"job_id": "SLS_REP", "department_id": 80}
EMPLOYEE_SEARCH_COLUMNS = ["employee_id", "last_name", "salary"]


def employee_search(spark, root):
    """Search employees by example (job SLS_REP in department 80)."""
    return search_by_example(_emp(spark, root), EMPLOYEE_SEARCH_COLUMNS, EMPLOYEE_SEARCH_EQUALS)


EMPLOYEE_SEARCH_SQL = """
SELECT employee_id, last_name, salary FROM employees
WHERE job_id IS NOT DISTINCT FROM 'SLS_REP' AND department_id IS NOT DISTINCT FROM 80
"""


# ---------------------------------------------------------------------------
# Derived columns: titles, bands, pay
# ---------------------------------------------------------------------------

# Job code -> job title; unknown codes and NULL become 'Other'.
JOB_TITLES = {
    "OPS_CLERK": "Operations Clerk",
    "OPS_LEAD": "Operations Lead",
    "ENG_DEV": "Engineer",
    "ENG_LEAD": "Engineering Lead",
    "SLS_REP": "Sales Representative",
    "SLS_MGR": "Sales Manager",
    "FIN_ANALYST": "Financial Analyst",
    "FIN_MGR": "Finance Manager",
    "HR_PARTNER": "HR Partner",
    "EXEC_DIR": "Executive Director",
}


def job_titles_of(employees: DataFrame) -> DataFrame:
    """Job title per employee from the normalised job code."""
    return employees.select("employee_id", "job_id", recode(F.upper(trim_ws("job_id")), JOB_TITLES, "Other").alias("job_title"))


def job_titles(spark, root):
    """Job codes recoded into job titles, 'Other' for unknown codes."""
    return job_titles_of(_emp(spark, root))


JOB_TITLES_SQL = """
SELECT employee_id, job_id,
       CASE upper(trim(job_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
         WHEN 'OPS_CLERK' THEN 'Operations Clerk' WHEN 'OPS_LEAD' THEN 'Operations Lead'
         WHEN 'ENG_DEV' THEN 'Engineer' WHEN 'ENG_LEAD' THEN 'Engineering Lead'
         WHEN 'SLS_REP' THEN 'Sales Representative' WHEN 'SLS_MGR' THEN 'Sales Manager'
         WHEN 'FIN_ANALYST' THEN 'Financial Analyst' WHEN 'FIN_MGR' THEN 'Finance Manager'
         WHEN 'HR_PARTNER' THEN 'HR Partner' WHEN 'EXEC_DIR' THEN 'Executive Director'
         ELSE 'Other' END AS job_title
FROM employees
"""

# Salary thresholds, highest first: (lower bound, label).
SALARY_BANDS = [(10000, "High"), (5000, "Medium")]
TAX_BRACKETS = [(10000, "20%"), (5000, "15%")]


def pay_bands_of(employees: DataFrame) -> DataFrame:
    """Salary band and tax bracket per employee; NULL salary falls to the last branch."""
    s = F.col("salary")
    return employees.select(
        "employee_id", "salary",
        band(s, SALARY_BANDS, "Low").alias("salary_band"),
        band(s, TAX_BRACKETS, "10%").alias("tax_bracket"),
    )


def pay_bands(spark, root):
    """Salary band and tax bracket per employee."""
    return pay_bands_of(_emp(spark, root))


PAY_BANDS_SQL = """
SELECT employee_id, salary,
       CASE WHEN salary >= 10000 THEN 'High' WHEN salary >= 5000 THEN 'Medium' ELSE 'Low' END AS salary_band,
       CASE WHEN salary >= 10000 THEN '20%' WHEN salary >= 5000 THEN '15%' ELSE '10%' END AS tax_bracket
FROM employees
"""


def payroll_net_of(employees: DataFrame, tax_pct: int = 10) -> DataFrame:
    """Gross (salary plus commission bonus), tax and net, each exact and then rounded half up."""
    gross = F.col("salary") + F.col("salary") * F.coalesce(F.col("commission_pct"), F.lit(0))
    tax = gross * F.lit(tax_pct) / F.lit(100)
    net = gross - tax
    return employees.select(
        "employee_id",
        round_half_up(gross, 2).cast("decimal(12,2)").alias("gross"),
        round_half_up(tax, 2).cast("decimal(12,2)").alias("tax"),
        round_half_up(net, 2).cast("decimal(12,2)").alias("net"),
    )


def payroll_net(spark, root):
    """Monthly gross, tax and net pay per employee."""
    return payroll_net_of(_emp(spark, root))


PAYROLL_NET_SQL = """
SELECT employee_id,
       CAST(round(salary + salary * coalesce(commission_pct, 0), 2) AS DECIMAL(12,2)) AS gross,
       CAST(round((salary + salary * coalesce(commission_pct, 0)) * 10 / 100, 2) AS DECIMAL(12,2)) AS tax,
       CAST(round((salary + salary * coalesce(commission_pct, 0)) - (salary + salary * coalesce(commission_pct, 0)) * 10 / 100, 2) AS DECIMAL(12,2)) AS net
FROM employees
"""


def payroll_bonus_of(employees: DataFrame, pct: int = 10) -> DataFrame:
    """Percentage bonus (half-even cents) and new total per employee."""
    bonus = round_half_even(F.col("salary") * F.lit(pct) / F.lit(100), 2).cast("decimal(10,2)")
    return employees.select("employee_id", "salary", bonus.alias("bonus"),
                            (F.col("salary") + bonus).cast("decimal(10,2)").alias("new_total"))


def payroll_bonus(spark, root):
    """A 10% bonus and the new total pay per employee."""
    return payroll_bonus_of(_emp(spark, root))


PAYROLL_BONUS_SQL = """
SELECT employee_id, salary, CAST(round_even(salary * 10 / 100, 2) AS DECIMAL(10,2)) AS bonus,
       CAST(salary + round_even(salary * 10 / 100, 2) AS DECIMAL(10,2)) AS new_total
FROM employees
"""
