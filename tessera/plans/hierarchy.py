"""Management-tree jobs over ``employees``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import forest_depth, nearest_above, totals_below
from tessera.operators.quality import splittable
from tessera.plans.changelog import changelog_apply
from tessera.sources.tables import read_table


def org_depth(spark, root):
    """Depth of every employee in the management tree, the top of the chain, and broken chains."""
    emp = read_table(spark, root, "employees").select("employee_id", "manager_id")
    return forest_depth(emp, "employee_id", "manager_id").select(
        "employee_id", "depth", F.col("top").alias("top_id"), "broken"
    )


def team_totals(spark, root):
    """Headcount and total salary of everyone below each manager, at any depth."""
    below = totals_below(read_table(spark, root, "employees"), "employee_id", "manager_id", "salary")
    return below.where("members > 0").select("employee_id", F.col("members").alias("team_size"), F.col("total").alias("team_salary"))


TEAM_TOTALS_SQL = """
WITH RECURSIVE below(boss, member) AS (
  SELECT m.employee_id, e.employee_id FROM employees e JOIN employees m ON e.manager_id = m.employee_id
  UNION
  SELECT b.boss, e.employee_id FROM below b JOIN employees e ON e.manager_id = b.member)
SELECT boss AS employee_id, count(*) AS team_size, CAST(coalesce(sum(salary), 0) AS DECIMAL(20,2)) AS team_salary
FROM below JOIN employees ON employee_id = member WHERE boss <> member GROUP BY boss
"""


def managers_among(employees: DataFrame, present: DataFrame) -> DataFrame:
    """Old and new manager of every employee whose id is in ``present`` (a column ``employee_id``).

    Whoever's manager has left gets the nearest one above who is still there, NULL if there is
    none or if it would be the employee."""
    ids = present.select("employee_id").where("employee_id is not null").distinct()
    above = nearest_above(employees, "employee_id", "manager_id", ids)
    successor = splittable(above.select(F.col("employee_id").alias("manager_id"), "nearest").unionByName(
        ids.select(F.col("employee_id").alias("manager_id"), F.col("employee_id").alias("nearest"))))
    staff = employees.select("employee_id", "manager_id").join(ids, "employee_id", "left_semi")
    return staff.join(successor, "manager_id", "left").select(
        "employee_id", F.col("manager_id").alias("old_manager_id"),
        F.when(F.col("nearest") != F.col("employee_id"), F.col("nearest")).alias("new_manager_id"))


def managers_after_departures(spark, root):
    """After the change log's departures, everyone's manager or the nearest one above who is still there."""
    return managers_among(read_table(spark, root, "employees"), changelog_apply(spark, root))
