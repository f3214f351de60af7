"""Exam-mark jobs: per-student reports, letter grades, totals before the first absence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.bands import band
from tessera.operators.sequences import running_sums, until_first
from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "marks")


def marks_report_of(marks: DataFrame, pass_mark: int = 35) -> DataFrame:
    """Total, mean and pass flag per student over distinct rows; NULL marks ignored, no marks is a pass."""
    m = marks.dropDuplicates()
    return m.groupBy("student_id").agg(
        F.coalesce(F.sum("mark"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("mark") / F.count("mark"), F.lit(0.0)).cast("double").alias("mean"),
        F.count("mark").alias("n_marks"),
        F.coalesce(F.bool_and(F.col("mark") >= pass_mark), F.lit(True)).alias("passed"),
    )


def marks_report(spark, root):
    """Per student: total, mean and whether every mark passes."""
    return marks_report_of(_marks(spark, root))


MARKS_REPORT_SQL = """
SELECT student_id, coalesce(sum(mark), 0) AS total,
       coalesce(CAST(sum(mark) AS DOUBLE) / count(mark), 0.0) AS mean, count(mark) AS n_marks,
       coalesce(bool_and(mark >= 35), true) AS passed
FROM (SELECT DISTINCT * FROM marks) t GROUP BY student_id
"""

# Letter grades by lower bound, best first; anything lower is F.
GRADE_SCALE = [(90, "A"), (80, "B"), (70, "C"), (60, "D")]


def grade_scores_of(marks: DataFrame) -> DataFrame:
    """Letter grade per mark row; 'invalid' outside 0-100, NULL for a NULL mark."""
    m = F.col("mark")
    grade = F.when(m.isNull(), F.lit(None).cast("string")).when((m < 0) | (m > 100), F.lit("invalid")).otherwise(
        band(m, GRADE_SCALE, "F")
    )
    return marks.select("student_id", "subject", "term", "mark", grade.alias("grade"))


def grade_scores(spark, root):
    """Letter grade for every mark."""
    return grade_scores_of(_marks(spark, root))


GRADE_SCORES_SQL = """
SELECT student_id, subject, term, mark,
       CASE WHEN mark IS NULL THEN NULL WHEN mark < 0 OR mark > 100 THEN 'invalid'
            WHEN mark >= 90 THEN 'A' WHEN mark >= 80 THEN 'B' WHEN mark >= 70 THEN 'C' WHEN mark >= 60 THEN 'D'
            ELSE 'F' END AS grade
FROM marks
"""

MARK_ORDER = ["recorded_at", "subject", "term", "_mark_missing", "mark"]


def marks_until_absent_of(marks: DataFrame) -> DataFrame:
    """Per student: count, sum and mean of the marks recorded before the first missing mark."""
    m = marks.dropDuplicates().withColumn("_mark_missing", F.col("mark").isNull())
    found = until_first(m, ["student_id"], MARK_ORDER, F.col("_mark_missing"), {"n_before": F.lit(1), "sum_before": F.col("mark")})
    return found.select(
        "student_id",
        F.col("n_before").cast("bigint").alias("n_before"),
        F.col("sum_before").cast("bigint").alias("sum_before"),
        F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).otherwise(0.0).alias("mean_before"),
    )


def marks_until_absent(spark, root):
    """Per student: count, sum and mean of the marks before the first missing one."""
    return marks_until_absent_of(_marks(spark, root))


MARKS_UNTIL_ABSENT_SQL = """
WITH m AS (SELECT DISTINCT * FROM marks),
o AS (SELECT *, count(*) FILTER (WHERE mark IS NULL) OVER (
        PARTITION BY student_id ORDER BY recorded_at, subject, term, mark NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stops FROM m)
SELECT student_id, count(mark) FILTER (WHERE stops = 0) AS n_before,
       coalesce(sum(mark) FILTER (WHERE stops = 0), 0) AS sum_before,
       coalesce(CAST(sum(mark) FILTER (WHERE stops = 0) AS DOUBLE) / count(mark) FILTER (WHERE stops = 0), 0.0) AS mean_before
FROM o GROUP BY student_id
"""


def marks_geometric_mean_of(marks: DataFrame) -> DataFrame:
    """Per student the product of the valid marks and their geometric mean.

    Logarithms are summed, so the mean stays right where the product is beyond a double.
    """
    valid = marks.dropDuplicates().where(F.col("mark").between(0, 100))
    return valid.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_marks"),
        F.product(F.col("mark").cast("double")).alias("product"),
        F.when(F.min("mark") == 0, F.lit(0.0)).otherwise(F.exp(F.avg(F.ln("mark")))).alias("geometric_mean"),
    ).withColumn("product", F.when(F.col("geometric_mean") == 0, F.lit(0.0)).otherwise(F.col("product")))


def marks_geometric_mean(spark, root):
    """Product and geometric mean of every student's marks."""
    return marks_geometric_mean_of(read_table(spark, root, "marks"))


MARKS_GEOMETRIC_MEAN_SQL = """
SELECT student_id, count(*) AS n_marks, product(mark) AS product,
       CASE WHEN min(mark) = 0 THEN 0.0 ELSE pow(2, avg(log2(greatest(mark, 1)))) END AS geometric_mean
FROM (SELECT DISTINCT * FROM marks) m WHERE mark BETWEEN 0 AND 100 GROUP BY student_id
"""


def term_rankings_of(marks: DataFrame) -> DataFrame:
    """Per student and term: mean mark, rank within the term and change since the student's previous term.

    Ranks come from the number of students per distinct mean, so no task sees all students of a term.
    """
    given = marks.dropDuplicates().where("mark is not null")
    means = cut_lineage(given.groupBy("student_id", "term").agg((F.sum("mark") / F.count("mark")).alias("mean")))
    sizes = means.groupBy("term", "mean").agg(F.count(F.lit(1)).alias("n")).withColumn("order", -F.col("mean"))
    above = running_sums(sizes, ["term"], ["order"], {"above": F.col("n")}, inclusive=False)
    previous = F.lag("mean").over(Window.partitionBy("student_id").orderBy("term"))
    return means.withColumn("change", F.col("mean") - previous).join(above, ["term", "mean"]).select(
        "student_id", "term", "mean", (F.col("above") + 1).cast("bigint").alias("term_rank"), "change")


def term_rankings(spark, root):
    """All students ranked within each term by mean mark, with the change since their previous term."""
    return term_rankings_of(_marks(spark, root))


TERM_RANKINGS_SQL = """
WITH m AS (SELECT student_id, term, CAST(sum(mark) AS DOUBLE) / count(*) AS mean
           FROM (SELECT DISTINCT * FROM marks) WHERE mark IS NOT NULL GROUP BY student_id, term)
SELECT student_id, term, mean, rank() OVER (PARTITION BY term ORDER BY mean DESC) AS term_rank,
       mean - lag(mean) OVER (PARTITION BY student_id ORDER BY term) AS change
FROM m
"""
