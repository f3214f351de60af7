"""Jobs over the employee change log ``emp_changes``.

``changelog_apply`` writes the next employees snapshot with a small commit protocol:
the snapshot goes to a fresh folder, and only after it is complete a state record
(digest of the input, highest seq applied, snapshot folder) is appended under
``<out>/_state``.  A rerun that finds a state of the same input returns that snapshot; a run stopped before its state record leaves only an unreferenced folder, and
the rerun rebuilds from the original snapshot, so no change is ever applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import changelog as CL
from tessera.operators.quality import splittable
from tessera.operators.sequences import latest_before, running_sums
from tessera.session import cut_lineage, new_output_dir, work_dir, write_parquet
from tessera.sources.tables import read_table

OUT_COLS = ["seq", "session_id", "op", "employee_id", "salary"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "emp_changes")


def changelog_committed(spark, root):
    """Data changes whose transaction ended in COMMIT."""
    return CL.committed(_log(spark, root)).select(*OUT_COLS)


def changelog_partial_undo(spark, root):
    """Committed data changes that also survive ROLLBACK TO SAVEPOINT."""
    return CL.partial_undo(_log(spark, root)).select(*OUT_COLS)


_TXN_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM emp_changes ORDER BY seq),
t AS (SELECT *, coalesce(count(*) FILTER (WHERE op IN ('COMMIT', 'ROLLBACK')) OVER (
        PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS txn FROM l),
o AS (SELECT session_id, txn, op AS outcome FROM t WHERE op IN ('COMMIT', 'ROLLBACK')),
c AS (SELECT t.* FROM t JOIN o ON t.session_id = o.session_id AND t.txn = o.txn
      WHERE o.outcome = 'COMMIT' AND t.op NOT IN ('COMMIT', 'ROLLBACK'))
"""

CHANGELOG_COMMITTED_SQL = _TXN_SQL + """
SELECT seq, session_id, op, employee_id, salary FROM c WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
"""

CHANGELOG_PARTIAL_UNDO_SQL = _TXN_SQL + """
, r AS (
  SELECT rb.session_id, rb.txn, rb.seq AS e,
         (SELECT max(sp.seq) FROM c sp WHERE sp.session_id = rb.session_id AND sp.txn = rb.txn AND sp.op = 'SAVEPOINT'
            AND lower(sp.savepoint) = lower(rb.savepoint) AND sp.seq < rb.seq) AS s
  FROM c rb WHERE rb.op = 'ROLLBACK_TO')
SELECT d.seq, d.session_id, d.op, d.employee_id, d.salary FROM c d
WHERE d.op IN ('INSERT', 'UPDATE', 'DELETE')
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.session_id = d.session_id AND r.txn = d.txn AND r.s < d.seq AND d.seq < r.e)
"""


STATE = "log_state string, applied_high_seq long, snapshot string"


def _read_states(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(STATE).json(f"{out_dir}/_state")
    except AnalysisException:
        return None


def log_state(*tables: DataFrame) -> str:
    """A digest of the rows of the tables; a late row changes it whatever its ``seq``, order doesn't."""
    sums = (t.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*t.columns)), F.sum(F.hash(*t.columns).cast("long"))).first() for t in tables)
    return ";".join(",".join(map(str, row)) for row in sums)


def apply_log_to_snapshot(spark: SparkSession, base: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    """Write ``base`` with the surviving changes of ``log`` applied under ``out_dir``; resumable.

    A finished snapshot is returned as it is when neither ``base`` nor the log has changed
    since; otherwise the whole log is replayed on ``base``, so late rows take their place.
    """
    state = log_state(base, log)
    states = _read_states(spark, out_dir)
    done = [] if states is None else states.where(F.col("log_state") == state).limit(1).collect()
    if done:
        return spark.read.parquet(done[0]["snapshot"])
    survivors = CL.partial_undo(log)
    applied_high = survivors.agg(F.max("seq")).first()[0]
    snapshot_dir = f"{out_dir}/snapshot/{uuid.uuid4().hex}"
    stored = write_parquet(CL.apply_changes(base, survivors), snapshot_dir)
    spark.createDataFrame([(state, applied_high, snapshot_dir)], STATE).coalesce(1).write.mode("append").json(f"{out_dir}/_state")
    return stored


def changelog_apply(spark, root):
    """Replay the surviving change log onto the employees snapshot and write the next snapshot."""
    out = work_dir(spark, "changelog_apply")
    return apply_log_to_snapshot(spark, read_table(spark, root, "employees"), _log(spark, root), out)


def new_hire_rows(log: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One candidate row per employee_id from committed, not undone INSERTs (highest seq wins)."""
    inserts = CL.partial_undo(log).where((F.col("op") == "INSERT") & F.col("employee_id").isNotNull())
    latest = inserts.groupBy("employee_id").agg(F.max_by(F.col("salary"), F.col("seq")).alias("salary"))
    return latest.select(*[
        (F.col(name) if name in ("employee_id", "salary") else F.lit(None)).cast(dtype).alias(name) for name, dtype in columns
    ])


def append_new_hires(spark: SparkSession, table_path: str, log: DataFrame) -> DataFrame:
    """Append to the stored employees table the new hires not already on file; idempotent."""
    current = spark.read.parquet(table_path)
    fresh = new_hire_rows(log, current.dtypes).join(current.select("employee_id"), "employee_id", "left_anti")
    staged = write_parquet(fresh, f"{table_path}_staging/{uuid.uuid4().hex}")
    staged.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def new_hire_append(spark, root):
    """Copy employees to a stored table, then append committed new hires not yet on file."""
    table_path = new_output_dir(spark, "new_hire_append") + "/employees"
    write_parquet(read_table(spark, root, "employees"), table_path)
    return append_new_hires(spark, table_path, _log(spark, root))


NEW_HIRE_APPEND_SQL = CHANGELOG_PARTIAL_UNDO_SQL.replace(
    "SELECT d.seq, d.session_id, d.op, d.employee_id, d.salary FROM c d",
    "SELECT d.seq, d.session_id, d.op, d.employee_id, d.salary FROM c d", 1
)
NEW_HIRE_APPEND_SQL = NEW_HIRE_APPEND_SQL.replace("\nSELECT d.seq,", "\n, s AS (SELECT d.seq,", 1) + """)
SELECT * FROM employees
UNION ALL
SELECT employee_id, NULL, NULL, NULL, NULL, NULL, NULL, arg_max(salary, seq), NULL, NULL, NULL, NULL, NULL
FROM s WHERE op = 'INSERT' AND employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
GROUP BY employee_id
"""


def acting_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that have an effect: an INSERT of someone absent, an UPDATE or DELETE of someone present.

    The latest INSERT or DELETE before a change decides whether its employee is on file, else ``base``."""
    named = changes.where("employee_id is not null").select("employee_id", "seq", "op", "salary", "op_ts")
    decides = F.when(F.col("op") != "UPDATE", F.col("op"))
    placed = cut_lineage(latest_before(named, ["employee_id"], ["seq"], decides, "last_op"))
    on_file = splittable(base.select("employee_id").distinct()).withColumn("on_file", F.lit(True))
    present = F.coalesce(F.col("last_op") == "INSERT", F.col("on_file"), F.lit(False))
    return placed.join(on_file, "employee_id", "left").where((F.col("op") == "INSERT") != present).drop("last_op", "on_file")


def salary_periods(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Each salary that ``changes`` gave an employee, with the period it was in force."""
    acting = acting_changes(base, changes)
    numbered = cut_lineage(running_sums(acting, ["employee_id"], ["seq"], {
        "place": F.lit(1), "version": F.when(F.col("op") != "DELETE", 1)}))
    following = numbered.select("employee_id", (F.col("place") - 1).alias("place"), F.col("op_ts").alias("valid_to"))
    return numbered.where("op != 'DELETE'").join(following, ["employee_id", "place"], "left").select(
        "employee_id", "version", "seq", "salary", F.col("op_ts").alias("valid_from"), "valid_to")


def salary_timeline(spark, root):
    """Salary history per employee from the surviving changes."""
    return salary_periods(read_table(spark, root, "employees"), CL.partial_undo(_log(spark, root)))


SALARY_TIMELINE_SQL = CHANGELOG_PARTIAL_UNDO_SQL.replace("\nSELECT d.seq,", "\n, s AS (SELECT d.op_ts, d.seq,", 1) + """),
b AS (SELECT *, last_value(CASE WHEN op <> 'UPDATE' THEN op END IGNORE NULLS) OVER (
        PARTITION BY employee_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_op
      FROM s WHERE employee_id IS NOT NULL),
a AS (SELECT *, lead(op_ts) OVER (PARTITION BY employee_id ORDER BY seq) AS valid_to FROM b
      WHERE (op = 'INSERT') <> coalesce(last_op = 'INSERT', employee_id IN (SELECT employee_id FROM employees)))
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY seq) AS version, seq, salary, op_ts AS valid_from, valid_to
FROM a WHERE op <> 'DELETE'
"""


def workforce_months(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Headcount, people who joined and left, and total salary per month, from the first change's month to the last one's.

    Each change adds what it alters to its month, and the months' sums are added up from ``base`` on.
    """
    acting = latest_before(acting_changes(base, changes), ["employee_id"], ["seq"], F.struct("op", "salary"), "last")
    paid = splittable(base.groupBy("employee_id").agg(F.max("salary").alias("first_salary")))
    before = F.when(F.col("last").isNull(), F.col("first_salary")).when(F.col("last.op") != "DELETE", F.col("last.salary"))
    after = F.when(F.col("op") != "DELETE", F.col("salary"))
    month = F.trunc("op_ts", "month").alias("month")
    altered = acting.join(paid, "employee_id", "left").groupBy("employee_id", month).agg(
        F.sum(F.when(F.col("op") == "INSERT", 1).when(F.col("op") == "DELETE", -1).otherwise(0)).alias("came"),
        F.sum(F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("raised"))
    monthly = altered.groupBy("month").agg(
        F.count_if(F.col("came") > 0).alias("joined"), F.count_if(F.col("came") < 0).alias("departed"), F.sum("raised").alias("raised"))
    months = changes.agg(F.trunc(F.min("op_ts"), "month").alias("low"), F.max("op_ts").cast("date").alias("high")).where(
        "low is not null").select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    start = base.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("salary"), F.lit(0)).alias("total"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    none = F.lit(0).cast("long")
    filled = months.join(monthly, "month", "left").withColumns({"joined": F.coalesce("joined", none), "departed": F.coalesce("departed", none)})
    return filled.select(
        "month", (start.select("n").scalar() + F.sum(F.col("joined") - F.col("departed")).over(so_far)).alias("headcount"), "joined", "departed",
        (start.select("total").scalar() + F.sum(F.coalesce("raised", F.lit(0))).over(so_far)).cast("decimal(20,2)").alias("total_salary"))


def workforce_by_month(spark, root):
    """Monthly history of the workforce from the surviving changes."""
    return workforce_months(read_table(spark, root, "employees"), CL.partial_undo(_log(spark, root)))
