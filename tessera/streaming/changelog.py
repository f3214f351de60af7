"""The employees table kept current from the change log read as a stream.

Transactions are resolved per session, so a micro-batch only re-resolves the sessions it
touches, reading only the session buckets it carries: their rows (stored so far plus
new, redeliveries dropped by seq) go through commit and savepoint resolution, and the
surviving rows replace that session's previous survivors.  Only the employees named by old or new survivors of those sessions are
re-folded, from all their current survivors (a copy of the survivors keyed by employee
bucket, each row current when its session's latest touch is its epoch) and their row in
the base snapshot.  The
current table is the base snapshot with each re-folded employee's latest state.
Transactions without an end have no effect until they end.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changelog import apply_changes, partial_undo
from tessera.session import write_parquet
from tessera.sources.tables import EMP_CHANGES_SCHEMA
from tessera.streaming.epochs import EpochStore

LOG_SCHEMA = ("seq bigint, session_id bigint, op string, savepoint string, employee_id bigint, "
              "salary decimal(8,2), op_ts timestamp_ntz, received_at timestamp_ntz")
SURVIVOR_SCHEMA = "seq bigint, session_id bigint, op string, employee_id bigint, salary decimal(8,2)"
SURVIVOR_COLS = ["seq", "session_id", "op", "employee_id", "salary"]
BUCKETS = 64


def _bucket(column: str = "session_id"):
    """State bucket of a session (redelivered copies of a row share its session, hence its
    bucket) or of an employee."""
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def _buckets_of(df: DataFrame, column: str) -> list[int]:
    return [r[0] for r in df.select(_bucket(column).alias("b")).distinct().collect()]


def _ddl(base: DataFrame) -> str:
    return ", ".join(f"{n} {t}" for n, t in base.dtypes)


def current_survivors(store: EpochStore, extra_sessions: DataFrame | None = None,
                      extra_survivors: DataFrame | None = None, before: int | None = None,
                      buckets: list[int] | None = None) -> DataFrame:
    """Survivor rows from the latest epoch that touched each session (of the given session buckets)."""
    buckets = buckets if buckets is not None else list(range(BUCKETS))
    sessions = store.read("sessions", "session_id bigint", before, buckets)
    survivors = store.read("survivors", SURVIVOR_SCHEMA, before, buckets)
    if extra_sessions is not None:
        sessions = sessions.unionByName(extra_sessions)
        survivors = survivors.unionByName(extra_survivors)
    latest = sessions.groupBy("session_id").agg(F.max("epoch").alias("epoch"))
    return survivors.join(latest, ["session_id", "epoch"], "left_semi").drop("bucket")


def apply_batch(store: EpochStore, base: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Handle one micro-batch of change-log rows (skipped when already committed)."""
    if store.is_committed(epoch):
        return
    batch = batch.withColumn("bucket", _bucket())
    buckets = [r[0] for r in batch.select("bucket").distinct().collect()]
    logged = store.read("log", LOG_SCHEMA, before=epoch, buckets=buckets)
    fresh = batch.dropDuplicates(["seq"]).join(logged.select("seq"), "seq", "left_anti")
    attempt = store.new_attempt(epoch)
    fresh = store.write(fresh, attempt, "log", epoch, bucketed=True)
    touched = store.write(fresh.select("session_id", "bucket").distinct(), attempt, "sessions", epoch, bucketed=True)

    session_rows = logged.drop("epoch", "bucket").unionByName(fresh.drop("epoch", "bucket")).join(
        touched.select("session_id"), "session_id", "left_semi"
    )
    new_survivors = store.write(
        partial_undo(session_rows).select(*SURVIVOR_COLS).withColumn("bucket", _bucket()), attempt, "survivors", epoch, bucketed=True
    )
    old_survivors = current_survivors(store, before=epoch, buckets=buckets).join(touched.select("session_id"), "session_id", "left_semi")
    affected = new_survivors.select("employee_id").unionByName(old_survivors.select("employee_id")).where(
        F.col("employee_id").isNotNull()
    ).distinct()

    store.write(new_survivors.drop("bucket", "epoch").withColumn("bucket", _bucket("employee_id")),
                attempt, "survivors_by_employee", epoch, bucketed=True)
    emp_buckets = _buckets_of(affected, "employee_id")
    candidates = (
        store.read("survivors_by_employee", SURVIVOR_SCHEMA, before=epoch, buckets=emp_buckets)
        .unionByName(new_survivors.drop("bucket").withColumn("bucket", _bucket("employee_id")))
        .join(affected, "employee_id", "left_semi")
    )
    session_buckets = _buckets_of(candidates, "session_id")
    latest = (
        store.read("sessions", "session_id bigint", before=epoch, buckets=session_buckets)
        .unionByName(touched)
        .groupBy("session_id").agg(F.max("epoch").alias("epoch"))
    )
    survivors_now = candidates.join(latest, ["session_id", "epoch"], "left_semi").drop("bucket")
    base_rows = base.join(affected, "employee_id", "left_semi")
    folded = apply_changes(base_rows, survivors_now.drop("epoch")).withColumn("present", F.lit(True))
    states = affected.join(folded, "employee_id", "left").select(
        *base.columns, F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )
    store.write(states, attempt, "table", epoch)
    store.commit(epoch, attempt)


def current_table(store: EpochStore, base: DataFrame) -> DataFrame:
    """The base snapshot with every re-folded employee's latest state."""
    states = store.read("table", _ddl(base) + ", present boolean")
    latest = states.groupBy("employee_id").agg(F.max_by(F.struct(*base.columns, "present"), F.col("epoch")).alias("s"))
    changed = latest.select("s.*")
    untouched = base.join(changed.select("employee_id"), "employee_id", "left_anti")
    return untouched.unionByName(changed.where("present").select(*base.columns))


def run_changelog_stream(spark: SparkSession, source: str, base: DataFrame, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read change-log rows from ``source`` as a stream until caught up and return the current table.

    Progress lives in ``<work_dir>/checkpoint``.  Each run writes the current table to a folder of its
    own under ``<work_dir>/table``, named by the time: the last one with a ``_SUCCESS`` file is current.
    """
    store = EpochStore(spark, f"{work_dir}/state")
    reader = spark.readStream.schema(EMP_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, epoch: apply_batch(store, base, df, epoch))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    return write_parquet(current_table(store, base), f"{work_dir}/table/{version}")
