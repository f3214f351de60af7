"""Running allowed/denied counts per user from access requests read as a stream.

A streaming aggregation keyed by username (state kept in the checkpoint) emits, in
update mode, only the users a micro-batch changed; each emission is stored per epoch and
the sink table is the latest emission per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.access import is_allowed
from tessera.sources.tables import ACCESS_REQUESTS_SCHEMA
from tessera.streaming.epochs import EpochStore

COUNTS_SCHEMA = "username string, allowed bigint, denied bigint, last_request_at timestamp_ntz"


def store_counts(store: EpochStore, batch: DataFrame, epoch: int) -> None:
    """Store one micro-batch of updated per-user counts (skipped when already committed)."""
    if store.is_committed(epoch):
        return
    attempt = store.new_attempt(epoch)
    store.write(batch, attempt, "counts", epoch)
    store.commit(epoch, attempt)


def current_counts(store: EpochStore) -> DataFrame:
    """The latest counts of every user."""
    emitted = store.read("counts", COUNTS_SCHEMA)
    latest = emitted.groupBy("username").agg(
        F.max_by(F.struct("allowed", "denied", "last_request_at"), F.col("epoch")).alias("c")
    )
    return latest.select("username", "c.allowed", "c.denied", "c.last_request_at")


def run_request_audit_stream(spark: SparkSession, source: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read access requests from ``source`` as a stream until caught up; return the counts per user."""
    store = EpochStore(spark, f"{work_dir}/state")
    reader = spark.readStream.schema(ACCESS_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ok = is_allowed("role", "action")
    counts = reader.parquet(source).groupBy("username").agg(
        F.count_if(ok).alias("allowed"),
        F.count_if(~ok).alias("denied"),
        F.max("requested_at").alias("last_request_at"),
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: store_counts(store, df, epoch))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_counts(store)
