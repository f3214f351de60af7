"""Account balances maintained from the ledger read as a stream.

State is kept in 64 buckets of accounts; a micro-batch reads only the buckets of the
accounts it carries.  Every micro-batch stores its new entries (redeliveries dropped by entry_id against all
entries stored so far) and re-posts, per account it touches, the suffix of that
account's history from its earliest new entry: the balance before that point comes from
the current postings, so a late entry is posted in entry_ts order and only the entries
after it are re-posted.  Postings are versioned by epoch; the current posting of an entry
is its latest version.  After the whole source has been read the balances equal the
batch posting of ``tessera.operators.ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ledger import POSTED_SCHEMA, cents_to_money, post_prepared, prepare_entries
from tessera.sources.tables import LEDGER_SCHEMA
from tessera.streaming.epochs import EpochStore

ENTRY_SCHEMA = "entry_id bigint, account_id string, entry_ts timestamp_ntz, kind string, amount decimal(14,2), received_at timestamp_ntz"
BUCKETS = 64


def _bucket():
    """State bucket of an account; redelivered copies of an entry share its account, hence its bucket."""
    return F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int")


def _order():
    return F.struct("entry_ts", "entry_id")


def current_postings(store: EpochStore, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The latest posting of every stored entry (optionally only some buckets)."""
    posted = store.read("posted", POSTED_SCHEMA, before, buckets if buckets is not None else list(range(BUCKETS)))
    latest = posted.groupBy("entry_id").agg(
        F.max_by(F.struct("account_id", "entry_ts", "accepted", "reason", "balance_cents"), F.col("epoch")).alias("p")
    )
    return latest.select("entry_id", "p.*")


def post_batch(store: EpochStore, accounts: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Handle one micro-batch of ledger entries (skipped when already committed)."""
    if store.is_committed(epoch):
        return
    batch = batch.withColumn("bucket", _bucket())
    touched = [r[0] for r in batch.select("bucket").distinct().collect()]
    stored = store.read("entries", ENTRY_SCHEMA, before=epoch, buckets=touched)
    fresh = batch.dropDuplicates(["entry_id"]).join(stored.select("entry_id"), "entry_id", "left_anti")
    attempt = store.new_attempt(epoch)
    fresh = store.write(fresh, attempt, "entries", epoch, bucketed=True)

    cuts = fresh.groupBy("account_id").agg(F.min(_order()).alias("cut"))
    before_cut = current_postings(store, before=epoch, buckets=touched).join(cuts, "account_id").where(_order() < F.col("cut"))
    start = before_cut.groupBy("account_id").agg(F.max_by(F.col("balance_cents"), _order()).alias("start_cents"))

    history = stored.drop("epoch", "bucket").unionByName(fresh.drop("epoch", "bucket"))
    suffix = history.join(cuts, "account_id").where(_order() >= F.col("cut")).drop("cut")
    prepared = prepare_entries(suffix, accounts).join(start, "account_id", "left").withColumn(
        "opening_cents", F.coalesce(F.col("start_cents"), F.col("opening_cents"))
    ).drop("start_cents")
    store.write(post_prepared(prepared).withColumn("bucket", _bucket()), attempt, "posted", epoch, bucketed=True)
    store.commit(epoch, attempt)


def balances(store: EpochStore) -> DataFrame:
    """One row per account with entries: balance after its last entry, accepted and rejected counts."""
    return current_postings(store).groupBy("account_id").agg(
        F.max_by(F.col("balance_cents"), _order()).alias("balance_cents"),
        F.count_if("accepted").alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"),
    ).select("account_id", cents_to_money("balance_cents").alias("balance"), "accepted_count", "rejected_count")


def run_ledger_stream(spark: SparkSession, source: str, accounts: DataFrame, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ledger entries from ``source`` (a path or glob) as a stream until caught up; return balances.

    Progress lives in ``<work_dir>/checkpoint``; rerunning with the same ``work_dir``
    resumes after the last committed micro-batch.
    """
    store = EpochStore(spark, f"{work_dir}/state")
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, epoch: post_batch(store, accounts, df, epoch))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return balances(store)
