"""Exactly-once bookkeeping for ``foreachBatch`` handlers.

Each micro-batch (epoch) writes its outputs under a fresh attempt id and then appends a
commit record naming that attempt.  Readers only ever see committed attempts, so an epoch
replayed after a failure either finds its commit (and does nothing) or writes a new
attempt; a half-written attempt is simply never read.  Nothing is overwritten or deleted.

Each stored part is one table partitioned by (``bucket``,) ``epoch`` and ``attempt``.
Readers filter on committed attempt ids and, for bucketed parts, on the buckets they
need, so Spark prunes every other partition folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochStore:
    """Committed per-epoch outputs under ``root``: ``<root>/parts/<part>/[bucket=..]/epoch=../attempt=..``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[tuple[int, str]]:
        try:
            rows = self.spark.read.schema("epoch long, attempt string").json(f"{self.root}/commits").collect()
        except AnalysisException:
            return []
        first = {}
        for r in sorted(rows, key=lambda r: (r["epoch"], r["attempt"])):
            first.setdefault(r["epoch"], r["attempt"])
        return sorted(first.items())

    def is_committed(self, epoch: int) -> bool:
        return any(e == epoch for e, _ in self._commits())

    def new_attempt(self, epoch: int) -> str:
        return uuid.uuid4().hex

    def commit(self, epoch: int, attempt: str) -> None:
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string").coalesce(1).write.mode(
            "append"
        ).json(f"{self.root}/commits")

    def write(self, df: DataFrame, attempt: str, part: str, epoch: int, bucketed: bool = False) -> DataFrame:
        """Write one part of an epoch's attempt and return exactly those rows read back.

        ``bucketed`` parts carry a ``bucket`` column that becomes the first partition level.
        """
        path = f"{self.root}/parts/{part}"
        tagged = df.withColumn("epoch", F.lit(epoch).cast("long")).withColumn("attempt", F.lit(attempt))
        levels = (["bucket"] if bucketed else []) + ["epoch", "attempt"]
        tagged.write.mode("append").partitionBy(*levels).parquet(path)
        schema = ", ".join(f"{n} {t}" for n, t in tagged.dtypes)
        return self.spark.read.schema(schema).parquet(path).where(F.col("attempt") == attempt).drop("attempt")

    def read(self, part: str, schema: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of ``part`` from committed attempts (optionally only epochs before ``before``,
        and for a bucketed part only the given ``buckets``), with ``epoch`` (and ``bucket``)."""
        attempts = [a for e, a in self._commits() if before is None or e < before]
        full = schema + (", bucket int" if buckets is not None else "") + ", epoch long, attempt string"
        empty = self.spark.createDataFrame([], full)
        if not attempts:
            return empty.drop("attempt")
        try:
            df = self.spark.read.schema(full).parquet(f"{self.root}/parts/{part}")
        except AnalysisException:
            return empty.drop("attempt")
        df = df.where(F.col("attempt").isin(attempts))
        if buckets is not None:
            df = df.where(F.col("bucket").isin(buckets))
        return df.drop("attempt")
