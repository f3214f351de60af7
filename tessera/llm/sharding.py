"""Contiguous shards of near-equal byte size, from global prefix sums.

Documents keep their order by ``doc_id``.  They are dealt into ranges of that order; the
totals of the ranges give each range the bytes and rows that stand before it, and running
sums inside a range do the rest, so no task sees more than its range.  A document goes to the
shard in which its middle byte falls when the whole is cut at equal targets.

A NULL text has no bytes and a NULL ``doc_id`` comes first; documents with the same id are
ordered by their text.  Only ids, sizes and checksums are shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def byte_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Per document ``doc_id``, ``size`` (bytes and one more), ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` counts from 0 within a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = cut_lineage(docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ))
    order = ["doc_id", "text_crc32", "size"]
    ranges = cut_lineage(sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    # One row per range: a running sum over these few rows places every range.
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )

    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.select(
        "*", F.sum("size").over(inside).alias("bytes_here"), F.count(F.lit(1)).over(inside).alias("rows_here"),
    ).join(bases, "range")
    middle = 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size")
    numbered = cut_lineage(placed.select(
        "doc_id", "size", "text_crc32",
        F.expr("rows_before + rows_here - 1").alias("row"),
        F.floor(middle.cast("decimal(38,0)") * n_shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
    ))
    # One row per shard, so this side is small by construction.
    starts = numbered.groupBy("shard").agg(F.min("row").alias("first_row"))
    return numbered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"),
    )
