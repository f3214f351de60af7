"""Near-duplicates by SimHash, found with meet-in-the-middle ball hashing.

A fingerprint emits every variant within half the allowed distance.  Two fingerprints share a
variant exactly when they are within the whole distance, so a shuffle on variants finds all
links.  Equal fingerprints are merged first; a variant then meets at most as many distinct
fingerprints as it has neighbours within half the distance (65 for distance 2), whatever the
number of copies, and each of them is linked to the smallest, not to all others.

A text with fewer words than a shingle is one shingle; a text without words, or NULL, has the
fingerprint 0 and links like any other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.session import cut_lineage

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority votes over the bits of the hashed word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint)."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


def near_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group the distinct values of ``fingerprint``: (fingerprint, root), one row per value.

    Values that a chain of links within ``max_distance`` differing bits joins share a root.
    The distance must be even, so that half of it is whole.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    flips = [sum(1 << b for b in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips))
    values = cut_lineage(prints.select("fingerprint").distinct())
    balls = values.select("fingerprint", F.explode(masks).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    links = balls.select(
        F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("variant")).alias("b"),
    ).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance))
    roots = components(links).withColumnRenamed("node", "fingerprint")
    return cut_lineage(values.join(roots, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``keep_hash``.

    ``component_id`` is the smallest id in the row's group (NULL only if the whole group has
    no id), and ``keep_hash`` the hash of the text that stands for the group: the document
    with that id and hash is the one to keep.
    """
    prints = cut_lineage(fingerprints(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), shingle).drop("text"))
    groups = near_groups(prints, max_distance)
    # Per fingerprint first, so that thousands of copies meet the group as one row.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    heads = cut_lineage(prints.groupBy("fingerprint").agg(first.alias("head")).select("fingerprint", "head.*"))
    best = cut_lineage(heads.join(groups, "fingerprint").groupBy("root").agg(
        F.min(F.struct("no_id", "doc_id", "text_hash")).alias("head")))
    chosen = cut_lineage(groups.join(best, "root").select(
        "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.text_hash").alias("keep_hash")))
    return prints.join(chosen, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "keep_hash")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates; repeated rows count as one."""
    found = near_duplicates(docs, shingle, max_distance)
    kept = cut_lineage(found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("keep_hash")))
                       .select(F.xxhash64("doc_id", "text_hash").alias("_row_key"), F.col("text_hash").alias("_row_hash")).distinct())
    keyed = docs.withColumn("_row_hash", F.xxhash64("text")).withColumn("_row_key", F.xxhash64("doc_id", "_row_hash"))
    both = ["_row_key", "_row_hash"]
    # The kept keys grow with the corpus, so the join is by shuffle at every size.
    return keyed.join(kept.hint("merge"), both, "left_semi").dropDuplicates(both).drop(*both)
