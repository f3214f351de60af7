"""Byte-level BPE encoding and decoding by a file of merge ranks.

A text is cut into chunks that overlap.  Each chunk is pre-tokenised on its own, wherever it
lands on the cluster; two neighbours are stitched where both see the same pre-token start
inside the overlap, for from there on they agree.  The pieces between these places are encoded
separately and their ids put in order.  If an overlap shows no common start (one word longer
than the overlap), the two chunks stay one piece, so ids never depend on the chunk size.
Texts of a single chunk need no stitching and are encoded where they are read.

Ids travel as binary columns of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``).  NULL and empty texts have no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How the vocabulary splits a text into pre-tokens before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: The longest look-ahead of the pattern: starts this near to a chunk's end aren't final.
LOOKAHEAD = 4


class Ranks:
    """A rank file shared with all tasks; every worker builds its encoder from it once per task."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as lines:
            self.shared = spark.sparkContext.broadcast(lines.read())
        self._encoding = None

    def __getstate__(self):
        return {"shared": self.shared, "_encoding": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.shared.value.splitlines())}
            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return self._encoding

    def encode(self, text: str | None) -> bytes:
        return np.array(self.encoding.encode_ordinary(text or ""), dtype="<u4").tobytes()

    def decode(self, ids: bytes | None) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist())


def pretoken_starts(text: str, low: int, high: int) -> list[int]:
    """Starts of pre-tokens in [low, high) at which a text may be cut: those after a character
    that isn't white space, since white space is split by what follows it."""
    high = min(high, len(text) - LOOKAHEAD)
    starts = []
    for match in regex.finditer(SPLIT_PATTERN, text):
        at = match.start()
        if at >= high:
            break
        if at >= max(low, 1) and not text[at - 1].isspace():
            starts.append(at)
    return starts


def _pieces(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(_key, _hash, piece, text): the texts of ``texts`` (_key, _hash, text) cut where chunks agree."""
    count = F.ceil(F.char_length("text") / F.lit(chunk)).cast("int")
    chunks = texts.select("_key", "_hash", F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).alias("k"), "text").select(
        "_key", "_hash", "k", F.substring("text", F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("text"))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["head"] = [[k * chunk + at for at in pretoken_starts(t, 0, overlap)] for k, t in zip(frame["k"], frame["text"])]
            frame["tail"] = [[k * chunk + at for at in pretoken_starts(t, chunk, chunk + overlap)] for k, t in zip(frame["k"], frame["text"])]
            yield frame

    seen = chunks.repartition("_key", "k").mapInPandas(
        split, "_key bigint, _hash bigint, k int, text string, head array<bigint>, tail array<bigint>")
    in_order = Window.partitionBy("_key", "_hash").orderBy("k")
    joined = seen.withColumn("start", F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head")))
    base = F.col("k") * chunk
    first, last = F.coalesce("start", base), F.coalesce(F.lead("start").over(in_order), base + chunk)
    parts = joined.select(
        "_key", "_hash", "k", F.count("start").over(in_order).alias("piece"),
        F.substring("text", (first - base + 1).cast("int"), (last - first).cast("int")).alias("text"))
    return parts.groupBy("_key", "_hash", "piece").agg(F.array_sort(F.collect_list(F.struct("k", "text"))).alias("parts")).select(
        "_key", "_hash", "piece", F.array_join("parts.text", "").alias("text"))


def encode(docs: DataFrame, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids`` (binary) and ``n_tokens``."""
    ranks = Ranks(docs.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([ranks.encode(t) for t in texts], dtype=object)

    docs = docs.drop("token_ids", "n_tokens")
    single = F.char_length(F.coalesce("text", F.lit(""))) <= chunk
    short = docs.where(single).withColumn("token_ids", ids("text"))
    long = docs.where(~single).withColumn("_hash", F.xxhash64("text")).withColumn("_key", F.xxhash64("doc_id", "_hash"))
    texts = long.select("_key", "_hash", "text").dropDuplicates(["_key", "_hash"])
    encoded = _pieces(texts, chunk, overlap).withColumn("ids", ids("text")).groupBy("_key", "_hash").agg(
        F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts")).select(
        "_key", "_hash", F.aggregate("parts.ids", F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("token_ids"))
    long = long.join(encoded, ["_key", "_hash"]).drop("_key", "_hash")
    return short.unionByName(long).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of ``token_ids``, put together in order."""
    ranks = Ranks(tokens.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def raw(ids: pd.Series) -> pd.Series:
        return pd.Series([ranks.decode(i) for i in ids], dtype=object)

    return tokens.withColumn("decoded", raw("token_ids"))
