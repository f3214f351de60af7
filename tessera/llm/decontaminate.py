"""Benchmark decontamination with suffix arrays over the training documents.

Each batch of documents is one shard.  Its words become numbers (0 for a word that no benchmark
item uses), and its suffix array holds the places where a match can start: those followed by
enough known words.  Every benchmark suffix is looked up in the array by binary search, which
gives the places that share its first 13 words; neighbouring places along the same passage
merge into the longest verbatim match.

Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case.  An
item of fewer than 13 words is looked up as a whole; an item without words matches nothing.
NULL texts have no words.  Items with the same id count as one item.

The benchmark is the stated query set: it is sent to the executors in blocks of at most
``BLOCK_WORDS`` words, each block searched against all documents.  A block takes about 340 bytes of
memory a word, 140 MB in all, on the driver and in every Python worker.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

WINDOW = 13
BLOCK_WORDS = 400_000
MATCHES = "array<struct<item_id:string,start:int,words:int>>"

#: Bytes to words: A-Z to lower case, other ASCII characters but digits and letters to blanks.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased."""
    return (text or "").encode().translate(FOLD).split()


class Benchmark:
    """Items as numbered words, with every suffix that is long enough to look up."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        #: Per window the items that hold it, each with the first place where it does.
        self.windows: dict[bytes, dict[str | None, int]] = defaultdict(dict)
        lengths = set()
        for item, text in items:
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], dtype=np.uint32)
            size = min(len(numbers), WINDOW)
            if size:
                lengths.add(size)
                for at in range(len(numbers) - size + 1):
                    self.windows[numbers[at:at + size].tobytes()].setdefault(item, at)
        self.lengths = sorted(lengths)

    def search(self, texts: Sequence[str | None]) -> tuple[list[int], list[list[tuple]]]:
        """Word counts, and per text its matches (item, first word, number of words)."""
        numbered = [np.fromiter((self.vocabulary.get(w, 0) for w in words(t)), dtype=np.uint32) for t in texts]
        sizes = [len(n) for n in numbered]
        shard = np.concatenate([part for n in numbered for part in (n, np.zeros(1, dtype=np.uint32))] or [np.zeros(1, dtype=np.uint32)])
        data = shard.tobytes()
        stops = np.flatnonzero(shard == 0)
        known = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(shard))  # known words from here on
        hits = []
        for size in self.lengths:
            def prefix(at: int, width: int = 4 * size) -> bytes:
                return data[4 * at:4 * at + width]

            suffixes = sorted(np.flatnonzero(known >= size).tolist(), key=prefix)
            if not suffixes:
                continue
            for window, places in self.windows.items():
                if len(window) == 4 * size:
                    low = bisect_left(suffixes, window, key=prefix)
                    if low < len(suffixes) and prefix(suffixes[low]) == window:
                        for at in suffixes[low:bisect_right(suffixes, window, lo=low, key=prefix)]:
                            hits += [(item, at - offset, at, size) for item, offset in places.items()]
        starts = np.cumsum([0] + [s + 1 for s in sizes])
        matches: list[list[tuple]] = [[] for _ in texts]
        last = None
        # Windows of one item along one diagonal continue each other.
        for item, diagonal, at, size in sorted(hits, key=lambda h: (h[0] is not None, h[0] or "", h[1], h[2])):
            if last and last[0] == (item, diagonal) and at <= last[2]:
                last[2] = at + size
                continue
            last = [(item, diagonal), at, at + size]
            matches[int(np.searchsorted(starts, at, side="right")) - 1].append(last)
        return sizes, [[(m[0][0], int(m[1] - starts[k]), int(m[2] - m[1])) for m in found] for k, found in enumerate(matches)]


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items in blocks whose total length is bounded, each fetched on its own."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    length = items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    count = 1 + length // (4 * BLOCK_WORDS)
    for k in range(count):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()])


def _searcher(block: Broadcast):
    """A vectorised function from texts to (n_words, matches) for one block of items."""

    @F.pandas_udf(f"n_words int, matches {MATCHES}")
    def search(texts: pd.Series) -> pd.DataFrame:
        sizes, matches = block.value.search(texts.tolist())
        rows = [[{"item_id": i, "start": s, "words": n} for i, s, n in m] for m in matches]
        return pd.DataFrame({"n_words": pd.Series(sizes, dtype="int32"), "matches": pd.Series(rows, dtype=object)})

    return search


def find_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: the passages shared with benchmark items.

    A match gives the item, the document word at which it starts and its length in words.
    """
    found = docs.withColumn("matches", F.array().cast(MATCHES))
    for k, block in enumerate(_blocks(benchmark)):
        search = _searcher(docs.sparkSession.sparkContext.broadcast(block))
        if k:
            found = cut_lineage(found)
        found = found.withColumn("_found", search("text")).withColumns({
            "n_words": F.col("_found.n_words"), "matches": F.concat("matches", "_found.matches")}).drop("_found")
    return found


def hit_words(matches: Column) -> Column:
    """How many document words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end"))))
    swept = F.aggregate(spans, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), lambda seen, s: F.struct(
        (seen["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["end"]))).alias("hit"),
        F.greatest(seen["end"], s["end"]).alias("end")))
    return swept["hit"]


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True when benchmark passages make up a twentieth of the document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that benchmark passages contaminate."""
    whole = docs.select(F.struct("*").alias("_document"), "text")
    clean = ~is_contaminated(hit_words(F.col("matches")), F.col("n_words"))
    return find_matches(whole, benchmark).where(clean).select("_document.*")
