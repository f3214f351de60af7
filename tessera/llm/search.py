"""Ranked lexical search for a set of queries, by presence masks.

Every document is first reduced to the query terms it holds and their counts.  For each query, the
documents of a batch are grouped by their mask: which of the query's terms they hold, one bit per
term, built from the terms' document lists.  All documents with one mask share a ceiling on their
score.  Masks are scored in descending order of that ceiling until it falls below the last score
that still counts, so documents that hold only common terms are rarely scored.  Each task keeps its
best documents per query, and the best of those are ranked.

Weights are integers.  With N documents that hold a term at all, L terms in them and df documents
that hold the term, a term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``; an occurrence count tf
in a document of n terms adds the weight times ``10^9 tf div (1000 tf + 12 m)``, where
``m = 75 + 25 n N div L``.  A term that a query repeats counts as often.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, in lower case.  NULL
texts have none.  Queries with the same id form one query, repeated rows of it count once, and a
query without terms finds nothing.  Equal scores are ranked by ``doc_id``, NULL first; a document that is
stored twice is ranked twice.  The queries are sent to the executors in blocks of at most
``BLOCK_BYTES`` of text, each block searched against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.decontaminate import words
from tessera.session import cut_lineage

BLOCK_BYTES = 16 << 20
NO_ID = -(1 << 63)
#: Documents scored at first for a query; every further step takes twice as many.
FIRST_STEP = 64


def reduce_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) per document with a term: its length and the numbers and counts of
    the known terms it holds, as unsigned 32-bit integers.

    Each task adds a row without ``n`` that tells how many of its documents hold each term.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = known.value
        holders = np.zeros(len(numbers), dtype="<u4")
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                split = words(text)
                if split:
                    held = Counter(filter(None.__ne__, map(numbers.get, split)))
                    terms = np.fromiter(held.keys(), dtype="<u4", count=len(held))
                    holders[terms] += 1
                    rows.append((doc_id, len(split), terms.tobytes(), np.fromiter(held.values(), dtype="<u4", count=len(held)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])
        held = np.flatnonzero(holders).astype("<u4")
        yield pd.DataFrame({"doc_id": [NO_ID], "n": [None], "terms": [held.tobytes()], "counts": [holders[held].tobytes()]})

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(
        reduce, "doc_id bigint, n bigint, terms binary, counts binary")


def term_weights(reduced: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of every term, the number of documents with a term and the number of terms in them."""
    n_docs, length = reduced.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, dtype="int64")
        for frame in frames:
            for terms, counts in zip(frame["terms"], frame["counts"]):
                total[np.frombuffer(terms, "<u4")] += np.frombuffer(counts, "<u4")
        yield pd.DataFrame({"term": np.flatnonzero(total), "df": total[total > 0]})

    # One row per query term, whatever the size of the corpus.
    counts = reduced.where("n is null").mapInPandas(unpack, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect()
    weights = np.zeros(n_terms, dtype="int64")
    for term, df in counts:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return weights, n_docs, length


class Batch:
    """Reduced documents, ready to be searched."""

    def __init__(self, frame: pd.DataFrame, n_terms: int, n_docs: int, length: int):
        self.ids = frame["doc_id"].to_numpy("int64")
        self.terms = np.frombuffer(b"".join(frame["terms"]), "<u4").astype("int64")
        counts = np.frombuffer(b"".join(frame["counts"]), "<u4").astype("int64")
        held = frame["terms"].map(len).to_numpy("int64") // 4
        self.bounds = np.concatenate([[0], np.cumsum(held)])
        m = np.array([75 + 25 * n * n_docs // length for n in frame["n"].astype("int64").tolist()], dtype="int64")
        #: What each term adds to a document's score, before its weight.
        self.parts = 10 ** 9 * counts // (1000 * counts + 12 * np.repeat(m, held))
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(frame)), held)[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, dtype="int64")
        np.maximum.at(self.largest, self.terms, self.parts)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's group of equal masks over ``terms``, and the masks as rows of zeros and ones."""
        group, masks = np.zeros(len(self.ids), dtype="int64"), np.zeros((1, 0), dtype="int64")
        for at in range(0, len(terms), 32):
            bits = np.zeros(len(self.ids), dtype="int64")
            part = terms[at:at + 32]
            for k, term in enumerate(part):
                bits[self.holders[self.lists[term]:self.lists[term + 1]]] |= 1 << k
            # The groups so far fill the upper half of the number.
            distinct, group = np.unique(group << 32 | bits, return_inverse=True)
            masks = np.hstack([masks[distinct >> 32], distinct[:, None] >> np.arange(len(part)) & 1])
        return group, masks

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of the documents at the places ``docs``."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[docs] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[at]] * self.parts[at])])
        return sums[ends] - sums[ends - sizes]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """The ``k`` best rows (score, doc_id) of this batch and those in ``known``."""
        group, masks = self.masks(terms)
        ceilings = masks @ (weights[terms] * self.largest[terms])
        order = np.argsort(-ceilings[group], kind="stable")
        at, step = 0, FIRST_STEP
        while at < len(order):
            ceiling = ceilings[group[order[at]]]
            if not ceiling or len(known) == k and ceiling < known[-1, 0]:
                break
            docs = order[at:at + step]
            scores = self.scores(docs, weights)
            found = np.column_stack([scores, self.ids[docs]])[scores > 0]
            known = np.concatenate([known, found])
            known = known[np.lexsort((known[:, 1], -known[:, 0]))][:k]
            at, step = at + step, 2 * step
        return known


def _search_block(docs: DataFrame, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each of ``queries`` (id, texts)."""
    vocabulary: dict[bytes, int] = {}
    wanted = []
    for item, texts in queries:
        repeats = Counter(vocabulary.setdefault(w, len(vocabulary)) for text in texts for w in words(text))
        if repeats:
            wanted.append((item, np.array(list(repeats)), np.array(list(repeats.values()))))
    reduced = cut_lineage(reduce_documents(docs, vocabulary))
    weights, n_docs, length = term_weights(reduced, len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, weights = shared.value
        best = [np.zeros((0, 2), dtype="int64") for _ in wanted]
        own = np.zeros(len(weights), dtype="int64")
        for frame in frames:
            if not len(frame):
                continue
            batch = Batch(frame, len(weights), n_docs, length)
            for q, (_, terms, repeats) in enumerate(wanted):
                own[terms] = weights[terms] * repeats
                best[q] = batch.best(terms, own, k, best[q])
                own[terms] = 0
        for (item, _, _), rows in zip(wanted, best):
            yield pd.DataFrame({"item_id": [item] * len(rows), "doc_id": rows[:, 1], "score": rows[:, 0]})

    return reduced.where("n is not null").mapInPandas(search, f"item_id {id_type}, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every row of ``queries`` (item_id, text)."""
    texts = queries.where("text is not null").groupBy("item_id").agg(F.array_sort(F.collect_set("text")).alias("texts"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for b in range(blocks):
        block = [tuple(r) for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()]
        part = _search_block(docs, block, dict(queries.dtypes)["item_id"], k)
        found = part if found is None else found.unionByName(part)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
