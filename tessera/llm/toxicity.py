"""Toxicity scores from class-conditional Kneser-Ney models.

The expressions are character 5-grams, so inflected and compounded insults share evidence.
With the two classes as histories, Kneser-Ney smoothing takes an absolute discount from the
number of documents of a class that use an expression and backs off to a continuation count,
the number of classes that use it at all.  Both classes share that backoff mass, so an
expression too rare to tell them apart gives the same likelihood in both.  A text's score is the
mean log-likelihood ratio of its expressions, where ratios below ``MARGIN`` count as equal, and
is mapped to 0..1 so that 0.7 is the cut that separates the training documents best (each
scored without its own counts).

Expressions are told apart by 64-bit hashes and counted over all labelled rows in a Spark table.
Those that favour the toxic class are stored in the shared folder, where scoring tasks look
theirs up in blocks of bounded size, so neither the driver nor a task has to hold the model.
Empty and NULL texts score 0.  Without labelled documents of both classes every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared_files import open_folder
from tessera.session import cut_lineage, new_output_dir, write_parquet

ORDER = 5
DISCOUNT = 0.75
MARGIN = 0.7
#: Texts are normalised by their length plus this, so a few characters are no proof.
LENGTH_PRIOR = 200
#: Up to so many labels are sent to the executors (16 bytes each); more are joined by shuffle.
BROADCAST_LABELS = 2_000_000
#: About so many expressions are held at once, of the model and of the texts at hand.
BLOCK = 2_000_000
PREFIX_BITS = 22
CUT = 0.7


def expressions(text: str | None) -> np.ndarray:
    """64-bit hashes of the character 5-grams of a text, padded by a blank on either side."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
    n = max(len(chars) - ORDER + 1, 0)
    hashed = np.zeros(n, dtype=np.uint64)
    for k in range(ORDER):
        hashed = (hashed + chars[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def log_ratio(sizes: tuple[int, int], left_out: int | None = None) -> Column:
    """log P(expression | toxic) - log P(expression | ordinary), 0 unless it exceeds the margin.

    The columns ``ordinary`` and ``toxic`` are documents with the expression, of ``sizes`` in all.
    ``left_out`` takes one document of that class (1: toxic) out, as if the text at hand had not been counted.
    """
    seen = [F.col(name) - int(left_out == c) for c, name in enumerate(("ordinary", "toxic"))]
    classes = F.greatest((seen[0] > 0).cast("int") + (seen[1] > 0).cast("int"), F.lit(1))
    backoff = classes * (DISCOUNT / min(sizes))
    ordinary, toxic = (F.greatest(seen[c] - DISCOUNT, F.lit(0.0)) / sizes[c] + backoff for c in (0, 1))
    return F.greatest(F.log(toxic / ordinary) - MARGIN, F.lit(0.0))


@dataclass(frozen=True)
class ToxicityModel:
    """The folder of log-likelihood ratios (None: no evidence) and the mean ratio that scores exactly 0.7."""

    folder: str | None
    cut: float


class _Ratios:
    """One column of the stored ratios, read block by block; a single block is kept."""

    def __init__(self, folder: str, column: str):
        self.column, self.only = column, None
        self.system, path = open_folder(folder)
        self.files = [f.path for f in self.system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]

    def _parts(self) -> Iterator[pd.DataFrame]:
        for name in self.files:
            with self.system.open_input_file(name) as file:
                for batch in parquet.ParquetFile(file).iter_batches(BLOCK, columns=["expression", self.column]):
                    yield batch.to_pandas()

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(expressions in order, their ratios, which hash prefixes occur) per block."""
        if self.only:
            yield self.only
            return
        parts, held, several = [], 0, False
        for part in self._parts():
            parts.append(part)
            held += len(part)
            if held >= BLOCK:
                yield self._block(parts)
                parts, held, several = [], 0, True
        if parts:
            block = self._block(parts)
            if not several:
                self.only = block
            yield block

    def _block(self, parts: list[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block = pd.concat(parts).sort_values("expression")
        keys = block["expression"].to_numpy()
        there = np.zeros(1 << PREFIX_BITS, dtype=bool)
        there[_prefix(keys.view(np.uint64))] = True
        return keys, block[self.column].to_numpy(), there

    def means(self, texts: pd.Series) -> np.ndarray:
        """The mean ratio of every text's expressions."""
        out, found, start, held = np.zeros(len(texts)), [], 0, 0
        for k, text in enumerate(texts):
            found.append(expressions(text))
            held += len(found[-1])
            if held >= BLOCK or k == len(texts) - 1:
                out[start:k + 1] = self._means(found)
                found, start, held = [], k + 1, 0
        return out

    def _means(self, found: list[np.ndarray]) -> np.ndarray:
        lengths = np.array([len(f) for f in found])
        hashed, ends, sums = np.concatenate(found), np.cumsum(lengths), np.zeros(len(found))
        prefixes = _prefix(hashed)
        for keys, ratios, there in self._blocks():
            at = np.flatnonzero(there[prefixes])
            wanted = hashed[at].view(np.int64)
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[place] == wanted
            sums += np.bincount(np.searchsorted(ends, at[hit], side="right"), weights=ratios[place[hit]], minlength=len(found))
        return sums / (lengths + LENGTH_PRIOR)


def _prefix(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text) of labelled documents; a document labelled twice is toxic if any label says so."""
    wanted = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    if labels.count() <= BROADCAST_LABELS:
        return texts.join(F.broadcast(wanted), "doc_id").select("toxic", "text")
    return cut_lineage(texts.join(wanted.hint("merge"), "doc_id").select("toxic", "text"))


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either class per expression, summed as far as a block holds them."""
    names = ["ordinary", "toxic"]
    parts, held = [], 0

    def summed() -> pd.DataFrame:
        keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = (np.bincount(at, weights=np.concatenate([p[c] for p in parts]), minlength=len(keys)) for c in (1, 2))
        return pd.DataFrame({"expression": keys.view(np.int64)} | {name: n.astype(np.int64) for name, n in zip(names, counts)})

    for frame in frames:
        for toxic, text in zip(frame["toxic"], frame["text"]):
            keys = np.unique(expressions(text))
            parts.append((keys, np.full(len(keys), 1 - toxic), np.full(len(keys), toxic)))
            held += len(keys)
            if held >= BLOCK:
                block = summed()
                parts, held = [(block["expression"].to_numpy().view(np.uint64), *(block[name].to_numpy() for name in names))], len(block)
                if held > BLOCK // 2:
                    yield block
                    parts, held = [], 0
    if parts:
        yield summed()


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count expressions over the documents in ``labels`` (doc_id, toxic) and choose the cut."""
    train = _labelled(docs, labels)
    sizes = tuple(train.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first())
    if not min(sizes):
        return ToxicityModel(None, 1.0)
    counts = train.mapInPandas(_count, "expression bigint, ordinary bigint, toxic bigint").groupBy("expression").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    folder = new_output_dir(docs.sparkSession, "toxicity")
    write_parquet(counts.select("expression", log_ratio(sizes).alias("ratio"), *(log_ratio(sizes, c).alias(f"without_{c}") for c in (0, 1)))
                  .where("greatest(ratio, without_0, without_1) > 0"), folder)

    @F.pandas_udf("int")
    def step(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        without = [_Ratios(folder, f"without_{c}") for c in (0, 1)]
        for toxic, text in batches:
            means = np.zeros(len(text))
            for c in (0, 1):
                means[toxic == c] = without[c].means(text[toxic == c])
            yield pd.Series(np.rint(2000 * np.sqrt(means)), dtype="int32")

    # A histogram with a bounded number of steps, whatever the number of documents.
    steps = train.groupBy(step("toxic", "text").alias("step")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("step", ascending=False)
    steps = steps[steps["step"] > 0]
    cut = 0.01
    if len(steps):
        hits, tried = steps["toxic"].cumsum().to_numpy(), steps["n"].cumsum().to_numpy()
        best = int(np.argmax(2 * hits / (tried + sizes[1])))
        levels = np.append(steps["step"].to_numpy(), 0) / 2000
        cut = float(((levels[best] + levels[best + 1]) / 2) ** 2)
    return ToxicityModel(folder, cut)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on)."""
    folder, half = model.folder, model.cut * (1 - CUT) / CUT

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = folder and _Ratios(folder, "ratio")
        for texts in batches:
            means = ratios.means(texts) if ratios else np.zeros(len(texts))
            yield pd.Series(means / (means + half))

    return docs.withColumn("score", of("text")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
