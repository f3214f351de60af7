"""A training corpus from raw documents: filter, cut repeats, drop near-copies, decontaminate, encode.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.  Every stage is
stored as Parquet in the shared folder and read again by the next, so a lost executor repeats a
part of one stage only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, line_dedup, quality, simhash
from tessera.llm.jobs import tokenizer_path
from tessera.session import cut_lineage
from tessera.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.judge(docs).where("failed_rule is null").select(*docs.columns)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without a word go."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; one that doesn't decode to its own text stops the job."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    coded = bpe.decode(bpe.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("decoded bytes differ from the text")).cast("binary"))
    return coded.withColumn("token_ids", checked).drop("decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup_stage),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus of ``<sf_dir>/documents.parquet`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
