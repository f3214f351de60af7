"""The text-corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job applies one operator to its whole table and reduces the result to digests and counts.
``root`` is the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, licenses, line_dedup, quality, search, secret_scan, sharding, simhash, token_files, toxicity, warc
from tessera.session import new_output_dir, work_dir
from tessera.sources import read_table

N_SHARDS = 16
END_OF_DOCUMENT = 2


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from the labels outside the held-out third."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal size in bytes."""
    return sharding.byte_shards(read_table(spark, root, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the text that is left after repeated passages are cut."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, found through a ledger of text blobs that lasts if ``spark.tessera.workDir`` is set."""
    found = secret_scan.scan_history(read_table(spark, root, "documents"), work_dir(spark, "secret_ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as flat token files and read back: place, length and checksum of each."""
    folder = new_output_dir(spark, "tokens")
    manifest = token_files.write_tokens(
        read_table(spark, root, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_tokens(manifest, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The cascade's verdict on every document, with the measures behind its rules."""
    judged = quality.judge(read_table(spark, root, "documents"))
    text = F.col("text")
    measured = judged.select(
        "doc_id", F.size(quality.words(text)).cast("long").alias("n_words"), quality.word_chars(text).alias("word_chars"),
        quality.symbol_count(text).alias("n_symbols"), quality.duplicate_lines(text).alias("n_dup_lines"),
        quality.repeated_words(text).alias("n_repeat_words"), F.col("failed_rule").isNull().alias("kept"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), "kept")


def page_archive_index(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back: what each record holds or refers to."""
    folder = new_output_dir(spark, "archives")
    archives = warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by merge ranks and decoded again, as digests of ids and bytes."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    coded = bpe.decode(bpe.encode(read_table(spark, root, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which items."""
    found = decontaminate.find_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = decontaminate.hit_words(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or holds, and where the plain statements stand."""
    found = licenses.scan(read_table(spark, root, "documents"))
    stated = F.filter("licenses", lambda f: f["template"].isin([t.name for t in licenses.STATEMENTS]))
    places = found.select("doc_id", "n_words", "licenses", stated.alias("stated"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    starts = F.transform("stated", lambda f: f["start"])
    return places.select(
        "doc_id", "n_words", F.size("stated").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("stated").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["share"])), F.lit(0.0)).alias("score"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted terms."""
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), 20)
