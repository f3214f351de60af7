"""Removal of passages that repeat across documents, by overlapping windows of three units.

A unit is a sentence, or what a line break ends; longer ones are cut after every ``UNIT_WORDS``
words.  So a repeated passage of 50 words that starts with a sentence or a line always holds
three units, however few lines it has.  Three consecutive units are hashed together, and a text
of one or two units as a whole.  A window found more than once, anywhere in the corpus, keeps
its first occurrence (smallest ``doc_id``, then position); the units under later ones are
removed, overlapping windows merging into whole passages.  Blanks around a unit don't count.

NULL texts and texts without a single word stay as they are.  Rows with the same id and text
count as one document, so a repeated row is treated like its twin.  Text without blanks between
its words is cut into units at line breaks only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

WINDOW = 3
UNIT_WORDS = 16
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]++"
#: Every character of a text with a word belongs to one match.
UNIT = (rf"(?!\z)[\x20\x09-\x0D]*+(?:{WORD}(?<![.!?])[\x20\x09\x0B-\x0D]++){{0,{UNIT_WORDS - 1}}}+"
        rf"(?:{WORD})?+[\x20\x09-\x0D]*+")


def units(text: Column) -> Column:
    """The units of a text, each with the blanks and line breaks after it."""
    return F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))


def unit_windows(docs: DataFrame, halves: int = 2) -> DataFrame:
    """(doc_id, text_hash, at, h1, h2) for every three consecutive units; ``h1`` and ``h2`` have 64 bits each.

    With ``halves=1`` only ``h1`` is worked out.
    """
    names = [f"h{k + 1}" for k in range(halves)]
    cut = docs.where(F.col("text").rlike(WORD)).select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(
        units(F.col("text")), lambda u: F.btrim(u, F.lit(BLANKS))).alias("units"))
    half = lambda k: F.transform("units", lambda u: F.xxhash64(F.lit(k), u))
    hashed = cut.select("doc_id", "text_hash", *(half(k).alias(name) for k, name in enumerate(names)))
    unit = lambda name, i, k: F.get(F.col(name), i + k)
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("h1") - WINDOW, F.lit(0))), lambda i: F.struct(
        i.alias("at"), *(F.xxhash64(*(unit(name, i, k) for k in range(WINDOW))).alias(name) for name in names)))
    return hashed.select("doc_id", "text_hash", F.explode(windows).alias("w")).select("doc_id", "text_hash", "w.*")


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, starts): where windows start that occurred before, per document."""
    # Most windows occur once.  Half of the hash tells which may not, so only those are stored.
    again = cut_lineage(unit_windows(docs, halves=1).groupBy("h1").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h1"))
    windows = cut_lineage(unit_windows(docs).join(again.hint("merge"), "h1"))
    place = F.struct(F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), "text_hash", "at")
    # Stored, so that the join below reads two tables and a frequent window can be split.
    first = cut_lineage(windows.groupBy("h1", "h2").agg(F.min(place).alias("first")))
    later = windows.join(first.hint("merge"), ["h1", "h2"]).where(place != F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("starts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences cut from ``text``, and ``removed_lines`` (how many lines, or parts of lines, went).

    A passage cut from within a line leaves a line break.
    """
    found = cut_lineage(repeated_units(docs).select(
        F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("starts", lambda i: F.sequence(i, i + WINDOW - 1))))).alias("_cut")))
    same = F.col("doc_id").eqNullSafe(F.col("_cut_id")) & (F.xxhash64("text") == F.col("_cut_hash"))
    # The table of cuts grows with the corpus, so the join is by shuffle at every size.
    joined = docs.join(found.hint("merge"), same, "left").withColumn("_units", F.when(F.col("_cut").isNotNull(), units(F.col("text"))))
    last = F.size("_units") - 1
    unit = lambda i: F.get(F.col("_units"), i)
    ends_line = lambda i: (i == last) | unit(i).rlike(r"\n[\x20\x09-\x0D]*+\z")
    joined = joined.withColumn("_stay", F.array_except(F.sequence(F.lit(0), last), F.col("_cut")))

    def kept(i: Column, k: Column) -> Column:
        following, bare = F.get(F.col("_stay"), k + 1), F.rtrim(unit(i), F.lit(BLANKS))
        return F.when((i == last) | (following == i + 1), unit(i)).when(following.isNull(), bare).when(
            ends_line(i), unit(i)).otherwise(F.concat(bare, F.lit("\n")))

    gone = F.filter("_cut", lambda i, k: (i <= last) & (ends_line(i) | ~F.coalesce(F.get(F.col("_cut"), k + 1) == i + 1, F.lit(False))))
    cut = F.struct(
        F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(F.transform("_stay", kept), "")).alias("text"),
        F.when(F.col("_cut").isNull(), F.lit(0)).otherwise(F.size(gone)).alias("removed_lines"))
    # A generator of one row: a filter on its columns can't be moved below it, where it would split the text anew.
    names = [c for c in docs.columns if c not in ("text", "removed_lines")]
    return joined.select(*names, F.inline(F.array(cut))).select(*docs.columns, *({"removed_lines"} - set(docs.columns)))
