"""Text jobs over the free-text ``notes`` of intake forms.

Words are maximal runs of non-white-space characters (white space: space, tab, new
line, carriage return, form feed, vertical tab); lengths count Unicode code points.
Whole notes are processed - tokenising is a JVM regex, so a 20,000-character note is one
array per row, and corpus-wide counts are grouped aggregates with map-side combining
(a very common word does not overload one reducer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WS_CLASS, tokens
from tessera.sources.tables import read_table

NOT_ALNUM_EDGE = "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$"


def _notes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_forms").select("form_id", "notes")


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each word over all rows (case and punctuation kept)."""
    return df.select(F.explode(tokens(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_frequency(spark, root):
    """Occurrences of every word across all intake notes."""
    return word_counts(_notes(spark, root), "notes")


_WS_SQL = "'[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']+'"

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(notes, {_WS_SQL})) AS word FROM intake_forms WHERE notes IS NOT NULL) t
WHERE word <> ''
GROUP BY word
"""


def char_counts(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each code point over all rows, white space included."""
    chars = F.regexp_extract_all(F.col(text), F.lit("(?s)."), F.lit(0))
    return df.select(F.explode(chars).alias("ch")).groupBy("ch").agg(F.count(F.lit(1)).alias("occurrences"))


def char_frequency(spark, root):
    """Occurrences of every character across all intake notes."""
    return char_counts(_notes(spark, root), "notes")


CHAR_FREQUENCY_SQL = """
SELECT ch, count(*) AS occurrences FROM (
  SELECT unnest(string_split(notes, '')) AS ch FROM intake_forms WHERE notes IS NOT NULL AND notes <> '') t
GROUP BY ch
"""


def profile_text(df: DataFrame, text: str) -> DataFrame:
    """Characters, words, vowels, digits and white-space characters per row (NULL text gives NULLs)."""
    t = F.col(text)
    return df.select(
        "form_id",
        F.char_length(t).cast("bigint").alias("n_chars"),
        F.when(t.isNotNull(), F.size(tokens(t))).cast("bigint").alias("n_words"),
        F.regexp_count(t, F.lit("[aeiouAEIOU]")).cast("bigint").alias("n_vowels"),
        F.regexp_count(t, F.lit("[0-9]")).cast("bigint").alias("n_digits"),
        F.regexp_count(t, F.lit(WS_CLASS)).cast("bigint").alias("n_spaces"),
    )


def text_profile(spark, root):
    """Characters, words, vowels, digits and white space per intake note."""
    return profile_text(_notes(spark, root), "notes")


TEXT_PROFILE_SQL = f"""
SELECT form_id, CAST(length(notes) AS BIGINT) AS n_chars,
       CAST(len(list_filter(regexp_split_to_array(notes, {_WS_SQL}), lambda w: w <> '')) AS BIGINT) AS n_words,
       CAST(length(notes) - length(regexp_replace(notes, '[aeiouAEIOU]', '', 'g')) AS BIGINT) AS n_vowels,
       CAST(length(notes) - length(regexp_replace(notes, '[0-9]', '', 'g')) AS BIGINT) AS n_digits,
       CAST(length(notes) - length(regexp_replace(notes, {_WS_SQL.replace("]+'", "]'")}, '', 'g')) AS BIGINT) AS n_spaces
FROM intake_forms
"""


def words_by_length(df: DataFrame, text: str, min_len: int) -> DataFrame:
    """Word occurrences of at least ``min_len`` code points, ordered by length then spelling, 1-based."""
    ranked = F.sort_array(F.transform(
        F.filter(tokens(text), lambda w: F.char_length(w) >= min_len),
        lambda w: F.struct(F.char_length(w).alias("len"), w.alias("word")),
    ))
    return df.select("form_id", F.posexplode(ranked).alias("pos", "w")).select(
        "form_id",
        (F.col("pos") + 1).cast("int").alias("ord"),
        F.col("w.word").alias("word"),
        F.col("w.len").cast("int").alias("word_length"),
    )


def token_lengths(spark, root):
    """Words of four or more characters per note, ordered by length then spelling."""
    return words_by_length(_notes(spark, root), "notes", 4)


TOKEN_LENGTHS_SQL = f"""
SELECT form_id, CAST(row_number() OVER (PARTITION BY form_id ORDER BY length(word), word) AS INTEGER) AS ord,
       word, CAST(length(word) AS INTEGER) AS word_length
FROM (SELECT form_id, unnest(regexp_split_to_array(notes, {_WS_SQL})) AS word FROM intake_forms WHERE notes IS NOT NULL) t
WHERE length(word) >= 4
"""


def word_extremes(df: DataFrame, text: str) -> DataFrame:
    """Longest word (first on ties) and shortest word (last on ties) per row."""
    indexed = F.transform(tokens(text), lambda w, i: F.struct(F.char_length(w).alias("len"), (-i).alias("neg_pos"), w.alias("word")))
    return df.select(
        "form_id",
        F.array_max(indexed)["word"].alias("longest"),
        F.array_min(indexed)["word"].alias("shortest"),
    )


def token_extremes(spark, root):
    """Longest and shortest word of each intake note."""
    return word_extremes(_notes(spark, root), "notes")


TOKEN_EXTREMES_SQL = f"""
WITH w AS (
  SELECT form_id, unnest(l) AS word, unnest(generate_series(1, CAST(len(l) AS BIGINT))) AS pos
  FROM (SELECT form_id, list_filter(regexp_split_to_array(notes, {_WS_SQL}), lambda x: x <> '') AS l FROM intake_forms) t
)
SELECT f.form_id, arg_max(w.word, length(w.word) * 1000000 - w.pos) AS longest,
       arg_min(w.word, length(w.word) * 1000000 - w.pos) AS shortest
FROM intake_forms f LEFT JOIN w ON f.form_id = w.form_id
GROUP BY f.form_id
"""


def palindromes(df: DataFrame, text: str) -> DataFrame:
    """Distinct words equal to their reverse (edge punctuation removed, lower-cased, 2+ code points) with counts."""
    cleaned = F.transform(tokens(text), lambda w: F.lower(F.regexp_replace(w, NOT_ALNUM_EDGE, "")))
    return (
        df.select("form_id", F.explode(cleaned).alias("word"))
        .where((F.char_length("word") >= 2) & (F.col("word") == F.reverse("word")))
        .groupBy("form_id", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def token_palindromes(spark, root):
    """Palindromic words per intake note with their counts."""
    return palindromes(_notes(spark, root), "notes")
