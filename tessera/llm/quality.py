"""Quality rules applied as a short-circuit cascade.

Each rule is a Spark expression over the text.  A small sample tells what a rule costs and
how much it rejects; the cascade then tries the rules in descending order of rejections per
second, and a document that fails one rule is not measured by the rest.  The order changes
only the work, never which documents pass.

NULL and empty texts have no words, so they fail ``too_few_words``.  Repeated rows are judged
alike, each on its own.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

GAP = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
SAMPLE_ROWS = 2000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_chars(text: Column) -> Column:
    """Characters of the text that belong to words."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """How many characters are one of ``# * $ % & | < >``."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS, "")).cast("long")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD_CHAR))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    return _bind(_worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more, the first included.

    Windows are compared by hash.  Only a text with two equal hashes has its windows sorted
    to find where they are, so most texts cost one pass.
    """

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def starts_of_repeats(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return _bind(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))),
            lambda x: x["i"],
        )))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n,
        )

    return _bind(_bind(words(text), hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)
    ).otherwise(_bind(starts_of_repeats(h), covered))).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named reason to reject: ``fails(text)`` is true for texts to drop, never NULL."""

    name: str
    fails: Callable[[Column], Column]


def _word_length_odd(text: Column) -> Column:
    n, chars = F.size(words(text)), word_chars(text)
    return (chars < 3 * n) | (chars > 10 * n)


#: Fewer than 50 words; half the words in repeated windows; a symbol to every ten words;
#: words shorter than 3 or longer than 10 characters on average; half the lines repeated.
RULES = (
    Rule("too_few_words", lambda t: F.size(words(t)) < 50),
    Rule("repeated_words", lambda t: 100 * repeated_words(t) > 50 * F.size(words(t))),
    Rule("symbols", lambda t: 10 * symbol_count(t) > F.size(words(t))),
    Rule("word_length", _word_length_odd),
    Rule("repeated_lines", lambda t: 2 * duplicate_lines(t) > F.size(_worded_lines(t))),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, best first, as measured on about ``sample_rows`` rows."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = cut_lineage(docs.select("text").sample(fraction, seed=11))

    def timed(fails: Column) -> tuple[float, int]:
        job = sample.agg(F.count(F.lit(1)).alias("n"), F.count_if(fails).alias("bad"))
        job.collect()  # the first run compiles the expression
        start = time.perf_counter()
        row = job.collect()[0]
        return time.perf_counter() - start, row["bad"]

    idle, _ = timed(F.col("text").isNull())

    def gain(rule: Rule) -> float:
        seconds, rejected = timed(rule.fails(F.col("text")))
        return (rejected + 0.5) / max(seconds - idle, 1e-3)

    return sorted(rules, key=gain, reverse=True)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``failed_rule``: the rule that stopped the document, NULL for those that pass.

    A document that breaks several rules names whichever the cascade tried first.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(order_rules(docs, rules)):
        verdict = F.when(rule.fails(F.col("text")), F.lit(rule.name)).otherwise(verdict)
    return docs.withColumn("failed_rule", verdict)
