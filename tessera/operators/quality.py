"""Data-quality rules as plain values, checked in batch.

A rule names the rows that *violate* it.  Row rules are Column predicates; key rules
(uniqueness, foreign keys) need a join or a grouped count and are described by data.
``failed_rules`` tags every row with the sorted names of the rules it breaks, in one
pass plus one join per key rule; ``violation_counts`` turns that into one row per rule,
zero counts included.  A rule on a NULL value passes unless it is a not-NULL rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A rule violated by rows where ``violates`` is true (NULL passes)."""

    name: str
    violates: Column


@dataclass(frozen=True)
class UniqueRule:
    """Rows whose key occurs more than once violate it; all-NULL keys are ignored."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKeyRule:
    """Rows whose non-NULL ``column`` is missing from ``parent.parent_column`` violate it."""

    name: str
    column: str
    parent: DataFrame
    parent_column: str


def splittable(per_key: DataFrame) -> DataFrame:
    """A table of one row per key in a form that lets Spark split the hot keys of the table it is joined to.

    Adaptive execution splits a hot key only if both sides are shuffled for the join alone.  A
    grouped table is already dealt out by its key, so it is dealt out anew, which is cheap for a
    table this much smaller.
    """
    return per_key.hint("rebalance")


def failed_rules(df: DataFrame, rules: list, out: str = "failed_rules") -> DataFrame:
    """Add ``out``: array of the names of the rules each row violates, sorted ascending."""
    tagged = df
    flags = []
    for i, rule in enumerate(rules):
        flag = f"_rule_{i}"
        if isinstance(rule, RowRule):
            tagged = tagged.withColumn(flag, F.coalesce(rule.violates, F.lit(False)))
        elif isinstance(rule, UniqueRule):
            cols = list(rule.columns)
            counts = splittable(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
            not_all_null = F.lit(False)
            for c in cols:
                not_all_null = not_all_null | F.col(c).isNotNull()
            # NULL-safe join so partly NULL keys compare equal; all-NULL keys are ignored.
            joined = tagged.alias("t").join(
                counts.alias("c"),
                [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in cols],
                "left",
            )
            tagged = joined.select("t.*", F.col("c._n").alias("_n"))
            tagged = tagged.withColumn(flag, not_all_null & F.coalesce(F.col("_n") > 1, F.lit(False))).drop("_n")
        elif isinstance(rule, ForeignKeyRule):
            keys = splittable(
                rule.parent.where(F.col(rule.parent_column).isNotNull())
                .select(F.col(rule.parent_column).alias("_fk"))
                .distinct()
            ).withColumn("_fk_hit", F.lit(True))
            tagged = tagged.join(keys, F.col(rule.column) == F.col("_fk"), "left").drop("_fk")
            tagged = tagged.withColumn(flag, F.col(rule.column).isNotNull() & F.col("_fk_hit").isNull()).drop("_fk_hit")
        else:
            raise TypeError(f"unknown rule {rule!r}")
        flags.append((flag, rule.name))
    names = F.array_sort(F.filter(
        F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in flags]), lambda x: x.isNotNull()
    )) if flags else F.array().cast("array<string>")
    return tagged.withColumn(out, names).drop(*[flag for flag, _ in flags])


def violation_counts(tagged: DataFrame, rule_names: list[str], col: str = "failed_rules") -> DataFrame:
    """One row per rule name with its number of violating rows, zeros included (one aggregate)."""
    counts = tagged.agg(*[
        F.count_if(F.array_contains(F.col(col), name)).alias(f"_c{i}") for i, name in enumerate(rule_names)
    ])
    pairs = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(rule_names))
    return counts.selectExpr(f"stack({len(rule_names)}, {pairs}) AS (rule, violations)")


def primary_key_problems(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that have a NULL part or occur in more than one row, with their counts."""
    has_null = F.lit(False)
    for c in key:
        has_null = has_null | F.col(c).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(has_null | (F.col("occurrences") > 1))
        .withColumn("problem", F.when(has_null, F.lit("null")).otherwise(F.lit("repeated")))
    )


def dangling_references(df: DataFrame, id_col: str, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (row, reference column) whose non-NULL value is missing from its parent."""
    parts = []
    for column, parent, parent_column in refs:
        keys = splittable(parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias(column)).distinct())
        missing = df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(missing.select(id_col, F.lit(column).alias("ref_column"), F.col(column).cast("bigint").alias("ref_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
