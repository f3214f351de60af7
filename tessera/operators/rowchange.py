"""Bulk row changes expressed as functions from a table's state to its next state.

Parquet tables cannot be updated in place, so every change returns the new state as a
DataFrame; callers write it to a new location.  Shared rules:

* a predicate that evaluates to NULL leaves the row alone (it is coalesced to false);
* all assignments of one update read the *old* row;
* assigned values are cast back to the column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def update_where(df: DataFrame, pred: Column | None, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET c = e, ... [WHERE pred]`` as one projection over the old row."""
    hit = F.lit(True) if pred is None else _is_true(pred)
    types = dict(df.dtypes)
    return df.withColumns({
        name: F.when(hit, expr.cast(types[name])).otherwise(F.col(name)) for name, expr in assignments.items()
    })


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """``DELETE FROM df WHERE pred``: rows where the predicate is NULL stay."""
    return df.where(~_is_true(pred))


def fill_null(df: DataFrame, column: str, value) -> DataFrame:
    """``UPDATE df SET column = value WHERE column IS NULL``."""
    return update_where(df, F.col(column).isNull(), {column: F.lit(value)})


def update_from_lookup(df: DataFrame, pred: Column, key: str, lookup: DataFrame, columns: list[str]) -> DataFrame:
    """Copy ``columns`` from the row of ``lookup`` with the same ``key`` to the rows that ``pred`` selects.

    They become NULL where ``lookup`` has no such row; its keys must be unique.
    """
    found = lookup.select(F.col(key).alias("_key"), F.struct(*columns).alias("_found"))
    joined = df.join(found, F.col(key) == F.col("_key"), "left")
    return update_where(joined, pred, {c: F.col("_found")[c] for c in columns}).select(*df.columns)


def at_extreme(df: DataFrame, column: str, highest: bool) -> Column:
    """True for all rows tied at the highest or lowest value of ``column``, never for NULL."""
    extreme = df.agg((F.max if highest else F.min)(column)).scalar()
    return _is_true(F.col(column) == extreme)


def delete_orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Remove rows whose non-NULL ``key`` is absent from ``parent``; NULL keys stay.

    The parent side is reduced to its distinct keys before the semi join.
    """
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(key)).distinct()
    return df.where(F.col(key).isNull()).unionByName(df.join(keys, key, "left_semi"))


def delete_top_n(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """Remove the rows whose ``key`` is among the first ``n`` rows in ``order``.

    The top ``n`` keys are found with a per-partition top-k and merged; at most ``n``
    keys are broadcast to the anti join.
    """
    top = df.orderBy(*order).limit(n).select(key)
    return df.join(F.broadcast(top), key, "left_anti")


def insert_missing(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Append ``rows`` whose ``key`` is not yet in ``df`` (missing columns become NULL)."""
    fresh = rows.join(df.select(key), key, "left_anti")
    return df.unionByName(fresh.select(*[c for c in fresh.columns if c in df.columns]), allowMissingColumns=True).select(
        *df.columns
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULLs equal to NULLs); partial aggregation de-duplicates
    hot groups of copies on the map side before anything is shuffled."""
    return df.dropDuplicates()


def dedup_keep_lowest(df: DataFrame, business_key: Column, order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per business key; rows with a NULL key all stay."""
    keyed = df.withColumn("_bk", business_key)
    winners = (
        keyed.where(F.col("_bk").isNotNull())
        .groupBy("_bk")
        .agg(F.min(order_col).alias(order_col))
    )
    kept = keyed.join(winners, ["_bk", order_col], "left_semi")
    return kept.unionByName(keyed.where(F.col("_bk").isNull())).drop("_bk")


def update_from_group(df: DataFrame, key: str, column: str, value_of_group: DataFrame, value_col: str) -> DataFrame:
    """Set ``column`` of rows with a non-NULL ``key`` to their group's value (NULL when the group has none)."""
    joined = df.join(value_of_group.select(key, F.col(value_col).alias("_group_value")), key, "left")
    types = dict(df.dtypes)
    return joined.withColumn(
        column,
        F.when(F.col(key).isNotNull(), F.col("_group_value").cast(types[column])).otherwise(F.col(column)),
    ).drop("_group_value")


def guarded_update(df: DataFrame, pred: Column, assignments: dict[str, Column], limit: int) -> DataFrame:
    """Apply an update only when it touches at most ``limit`` rows.

    The affected count is a scalar subquery; the decision is made inside the same plan,
    so nothing is collected to the driver.  Adds ``affected_count`` and ``applied``.
    """
    affected = df.agg(F.count_if(_is_true(pred))).scalar()
    applied = affected <= F.lit(limit)
    updated = update_where(df, _is_true(pred) & applied, assignments)
    return updated.withColumn("affected_count", affected.cast("bigint")).withColumn("applied", applied)


def merge_upsert(target: DataFrame, source: DataFrame, key: str, updates: dict[str, Column],
                 inserts: dict[str, Column]) -> DataFrame:
    """``MERGE INTO target USING source ON key``: update matched rows, insert unmatched source keys.

    ``source`` must hold one row per key.  ``updates`` maps target columns to expressions
    over the joined row (source columns carry an ``s_`` prefix); ``inserts`` gives the
    values of new rows, other columns NULL.  Written as a left join of the target to
    the source plus an anti join for the inserts, so the target streams and a small
    source can be broadcast.
    """
    src = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns]).withColumn("_matched", F.lit(True))
    joined = target.join(src, target[key] == src[f"s_{key}"], "left")
    types = dict(target.dtypes)
    updated = joined.select(*[
        F.when(F.col("_matched"), updates[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
        for c in target.columns
    ])
    new_keys = source.join(target.select(key), key, "left_anti")
    s_new = new_keys.select(*[F.col(c).alias(f"s_{c}") for c in source.columns])
    inserted = s_new.select(*[
        (inserts[c] if c in inserts else F.lit(None)).cast(types[c]).alias(c) for c in target.columns
    ])
    return updated.unionByName(inserted)
