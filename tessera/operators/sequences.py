"""Ordered sequences per key: running totals, totals up to a first match, first-n prefixes.

A window ``PARTITION BY key ORDER BY ...`` sorts every key's rows inside one task, so a
key holding a third of the data would become a third of the job on one core.  These
helpers avoid that:

* ``running_sums``, ``latest_before`` and ``until_first`` cut the whole order into ranges of
  about equal row count, at quantiles that Spark samples.  Each (key, range) is worked out in its
  own task, and a small table with a row per (key, range) supplies what the key's earlier ranges add.
* ``first_n`` relies on Spark's window group limit: with ``row_number() <= n`` each
  partition keeps only its own first ``n`` rows per key before the shuffle.

The order given must be total within a key (end it with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def order_struct(order: list[str]) -> Column:
    """Struct of the ordering columns, comparable field by field."""
    return F.struct(*[F.col(c) for c in order])


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_range``: which of the consecutive ranges of the whole order a row belongs to.

    Spark sets the number of ranges by the size of the data unless ``ranges`` is given.  They are
    the same for all keys and hold about as many rows each, so a key has no more rows in a range
    than the range holds.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return dealt.withColumn("_range", F.spark_partition_id())


def _with_other_ranges(rows: DataFrame, keys: list[str], totals: dict[str, Column], combine, later: bool = False) -> DataFrame:
    """Add to every row the ``totals`` of its key's earlier (or ``later``) ranges, merged by the aggregate ``combine``."""
    order = F.col("_range").desc() if later else F.col("_range")
    others = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    merged = rows.groupBy(*keys, "_range").agg(*[total.alias(name) for name, total in totals.items()]).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate([*keys, "_range"])],
        *[combine(name).over(others).alias(name) for name in totals])
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate([*keys, "_range"])]
    return rows.join(merged, same).drop(*[f"_key{i}" for i in range(len(same))])


def greatest_to_here(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the key's rows up to each row.  ``rows`` is a stored result of ``in_ranges``."""
    return _extreme(rows, keys, [F.col(c) for c in order], value, name, F.max, later=False)


def least_from_here(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the least ``value`` among the key's rows from each row on.  ``rows`` is a stored result of ``in_ranges``."""
    return _extreme(rows, keys, [F.col(c).desc() for c in order], value, name, F.min, later=True)


def _extreme(rows, keys, order, value, name, combine, later):
    here = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    both = _with_other_ranges(rows.withColumn("_own", value), keys, {"_others": combine("_own")}, combine, later)
    pick = F.least if later else F.greatest
    # ``least`` and ``greatest`` leave out NULLs.
    return both.withColumn(name, pick(combine("_own").over(here), F.col("_others"))).drop("_own", "_others")


def running_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column],
                 inclusive: bool = True, ranges: int | None = None) -> DataFrame:
    """Add one running-sum column per entry of ``values`` (NULL counts as 0), per key in order.

    Every (key, range) sums its own rows, and the totals of the key's earlier ranges are
    added.  ``inclusive`` includes the row's own value.
    """
    own = {name: f"_v{i}" for i, name in enumerate(values)}
    rows = cut_lineage(in_ranges(df.withColumns({own[name]: F.coalesce(value, F.lit(0)) for name, value in values.items()}), order, ranges))
    so_far = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = _with_other_ranges(rows, keys, {f"_before{v}": F.sum(v) for v in own.values()}, F.sum)
    sums = {name: F.sum(v).over(so_far) + F.coalesce(f"_before{v}", F.lit(0)) for name, v in own.items()}
    return rows.withColumns({name: total if inclusive else total - F.col(own[name]) for name, total in sums.items()}).drop(
        "_range", *own.values(), *[f"_before{v}" for v in own.values()])


def latest_before(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the rows before each row, per key in order."""
    placed = F.when(value.isNotNull(), F.struct(*order, value.alias("_value")))
    rows = cut_lineage(in_ranges(df.withColumn("_placed", placed), order, ranges))
    previous = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = _with_other_ranges(rows, keys, {"_before": F.max("_placed")}, F.max)
    return rows.withColumn(name, F.coalesce(F.max("_placed").over(previous), F.col("_before"))["_value"]).drop(
        "_range", "_placed", "_before")


def until_first(df: DataFrame, keys: list[str], order: list[str], stop: Column, sums: dict[str, Column],
                ranges: int | None = None) -> DataFrame:
    """Per key, ``first`` (the ordering struct of the first row where ``stop`` holds, else NULL) and the
    ``sums`` over the rows before it, or over all rows where there is none."""
    rows = in_ranges(df.select(*{*keys, *order}, F.coalesce(stop, F.lit(False)).alias("_stop"),
                               *(F.coalesce(value, F.lit(0)).alias(f"_sum_{name}") for name, value in sums.items())), order, ranges)
    so_far = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = lambda name: F.sum(F.when(~F.col("_stopped"), F.col(f"_sum_{name}"))).alias(f"_sum_{name}")
    parts = rows.withColumn("_stopped", F.max("_stop").over(so_far)).groupBy(*keys, "_range").agg(
        F.min(F.when(F.col("_stop"), order_struct(order))).alias("first"), *map(counted, sums))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.max(F.col("first").isNotNull()).over(earlier), F.lit(False))
    return parts.withColumn("_stopped", stopped).groupBy(*keys).agg(
        F.min("first").alias("first"), *(F.coalesce(counted(name), F.lit(0)).alias(name) for name in sums))


def first_n(df: DataFrame, keys: list[str], order: list[str], n: int, rank: str = "rn") -> DataFrame:
    """The first ``n`` rows per key with their 1-based place in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
