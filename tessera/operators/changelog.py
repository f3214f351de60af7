"""Change-log resolution and replay.

The log holds data rows (INSERT, UPDATE, DELETE with the row image) interleaved with
transaction markers (SAVEPOINT, ROLLBACK_TO, COMMIT, ROLLBACK) from many sessions,
ordered globally by ``seq``.  Three steps turn it into table states:

1. ``committed`` - a data row survives when the next COMMIT/ROLLBACK of its session is a
   COMMIT.  That marker's ``seq`` names the transaction.
2. ``partial_undo`` - a ROLLBACK_TO undoes the transaction's data rows after the latest
   same-named SAVEPOINT (names compared ignoring case).  A data row is undone when a later
   ROLLBACK_TO of its transaction goes back to a savepoint before it, so the earliest savepoint
   that later ones go back to decides, and no row-by-interval pairs are formed.
3. ``apply_changes`` - replays surviving row images onto a snapshot per key in seq order
   (INSERT adds an absent key, UPDATE changes a present key, DELETE removes it).  Each range
   of the log is summed up on its own - last DELETE, the INSERT that counts after it, last
   UPDATE - and the summaries of a key are merged, so a key changed millions of times is
   spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequences import greatest_to_here, in_ranges, least_from_here
from tessera.session import cut_lineage

DATA_OPS = ("INSERT", "UPDATE", "DELETE")
END_OPS = ("COMMIT", "ROLLBACK")


def distinct_log(log: DataFrame) -> DataFrame:
    """Rows with equal ``seq`` are copies of one row; keep one."""
    return log.dropDuplicates(["seq"])


def committed_rows(log: DataFrame) -> DataFrame:
    """All rows (data and savepoint markers) of transactions that ended in COMMIT, with ``txn`` and their range of ``seq``."""
    rows = cut_lineage(in_ranges(distinct_log(log), ["seq"]))
    end = F.when(F.col("op").isin(*END_OPS), F.struct("seq", "op"))
    ended = least_from_here(rows, ["session_id"], ["seq"], end, "_end")
    return ended.where((F.col("_end.op") == "COMMIT") & ~F.col("op").isin(*END_OPS)).withColumn("txn", F.col("_end.seq")).drop("_end")


def committed(log: DataFrame) -> DataFrame:
    """Data rows of committed transactions."""
    return committed_rows(log).where(F.col("op").isin(*DATA_OPS)).drop("_range")


def undone_from(rows: DataFrame) -> DataFrame:
    """(txn, seq, start, _range) per ROLLBACK_TO that names an earlier SAVEPOINT of its transaction.

    ``start`` is that savepoint's seq; the rows strictly between the two are undone.
    """
    markers = rows.where(F.col("op").isin("SAVEPOINT", "ROLLBACK_TO") & F.col("savepoint").isNotNull()).select(
        "txn", F.lower("savepoint").alias("name"), "seq", "op", "_range")
    saved = F.when(F.col("op") == "SAVEPOINT", F.col("seq"))
    return greatest_to_here(markers, ["txn", "name"], ["seq"], saved, "start").where(
        (F.col("op") == "ROLLBACK_TO") & F.col("start").isNotNull()).select("txn", "seq", "start", "_range")


def partial_undo(log: DataFrame) -> DataFrame:
    """Committed data rows that no ROLLBACK TO SAVEPOINT of their transaction undid; stored, as later steps read them often."""
    rows = cut_lineage(committed_rows(log))
    data = rows.where(F.col("op").isin(*DATA_OPS)).unionByName(undone_from(rows), allowMissingColumns=True)
    seen = least_from_here(data, ["txn"], ["seq"], F.col("start"), "_undone_from")
    kept = F.col("op").isNotNull() & (F.col("_undone_from").isNull() | (F.col("_undone_from") > F.col("seq")))
    return cut_lineage(seen.where(kept).drop("start", "_undone_from", "_range"))


def changes_by_range(changes: DataFrame, key: str = "employee_id", image: str = "salary", ranges: int | None = None) -> DataFrame:
    """Per key and range of ``seq``: the last deletion, the insertion that made the row after it, and the last update.

    ``deleted`` is a seq; ``created`` and ``updated`` are structs of seq and image.
    """
    c = in_ranges(changes.where(F.col(key).isNotNull()).select(key, "seq", "op", F.col(image).alias("v")), ["seq"], ranges)
    before = Window.partitionBy(key, "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last_op = F.last(F.when(F.col("op") != "UPDATE", F.col("op")), ignorenulls=True).over(before)
    creates = (F.col("op") == "INSERT") & (last_op.isNull() | (last_op == "DELETE"))
    parts = c.withColumn("_creates", creates).groupBy(key, "_range").agg(
        F.max(F.when(F.col("op") == "DELETE", F.col("seq"))).alias("deleted"),
        F.max(F.when(F.col("_creates"), F.struct("seq", "v"))).alias("created"),
        F.max(F.when(F.col("op") == "UPDATE", F.struct("seq", "v"))).alias("updated"))
    return parts


def change_effects(changes: DataFrame, key: str = "employee_id", image: str = "salary", ranges: int | None = None) -> DataFrame:
    """Per key, the net effect of its surviving changes in seq order.

    ``deleted`` tells whether a DELETE is among them; ``created`` is the image of the row that the
    first INSERT after the last DELETE made (NULL if there is none), later updates included;
    ``updated`` is the last UPDATE image.  Images are structs, as they may be NULL themselves.
    """
    # One row per key and range, so even a key with a third of all changes is a short list here.
    merged = changes_by_range(changes, key, image, ranges).groupBy(key).agg(
        F.max("deleted").alias("last"), F.collect_list("created").alias("made"), F.max("updated").alias("updated"))
    first = F.array_min(F.filter("made", lambda m: F.col("last").isNull() | (m["seq"] > F.col("last"))))
    value = lambda c: F.when(c.isNotNull(), F.struct(c["v"].alias("v")))
    made = merged.withColumn("made", first)
    return made.select(
        key, F.col("last").isNotNull().alias("deleted"),
        value(F.when(F.col("updated.seq") > F.col("made.seq"), F.col("updated")).otherwise(F.col("made"))).alias("created"),
        value(F.col("updated")).alias("updated"))


def apply_changes(base: DataFrame, changes: DataFrame, key: str = "employee_id", image: str = "salary") -> DataFrame:
    """Replay surviving INSERT/UPDATE/DELETE row images onto ``base`` (unique ``key``).

    Changes without a key value are ignored: they cannot name a row.
    A present row that is never deleted keeps its columns and takes the last UPDATE
    image.  A row that ends present after being absent (deleted, or never in ``base``)
    is the one the re-creating INSERT made: key and image set, other columns NULL, then
    later UPDATEs.  Rows whose last INSERT/DELETE is a DELETE disappear.
    """
    effects = change_effects(changes, key, image)
    image_type = dict(base.dtypes)[image]
    joined = base.withColumn("_in_base", F.lit(True)).join(effects, key, "full")
    recreated = F.coalesce(F.col("deleted"), F.lit(False)) | F.col("_in_base").isNull()
    present = ~recreated | F.col("created").isNotNull()
    new_image = F.col("created.v")
    kept_image = F.when(F.col("updated").isNotNull(), F.col("updated.v")).otherwise(F.col(image))
    cols = []
    for c in base.columns:
        if c == key:
            cols.append(F.col(key))
        elif c == image:
            cols.append(F.when(recreated, new_image).otherwise(kept_image).cast(image_type).alias(c))
        else:
            cols.append(F.when(recreated, F.lit(None)).otherwise(F.col(c)).cast(dict(base.dtypes)[c]).alias(c))
    return joined.where(present).select(*cols)
