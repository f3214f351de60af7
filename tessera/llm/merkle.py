"""A Merkle manifest of a dataset, with a proof for every row and a check of changed rows.

The rows of a group form a tree in the order of their keys: every three consecutive digests are
hashed into a parent (the last run may be shorter) until one is left.  The groups' roots form a
tree of the same kind, whose root stands for the whole dataset.  Digests are SHA-256 as lower-case
hex text.

A parent keeps a copy of the hash state before each child.  To put another digest in a child's
place, folding resumes from that copy and hashes the replacement and the siblings right of it.

Trees are cut into blocks of ``3 ** levels`` neighbours, each built in a task of its own, and the
blocks' roots form the next, much smaller table; so no task holds more than one block, whatever
the size of a group.  NULL groups and keys come first; rows with equal keys stand in the order of
their digests, and repeated rows are leaves of their own.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ARITY = 3
NODES = "tree string, pos bigint, n bigint, digest string"
PATHS = "tree string, pos bigint, path array<array<string>>, roots array<string>"


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if NULL."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


class Parent:
    """A node's digest, with the hash state before each of its children; the unknown child of a path is None."""

    def __init__(self, children: list[str | None]):
        self.children = [c and c.encode() for c in children]
        self.states, state = [], sha256()
        for child in self.children:
            self.states.append(state.copy())
            if child is None:
                return
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The node's digest with ``child`` in place ``slot``."""
        state = self.states[slot].copy()
        state.update(child.encode())
        for right in self.children[slot + 1:]:
            state.update(right)
        return state.hexdigest()


def _parents(digests: list[str], n: int, levels: int) -> list[list[Parent]]:
    """The parents above one block, level by level; a tree of ``n`` nodes in all may need fewer levels."""
    above = []
    while len(above) < levels and n > 1:
        above.append([Parent(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)])
        digests, n = [p.digest for p in above[-1]], -(-n // ARITY)
    return above


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` stored, with their place ``pos`` in their ``tree`` by ``order`` and its size ``n``."""
    ranges = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumns({
        "_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}))
    # One row per range and tree that meet.
    parts = ranges.groupBy("_range", "tree").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("_range", "tree", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_base"),
                         F.sum("_rows").over(tree).alias("n"))
    return ranges.join(bases, ["_range", "tree"]).withColumn("pos", F.col("_at") + F.col("_base")).drop("_range", "_at", "_base")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to one node per tree, ``levels`` levels apart."""
    size = ARITY ** levels

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        n, digests = int(block["n"].iloc[0]), block["digest"].tolist()
        above = _parents(digests, n, levels)
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "pos": int(block["pos"].iloc[0]) // size, "n": -(-n // size),
                             "digest": above[-1][0].digest if above else digests[0]})

    tables, largest = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        blocks = tables[-1].select("tree", "pos", "n", "digest").groupBy("tree", F.floor(F.col("pos") / size))
        tables.append(cut_lineage(blocks.applyInPandas(top, NODES)))
        largest = -(-largest // size)
    return tables


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int, check: bool = False) -> DataFrame:
    """The path of every node up to the root: per level its siblings, with None in its own place.

    ``above`` holds the paths of the blocks' roots.  With ``check`` the result is ``nodes`` with
    ``proof`` (all siblings in a row), ``roots`` and ``folded_root``, the root that follows when
    ``candidate`` takes the node's place.
    """
    size = ARITY ** levels

    def descend(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        parents = _parents(block["digest"].tolist(), int(block["n"].iloc[0]), levels)
        shared = [list(level) for level in top["path"].iloc[0]]
        # The levels above the block are the same for all of its nodes: their states are kept once.
        upper = [(Parent(level), level.index(None)) for level in shared]
        shared_proof = [s for level in shared for s in level if s is not None]
        paths, folded = [], []
        for i in range(len(block)):
            path, at, digest = [], i, block["candidate"].iat[i] if check else None
            for level in parents:
                parent, slot = level[at // ARITY], at % ARITY
                siblings = [c.decode() for c in parent.children]
                if check:
                    digest = parent.fold(slot, digest)
                    path += siblings[:slot] + siblings[slot + 1:]
                else:
                    path.append([*siblings[:slot], None, *siblings[slot + 1:]])
                at //= ARITY
            if check:
                for parent, slot in upper:
                    digest = parent.fold(slot, digest)
                folded.append(digest)
            paths.append(path + (shared_proof if check else shared))
        roots = [list(top["roots"].iloc[0])] * len(block)
        if check:
            return block.drop(columns="_block").assign(proof=paths, roots=roots, folded_root=folded)
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "path": paths, "roots": roots})

    result = PATHS
    if check:
        result = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema),
                            "proof array<string>", "roots array<string>", "folded_root string"])
    blocks = nodes.withColumn("_block", F.floor(F.col("pos") / size))
    return blocks.groupBy("tree", "_block").cogroup(above.groupBy("tree", "pos")).applyInPandas(descend, result)


def _paths(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Paths for all nodes of ``tables[0]``, from those of the trees' roots down."""
    for nodes in reversed(tables[:-1]):
        tops = cut_lineage(_with_paths(nodes, tops, levels))
    return tops


def prove(rows: DataFrame, levels: int = 8) -> DataFrame:
    """Build the manifest of ``rows`` and check a candidate for every one of them.

    ``rows`` has the columns ``group`` (string), ``key``, ``leaf`` (see ``row_digest``) and
    ``candidate``: the digest of the row as it is found today, equal to ``leaf`` if nothing changed.
    Returns them with ``subroot`` (the group's), ``root`` (the dataset's), ``proof`` (the siblings
    from the leaf to the root) and ``folded_root``, which equals ``root`` only if the candidate is the leaf.
    """
    # '' for NULL and a mark before all other names: the order stays, and no key is NULL.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), "group", "key", F.col("leaf").alias("digest"), "candidate"), "key", "digest", "candidate")
    groups = _climb(leaves, levels)
    subroots = _numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    dataset = _climb(subroots, levels)
    top = dataset[-1].select("tree", "pos", F.array().cast("array<array<string>>").alias("path"), F.array("digest").alias("roots"))
    named = _paths(dataset, top, levels).join(subroots.select("pos", "name", "digest"), "pos").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.concat(F.array("digest"), "roots").alias("roots"))
    above = _paths(groups[1:], cut_lineage(named), levels)
    return _with_paths(leaves, above, levels, check=True).select(
        "group", "key", F.col("digest").alias("leaf"), "candidate", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        "proof", "folded_root")
