"""A Merkle manifest of a table, kept as logs of nodes in the order they were completed.

Rows are the leaves of one tree per group, and the groups' roots the leaves of a
last tree. Eight neighbours become one node. A node is written right after the
last of its children, so a tree's log is its postorder, and where a node stands
there follows from the sizes of the subtrees before it: nothing is searched.
Each log is written in tiles of 512 leaves that start at multiples of 512, so
builders work side by side, and the tiles' roots are the leaves of the next round.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tagtally.llm.numbering import in_order
from tagtally.plans.tables import publish

FAN = 8
TILE = FAN ** 3
DIGEST = 64  # characters of a digest
SIBLINGS = "array<struct<before: string, after: string>>"


def levels(size: int) -> int:
    """Levels above the leaves in a tile of a tree with ``size`` leaves."""
    height = 0
    while height < 3 and FAN ** height < size:
        height += 1
    return height


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves has the node number ``index`` of a level.

    Before it come its own descendants and all that was complete when its first leaf was written.
    """
    end = min((index + 1) * FAN ** level, leaves)
    place = sum(-(-end // FAN ** below) for below in range(level))
    while index:
        place, index = place + index, index // FAN
    return place


def completed(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order of their completion, the root last."""
    log, runs = [], [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        add(sha256("".join(runs[level]).encode()).hexdigest(), level + 1)
        runs[level] = []

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if level < height and len(runs[level]) == FAN:
            close(level)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(height):
        if runs[level]:
            close(level)
    return log


def siblings(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf, level by level, the digests left and right of it in its run of eight."""
    found = [[]]
    for level in reversed(range(height)):
        width, above, found = -(-leaves // FAN ** level), found, []
        for first in range(0, width, FAN):
            last = min(first + FAN, width)
            run = "".join(log[log_position(level, i, leaves)] for i in range(first, last))
            found += [[(run[:i * DIGEST], run[(i + 1) * DIGEST:])] + above[first // FAN] for i in range(last - first)]
    return found


@F.pandas_udf(ArrayType(StringType()))
def _write_log(nodes: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([completed(list(n), levels(s)) for n, s in zip(nodes, size)])


def _find_siblings(batches):
    names = ["tree", "at", "leaf", "about", "path", "roots"]
    for batch in batches:
        for tile in map(batch.slice, range(batch.num_rows), [1] * batch.num_rows):
            at, node, about = tile.column("members").flatten().flatten()
            value = {c: tile.column(c)[0].as_py() for c in ("tree", "size", "path", "roots", "log")}
            above = [(s["before"], s["after"]) for s in value["path"]]
            paths = [inner + above for inner in siblings(value["log"], len(at), levels(value["size"]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value["tree"]] * len(at), pa.int64()), at, node, about,
                 pa.array(paths, tile.column("path").type), pa.array([value["roots"]] * len(at), pa.list_(pa.string()))], names)


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Write the logs of all trees, round by round, from tree, at, size, node and about; the last round has the roots."""
    rounds = []
    while True:
        tiles = nodes.groupBy("tree", "size", F.floor(F.col("at") / TILE).alias("tile")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node", "about"))).alias("members"))
        stored = publish(nodes.sparkSession, tiles.withColumn("log", _write_log("members.node", "size")), "merkle-log")
        rounds.append(stored)
        if stored.where(F.col("size") > TILE).isEmpty():
            return rounds
        nodes = stored.select("tree", F.col("tile").alias("at"), F.ceil(F.col("size") / TILE).alias("size"),
                              F.element_at("log", -1).alias("node"), F.lit(None).cast(stored.schema["members"].dataType.elementType["about"].dataType).alias("about"))


def find_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of all trees with their siblings up to the last root: tree, at, leaf, about, path, roots.

    ``above`` has each tree's own path and roots. A tile's leaves take over the path of the tile's root.
    """
    above = above.select("tree", F.lit(0).cast("long").alias("tile"), "path", "roots")
    for tiles in reversed(rounds):
        about = tiles.schema["members"].dataType.elementType["about"].dataType.simpleString()
        found = tiles.join(above, ["tree", "tile"]).mapInArrow(
            _find_siblings, f"tree long, at long, leaf string, about {about}, path {SIBLINGS}, roots array<string>")
        above = found.select("tree", F.col("at").alias("tile"), "path", "roots")
    return found


def tree_roots(rounds: list[DataFrame]) -> DataFrame:
    return rounds[-1].select("tree", F.element_at("log", -1).alias("node"))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or - for null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def proof_text(path: str = "path") -> Column:
    """All siblings' digests in one text, from the leaf to the root and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded_root(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf leads to, with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(docs: DataFrame, group: Column, key: Column, leaf: Column, copy: Column | None = None) -> DataFrame:
    """Each row's place in the manifest and the proof of it: key, leaf, copy, position, subroot, root, path.

    Leaves stand in the order of ``key`` within their ``group``, groups in
    ascending order, null first. ``copy`` is the digest of another copy of the
    row, to be checked with ``folded_root``; without it, the leaf itself.
    ``position`` is the leaf's place in its group's log and ``path`` has its
    siblings up to the root. Rows equal in group and key are ordered by leaf. An
    empty table has no root and gives no rows.
    """
    spark = docs.sparkSession
    leaves = publish(spark, docs.select(group.alias("group"), key.alias("key"), leaf.alias("node"),
                                        (leaf if copy is None else copy).alias("copy")), "leaves")
    leaves = in_order(leaves, ["group", "key", "node", "copy"], "row")
    sizes = leaves.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    groups = publish(spark, in_order(sizes, ["group", "first"], "tree").withColumnRenamed("group", "_group"), "groups")
    nodes = leaves.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("row") - F.col("first")).alias("at"), "size", "node", F.struct("key", "copy").alias("about"))

    trees = grow(nodes)
    subroots = tree_roots(trees)
    top = grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).alias("size"),
                               "node", F.lit(None).cast("string").alias("about")))
    root = tree_roots(top).select("tree", F.array().cast(SIBLINGS).alias("path"), F.array("node").alias("roots"))
    above = find_paths(top, root).select(F.col("at").alias("tree"), "path", F.concat(F.array("leaf"), "roots").alias("roots"))
    place = sum((F.floor(F.col("at") / FAN ** k) for k in range(1, 21)), F.col("at"))
    return find_paths(trees, above).select("about.key", "leaf", "about.copy", place.alias("position"),
                                           F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")
