"""What conversations share from their start on, as a trie of their turns.

A prefix is known by the combined hashes of its turns, so every node is found by
one grouping. Sums over subtrees come from tree contraction: in each round the
leaves are raked into their parents and some nodes with a single child are
spliced out. Long threads therefore shrink by a share in every round instead of
by a turn. Afterwards the spliced nodes get their sums back in reverse order.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtally.llm.numbering import in_order
from tagtally.plans.tables import publish

WORD = r"[^\x20\x09-\x0D]+"
CELL = 4096  # turns or members that are handled together
NODE = ["depth", "a", "b"]


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Each node's ``values`` summed over its subtree, from id, parent (null for roots) and the values."""
    spark = nodes.sparkSession
    live, leaves, spliced = nodes.select("id", "parent", *values), [], []
    while True:
        children = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_id")).agg(
            F.count("*").alias("children"), F.min("id").alias("child"))
        seen = publish(spark, live.join(children, F.col("id") == F.col("_id"), "left").drop("_id"), "contraction")
        if seen.isEmpty():
            break
        # Of two neighbours in a thread, only one may go: the one whose coin shows heads below a tail.
        heads = lambda node: F.xxhash64(node, F.lit(len(spliced))) % 2 == 0
        goes = F.coalesce((F.col("children") == 1) & heads("id") & ~heads("parent") & F.col("parent").isNotNull(), F.lit(False))
        gone = seen.where(goes)
        moved = gone.select(F.col("child").alias("_id"), F.col("parent").alias("_parent"))
        kept = publish(spark, seen.where(~goes).join(moved, F.col("id") == F.col("_id"), "left").select(
            "id", F.coalesce("_parent", "parent").alias("parent"), "children", *values), "contraction")
        raked = kept.where("children IS NULL")
        gains = gone.select("parent", *values).unionByName(raked.select("parent", *values)).groupBy(
            F.col("parent").alias("_id")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        live = kept.where("children IS NOT NULL").join(gains, F.col("id") == F.col("_id"), "left").select(
            "id", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
        leaves.append(raked.select("id", *values))
        spliced.append(gone)
    totals = reduce(DataFrame.unionByName, leaves, nodes.select("id", *values).where("false"))
    for gone in reversed(spliced):
        below = totals.select(F.col("id").alias("_id"), *[F.col(v).alias(f"_{v}") for v in values])
        found = gone.join(below, F.col("child") == F.col("_id")).select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        totals = totals.unionByName(publish(spark, found, "contraction"))
    return totals


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: conv_id, depth, a and b (the prefix's hashes), up_a and up_b (without the last turn), words, last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("|"), role).alias("b"),
                                                     F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = in_order(short, ["conv_id", "turn", "a", "b"], "row")
    starts = ordered.groupBy("conv_id").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    depth = F.col("row") - F.col("first") + 1
    placed = ordered.join(starts, "conv_id").select(
        "conv_id", depth.alias("depth"), F.floor(depth / CELL).alias("cell"), F.xxhash64("a", depth).alias("a"), F.xxhash64("b", depth).alias("b"),
        "words", (depth == F.col("n")).alias("last"))
    # A long conversation is cut into cells; each starts from the combined hashes of those before it.
    inside = Window.partitionBy("conv_id", "cell").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("conv_id", "cell").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "cell", F.bit_xor("a").over(before).alias("start_a"), F.bit_xor("b").over(before).alias("start_b")).where("cell > 0")
    hashed = placed.select("*", F.bit_xor("a").over(inside).alias("sum_a"), F.bit_xor("b").over(inside).alias("sum_b")).join(cells, ["conv_id", "cell"], "left")
    full = lambda c: F.col(f"sum_{c}").bitwiseXOR(F.coalesce(f"start_{c}", F.lit(0).cast("long")))
    return hashed.select("conv_id", "depth", full("a").alias("a"), full("b").alias("b"), full("a").bitwiseXOR(F.col("a")).alias("up_a"),
                         full("b").bitwiseXOR(F.col("b")).alias("up_b"), "words", "last")


def _hash_lists(batches):
    """SHA-256 of each node's chunks of text, which come in order, one after another."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, text in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key == node:
                digest.update(b"," + text.encode())
            else:
                out += [(*node, digest.hexdigest())] if node else []
                node, digest = key, sha256(text.encode())
        yield _hashed(out)
    yield _hashed([(*node, digest.hexdigest())] if node else [])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ones without turns. A node stands for a sequence of first turns and is named
    by its smallest conversation and its depth; the root has depth 0.
    ``saved_tokens`` counts the words of the subtree's turns that needn't be
    processed again for each further conversation. ``ends_sha256`` is the digest of
    the ids of conversations that end here, ascending and joined by commas.

    Null roles and texts count as empty, null turns come first, and turns of equal
    number are ordered by their hash. Rows without conv_id are left out, repeated
    rows are turns of their own. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    zero = F.lit(0).cast("long")
    rows = publish(spark, prefixes(turns), "prefixes")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    roots = known.where("conv_id IS NOT NULL").distinct().join(rows.where("depth = 1").select("conv_id", F.lit(False).alias("_last")), "conv_id", "left").select(
        "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("up_a"), zero.alias("up_b"), zero.alias("words"),
        F.coalesce("_last", F.lit(True)).alias("last"))
    rows = rows.unionByName(roots)
    ends = rows.where("last").groupBy(*NODE, F.floor(F.col("conv_id") / CELL).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids").mapInArrow(
        _hash_lists, "depth long, a long, b long, ends_sha256 string")
    nodes = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                    F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    nodes = publish(spark, nodes.join(ends, NODE, "left"), "nodes")

    node_id = lambda conv, depth: F.concat_ws(":", conv, depth)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(above, ["depth", "up_a", "up_b"], "left").select(
        node_id("conv_id", "depth").alias("id"), F.when(F.col("depth") > 0, node_id("parent_conv_id", F.col("depth") - 1)).alias("parent"),
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "ends_sha256")
    linked = publish(spark, linked, "linked")
    children = linked.groupBy(F.col("parent").alias("_id")).agg(F.count("*").alias("_children"))
    tree = publish(spark, linked.join(children, F.col("id") == F.col("_id"), "left").withColumn("n_children", F.coalesce("_children", zero)), "trie")
    totals = subtree_totals(tree.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens"), ["n_leaves", "saved_tokens"])
    return tree.drop("saved_tokens").join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
