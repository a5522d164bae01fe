"""Exact nearest vectors by inner product, with most candidates ruled out by pivots.

One more coordinate gives all candidates the same length, which makes the
largest inner product the smallest distance. A stored table holds every vector
with its distances to many pivots, in the order of the nearest pivot and cut into
blocks. By the triangle inequality, these distances bound that of any pair from
below. The pivots are candidates themselves, so a query's k-th nearest pivot is
as far as its matches can be. Blocks that are farther from all queries of a block
are never read with it. In the others, a query compares its candidates in order
of their bounds and stops when the next bound exceeds its k-th best distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtally.llm.numbering import in_order
from tagtally.plans.tables import publish

MEASURED = "vec_id long, n int, vector array<long>, cell int, nearest float, away array<float>, reach double"
BLOCK = "n int, block long, ids array<long>, vectors array<long>, away array<float>, reach array<double>, low array<float>, high array<float>"


def usable(vector: str) -> Column:
    """Whether an array column is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squared, 0))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Candidates with the coordinate that gives each the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])


def with_room(distance, lengths, longest: float):
    """A distance that rounding can't make too small, for queries of these squared ``lengths``."""
    return distance + 1e-6 * np.sqrt(lengths + longest) + 1e-3


def matrix(values, width: int) -> np.ndarray:
    return np.asarray(values, dtype=np.float32).reshape(-1, width)


def _measure(pivots, k, as_queries):
    """Each row's distances to all pivots and, for queries, how far their ``k`` best matches can be."""
    def run(frames):
        for frame in frames:
            for n, rows in frame.groupby("n"):
                ids, points, longest = pivots.value[n]
                vectors = np.stack(rows.vector).astype(np.float64)
                away = distances(np.column_stack([vectors, np.zeros(len(rows))]) if as_queries else lifted(vectors, longest),
                                 lifted(points, longest))
                others = np.where(rows.vec_id.to_numpy()[:, None] == ids, np.inf, away)
                reach = np.sort(np.column_stack([others, np.full((len(rows), k), np.inf)]), axis=1)[:, k - 1]
                yield rows.assign(cell=away.argmin(axis=1), nearest=away.min(axis=1), away=list(away.astype(np.float32)),
                                  reach=with_room(reach, (vectors * vectors).sum(axis=1), longest))
    return run


def _pack(key, rows):
    """A block as one row, with its range of distances from each pivot."""
    away = np.stack(rows.away)
    return pd.DataFrame({"n": [key[0]], "block": [key[1]], "ids": [rows.vec_id.to_numpy()], "vectors": [np.concatenate(rows.vector.tolist())],
                         "away": [away.ravel()], "reach": [rows.reach.to_numpy()], "low": [away.min(axis=0)], "high": [away.max(axis=0)]})


def _within_reach(key, rows):
    """The blocks of candidates in which a query of this block can have a match."""
    row = rows.iloc[0]
    away = matrix(row.away, len(row.away) // len(row.reach))
    near = [b["block"] for b in row.ranges
            if (np.maximum(away - b["high"], b["low"] - away).max(axis=1) <= row.reach).any()]
    return pd.DataFrame({"n": key[0], "query_block": key[1], "block": near}).astype("int64")


def search_block(queries, query_ids, from_queries, reach, candidates, ids, to_pivots, longest: float, k: int):
    """(query row, id, score) of each query's ``k`` best candidates within its reach, ties to smaller ids.

    All components are integers small enough for float64 to hold their products exactly.
    """
    order = np.argsort(ids, kind="stable")
    candidates, ids, to_pivots = candidates[order], ids[order], to_pivots[order].T.copy()
    lengths = (queries * queries).sum(axis=1)
    out = []
    for q, query in enumerate(queries):
        apart = to_pivots - from_queries[q][:, None]
        bound = np.abs(apart, out=apart).max(axis=0)
        nearest = np.flatnonzero(bound <= reach[q])
        nearest = nearest[np.argsort(bound[nearest])]
        scores, rows, at, step, limit = np.empty(0), np.empty(0, dtype=np.int64), 0, 64, reach[q]
        while at < len(nearest) and bound[nearest[at]] <= limit:
            chosen = nearest[at:at + step]
            chosen = chosen[ids[chosen] != query_ids[q]]
            scores, rows = np.concatenate([scores, candidates[chosen] @ query]), np.concatenate([rows, chosen])
            best = np.lexsort((rows, -scores))[:k]  # rows are in order of ids
            scores, rows = scores[best], rows[best]
            if len(scores) == k:
                limit = min(limit, with_room(np.sqrt(max(0.0, lengths[q] + longest - 2 * scores[-1])), lengths[q], longest))
            at, step = at + step, step * 2
        out += [(q, ids[r], int(s)) for r, s in zip(rows, scores)]
    return out


def _search(pivots, k):
    def run(key, pairs):
        n, row = key[0], pairs.iloc[0]
        points, longest = pivots.value[n][1:]
        found = search_block(
            np.asarray(row.queries, dtype=np.float64).reshape(len(row.query_ids), n), row.query_ids, matrix(row.query_away, len(points)), row.reach,
            np.asarray(row.vectors, dtype=np.float64).reshape(len(row.ids), n), np.asarray(row.ids), matrix(row.away, len(points)), longest, k)
        return pd.DataFrame({"query_id": [row.query_ids[q] for q, _, _ in found], "vec_id": [i for _, i, _ in found],
                             "score": [s for _, _, s in found]}).astype("int64")
    return run


def choose_pivots(rows: DataFrame, n_pivots: int) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """For each length of vectors: ids and vectors of ``n_pivots`` rows picked by a hash, and the largest squared length."""
    squared = F.aggregate("vector", F.lit(0).cast("double"), lambda s, x: s + x.cast("double") * x)
    longest = {r.n: r.longest for r in rows.groupBy("n").agg(F.max(squared).alias("longest")).collect()}
    picked = Window.partitionBy("n").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = rows.withColumn("at", F.row_number().over(picked)).where(F.col("at") <= n_pivots).toPandas()
    return {n: (own.vec_id.to_numpy(), np.array(own.vector.tolist(), dtype=np.float64).reshape(len(own), n), longest[n])
            for n, own in chosen.groupby("n")}


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096, n_pivots: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row: query_id, rank, vec_id, score.

    ``vectors`` has a long vec_id and an array of integers, all of one length; of
    vectors of several lengths, only equally long ones match. Queries are the rows
    where ``is_query`` holds; a query never matches its own id. Ties go to the
    smaller vec_id, and fewer than ``k`` candidates give fewer rows. Rows with a null
    id or vector take no part. Of rows that share a vec_id, the greatest vector counts.

    Blocks have ``block_rows`` rows and a task holds one block of queries and one
    of candidates at a time, so memory is bounded.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query"))
            .groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query"))
            .withColumn("n", F.size("vector")).checkpoint())
    pivots = spark.sparkContext.broadcast(choose_pivots(rows.drop("is_query"), n_pivots))

    def blocks(side, as_queries, name):
        measured = side.select("vec_id", "n", "vector").mapInPandas(_measure(pivots, k, as_queries), MEASURED)
        placed = in_order(measured.withColumn("place", F.struct("n", "cell", "nearest")), ["place", "vec_id"], "at")
        return publish(spark, placed.drop("place").groupBy("n", F.floor(F.col("at") / block_rows).alias("block")).applyInPandas(_pack, BLOCK), name)

    candidates, queries = blocks(rows, False, "pivot-table"), blocks(rows.where("is_query"), True, "query-blocks")
    chunk = F.floor(F.col("block") / block_rows)
    ranges = candidates.groupBy("n", chunk.alias("chunk")).agg(F.collect_list(F.struct("block", "low", "high")).alias("ranges"))
    pairs = (queries.select("n", F.col("block").alias("query_block"), "away", "reach").join(ranges, "n")
             .groupBy("n", "query_block", "chunk").applyInPandas(_within_reach, "n int, query_block long, block long"))
    asked = queries.select("n", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                           F.col("away").alias("query_away"), "reach")
    # A set number of tasks, since adaptive execution would merge these by their bytes, few for the time they take.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (pairs.join(candidates.select("n", "block", "ids", "vectors", "away"), ["n", "block"]).join(asked, ["n", "query_block"])
             .repartition(tasks, "n", "block", "query_block").groupBy("n", "block", "query_block").applyInPandas(_search(pivots, k), "query_id long, vec_id long, score long"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "m")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("m.vec_id").alias("vec_id"), (-F.col("m.low")).alias("score"))
