"""Tag (genre) statistics, co-tag statistics, composites and rankings.

Everything is one ``explode`` plus hash aggregates with map-side partial
aggregation, so a tag carried by most titles is combined before the shuffle and
the number of scans does not depend on the number of tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.histogram import median_slot
from tagtally.functions.parse import UNKNOWN
from tagtally.operators.items import total_views
from tagtally.operators.ranking import top_k_per_group

STAT_COLUMNS = ("tag", "n_items", "avg_views", "avg_score")
RANKINGS = (("score", "avg_score"), ("count", "n_items"), ("views", "avg_views"),
            ("composite", "composite"))
# Weights of normalised title count and normalised mean views in the composite.
COMPOSITE_WEIGHTS = (10.0, 10.0)


def explode_tags(catalogue: DataFrame) -> DataFrame:
    """One row per element of each title's tags, repeats and 'Unknown' kept."""
    return catalogue.select(
        "item_id", F.posexplode("tags").alias("pos0", "tag"),
        F.col("score").cast("double").alias("score"), total_views().alias("views"),
    ).select("item_id", (F.col("pos0") + 1).cast("int").alias("pos"), "tag", "score", "views")


def _occurrences(catalogue: DataFrame, unknown: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return (catalogue.select(*extra, F.explode("tags").alias("tag"), F.col("score"),
                             total_views().alias("views"))
            .filter(F.col("tag") != unknown))


def floor_mean(total: Column, n: Column) -> Column:
    """Exact floor of a whole total over a positive count, in integer arithmetic."""
    return F.call_function("div", total - F.pmod(total, n), n)


def tag_aggregates(occurrences: DataFrame, group: list[str]) -> DataFrame:
    """n_items, truncated mean views and mean score per group of occurrences."""
    return (occurrences.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("views").alias("_views"),
                 F.sum("score").alias("_score_sum"), F.count("score").alias("_scored"))
            .select(*group, "n_items", floor_mean(F.col("_views"), F.col("n_items")).alias("avg_views"),
                    F.try_divide(F.col("_score_sum").cast("double"), F.col("_scored")).alias("avg_score")))


def distinct_tags(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """The tag vocabulary, compared exactly, without ``unknown``."""
    return (catalogue.select(F.explode("tags").alias("tag")).filter(F.col("tag") != unknown)
            .distinct())


def tag_stats(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Per tag: occurrences, floor of mean views and mean of known scores."""
    return tag_aggregates(_occurrences(catalogue, unknown), ["tag"])


def cotag_stats(catalogue: DataFrame, pivot: str = "Comedy", unknown: str = UNKNOWN) -> DataFrame:
    """``tag_stats`` over the titles carrying ``pivot``, without the pivot
    itself and without tags lacking a known score. The pivot filter runs
    before the explode."""
    carrying = catalogue.filter(F.array_contains("tags", pivot))
    stats = tag_aggregates(_occurrences(carrying, unknown).filter(F.col("tag") != pivot), ["tag"])
    return stats.filter(F.col("avg_score").isNotNull())


def _maxima_row(stats: DataFrame, scope: str) -> DataFrame:
    return stats.agg(F.max("n_items").alias("max_items"), F.max("avg_views").alias("max_views")) \
        .select(F.lit(scope).alias("scope"), "max_items", "max_views")


def tag_maxima(tag_stats_df: DataFrame, cotag_stats_df: DataFrame) -> DataFrame:
    """Largest n_items and avg_views of the tag and co-tag statistics; exactly
    two rows, NULLs for an empty scope."""
    return _maxima_row(tag_stats_df, "tags").unionByName(_maxima_row(cotag_stats_df, "cotags"))


def composite_expr(max_items: Column, max_views: Column, weights=COMPOSITE_WEIGHTS) -> Column:
    """n_items / max_items * w1 + avg_views / max_views * w2 + avg_score."""
    w_items, w_views = weights
    return (F.try_divide(F.col("n_items").cast("double"), max_items) * F.lit(w_items)
            + F.try_divide(F.col("avg_views").cast("double"), max_views) * F.lit(w_views)
            + F.col("avg_score"))


def with_composite(stats: DataFrame, weights=COMPOSITE_WEIGHTS) -> DataFrame:
    """Statistics plus their composite score, normalised by the maxima of the
    same table (two scalar subqueries evaluated once)."""
    maxima = stats.agg(F.max("n_items").alias("mi"), F.max("avg_views").alias("mv"))
    max_items = maxima.select("mi").scalar()
    max_views = maxima.select("mv").scalar()
    return stats.withColumn("composite", composite_expr(max_items, max_views, weights))


def tag_rankings(stats: DataFrame, k: int = 10) -> DataFrame:
    """The four rankings (score, count, views, composite) of a statistics table
    in one pass: each row is repeated once per ranking and cut with a per-ranking
    top-k. Every row carries all four measures."""
    full = with_composite(stats)
    keyed = full.select(
        "*", F.explode(F.array(*[F.struct(F.lit(name).alias("ranking"), F.col(m).cast("double").alias("value"))
                                 for name, m in RANKINGS])).alias("_r"))
    keyed = keyed.select("_r.ranking", "_r.value", *full.columns)
    top = top_k_per_group(keyed, ["ranking"], "value", ["tag"], k)
    return top.select("ranking", "rank", "tag", "n_items", "avg_views", "avg_score", "composite")


def cotag_matrix(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Co-tag statistics for every tag as pivot at once.

    Each title expands within its own row into (pivot, co-tag occurrence)
    pairs, bounded by the square of its tag count, and a single partial-then-
    final aggregate produces all pivots' statistics.
    """
    pivots = F.array_distinct(F.filter("tags", lambda t: t != unknown))
    rows = (catalogue.select(F.explode(pivots).alias("pivot"), "tags", "score",
                             total_views().alias("views"))
            .select("pivot", F.explode("tags").alias("tag"), "score", "views")
            .filter((F.col("tag") != unknown) & (F.col("tag") != F.col("pivot"))))
    stats = tag_aggregates(rows, ["pivot", "tag"])
    return stats.filter(F.col("avg_score").isNotNull())


def top_cotags_per_pivot(matrix: DataFrame, k: int = 10, weights=COMPOSITE_WEIGHTS) -> DataFrame:
    """Per pivot, its k best co-tags by composite, normalised by that pivot's
    own maxima. Both window steps share one partitioning by pivot."""
    from pyspark.sql import Window
    per_pivot = Window.partitionBy("pivot")
    scored = matrix.select("pivot", "tag", composite_expr(
        F.max("n_items").over(per_pivot), F.max("avg_views").over(per_pivot), weights).alias("composite"))
    return top_k_per_group(scored, ["pivot"], "composite", ["tag"], k) \
        .select("pivot", "rank", "tag", "composite")


def tag_pair_counts(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Titles carrying each unordered pair of different tags. Pairs are formed
    inside each title's row from its own tag set."""
    tags = F.array_distinct(F.filter("tags", lambda t: t != unknown))
    pairs = F.flatten(F.transform(tags, lambda a: F.transform(
        F.filter(tags, lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (catalogue.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_items")))


def tag_stats_by_source(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """``tag_stats`` within each source (NULL source a group of its own)."""
    return tag_aggregates(_occurrences(catalogue, unknown, ("source",)), ["source", "tag"])


def tag_median_votes(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Per tag: the slot-wise sum of its occurrences' vote histograms, its total
    and its zero-based median slot."""
    occ = (catalogue.select(F.explode("tags").alias("tag"), "votes").filter(F.col("tag") != unknown))
    summed = occ.groupBy("tag").agg(*[F.sum(F.col("votes")[i]).alias(f"v{i}") for i in range(10)])
    hist = F.array(*[F.col(f"v{i}") for i in range(10)])
    return summed.select("tag", F.aggregate(hist, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total_votes"),
                         median_slot(hist).alias("median"))


def approx_tag_score_quantiles(catalogue: DataFrame, unknown: str = UNKNOWN,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each tag's occurrence scores (mergeable
    sketches, rank error about 1/accuracy of the group size)."""
    occ = _occurrences(catalogue, unknown).filter(F.col("score").isNotNull())
    q = F.percentile_approx(F.col("score").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return occ.groupBy("tag").agg(q.alias("q")).select(
        "tag", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
