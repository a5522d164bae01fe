"""Per-title measures and title rankings over the current catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.buckets import episode_bucket
from tagtally.functions.histogram import median_slot, true_median, vote_total
from tagtally.functions.parse import UNKNOWN
from tagtally.operators.ranking import top_k, top_k_per_group


def positive_audience() -> Column:
    """Users who kept a title: watching + completed + on_hold + plan_to_watch."""
    return F.col("watching") + F.col("completed") + F.col("on_hold") + F.col("plan_to_watch")


def total_views() -> Column:
    """watching + completed + on_hold + dropped (plan_to_watch excluded)."""
    return F.col("watching") + F.col("completed") + F.col("on_hold") + F.col("dropped")


def retention_score(median: Column) -> Column:
    """median * pos / (pos + dropped) as double; NULL when the denominator is 0."""
    pos = positive_audience()
    return F.try_divide(median.cast("double") * pos, pos + F.col("dropped"))


def filter_completed(catalogue: DataFrame, threshold: int = 10) -> DataFrame:
    """Titles completed by more than ``threshold`` users."""
    return catalogue.filter(F.col("completed") > threshold)


def filter_rated(catalogue: DataFrame) -> DataFrame:
    """Titles with a known, non-zero score."""
    return catalogue.filter(F.col("score") != 0)


def item_profile(catalogue: DataFrame) -> DataFrame:
    """Every title with its median vote slot, retention score, views and
    episode bucket."""
    median = median_slot("votes")
    return catalogue.select(
        "item_id", "name", F.col("score").cast("double").alias("score"),
        median.alias("median"), retention_score(median).alias("retention_score"),
        total_views().alias("views"), episode_bucket("episodes").alias("bucket"))


def top_items(catalogue: DataFrame, k: int = 10, threshold: int = 10) -> DataFrame:
    """Best-scored titles among those completed by more than ``threshold``
    users. Median and retention are computed after the limit, for k rows only."""
    candidates = filter_completed(catalogue, threshold).select(
        "item_id", "name", "score", "votes", "watching", "completed", "on_hold", "dropped",
        "plan_to_watch")
    top = top_k(candidates, "score", ["item_id"], k)
    median = median_slot("votes")
    return top.select("rank", "item_id", "name", F.col("score").cast("double").alias("score"),
                      median.alias("median"), retention_score(median).alias("retention_score"))


def top_items_by_retention(catalogue: DataFrame, k: int = 10, threshold: int = 10) -> DataFrame:
    """Titles with the best retention score among those completed by more than
    ``threshold`` users."""
    median = median_slot("votes")
    scored = filter_completed(catalogue, threshold).select(
        "item_id", "name", F.col("score").cast("double").alias("score"),
        median.alias("median"), retention_score(median).alias("retention_score"))
    return top_k(scored, "retention_score", ["item_id"], k) \
        .select("rank", "item_id", "name", "score", "median", "retention_score")


def top_items_per_source(catalogue: DataFrame, k: int = 10, threshold: int = 10) -> DataFrame:
    """For each source material, its best-scored titles."""
    rows = filter_completed(catalogue, threshold).select(
        "source", "item_id", "name", F.col("score").cast("double").alias("score"))
    return top_k_per_group(rows, ["source"], "score", ["item_id"], k) \
        .select("source", "rank", "item_id", "name", "score")


def top_items_per_tag(catalogue: DataFrame, k: int = 10, threshold: int = 10,
                      unknown: str = UNKNOWN) -> DataFrame:
    """For each tag, its best-scored titles; a repeated tag counts once."""
    rows = (filter_completed(catalogue, threshold)
            .select("item_id", "name", F.col("score").cast("double").alias("score"),
                    F.explode(F.array_distinct("tags")).alias("tag"))
            .filter(F.col("tag") != unknown))
    return top_k_per_group(rows, ["tag"], "score", ["item_id"], k) \
        .select("tag", "rank", "item_id", "name", "score")


def true_median_score(catalogue: DataFrame) -> DataFrame:
    """Per title, its total votes and true median score on the 1-10 scale."""
    return catalogue.select("item_id", vote_total("votes").alias("total_votes"),
                            true_median("votes").alias("median_score"))


def group_by_clamped_episodes(catalogue: DataFrame, floor: int = 200) -> DataFrame:
    """Title counts per episode count floored at ``floor`` (NULL counts as 0)."""
    key = F.greatest(F.lit(floor), F.coalesce(F.col("episodes"), F.lit(0))).cast("int")
    return catalogue.groupBy(key.alias("clamped_episodes")).agg(F.count(F.lit(1)).alias("n_items"))
