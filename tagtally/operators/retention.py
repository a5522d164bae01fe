"""Who stays: viewers of a title from episode to episode, and users from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.parse import utc_month

WATCHED = ("Watching", "Completed", "On-Hold", "Dropped")


def episode_retention_curve(state: DataFrame) -> DataFrame:
    """Per title and episode at which someone dropped it, the share of viewers who got past it.

    Viewers who haven't dropped the title count until the episode they reached and
    leave the sample there (a product-limit estimate), so titles with many
    viewers under way aren't taken for titles that lose them. Entries are first
    counted per title and episode, which is all that the running sums see.
    """
    seen = F.col("episodes_seen")
    counts = (state.where(F.col("status").isin(*WATCHED) & (seen >= 0)).groupBy("anime_id", seen.alias("episode"))
              .agg(F.count("*").alias("n"), F.count(F.when(F.col("status") == "Dropped", 1)).alias("n_dropped")))
    later = Window.partitionBy("anime_id").orderBy(F.desc("episode"))
    dropped = counts.withColumn("n_reached", F.sum("n").over(later)).where("n_dropped > 0")
    so_far = Window.partitionBy("anime_id").orderBy("episode").rowsBetween(Window.unboundedPreceding, 0)
    return dropped.select("anime_id", "episode", "n_reached", "n_dropped",
                          F.product(1 - F.col("n_dropped") / F.col("n_reached")).over(so_far).alias("retention"))


def user_cohort_retention(feed: DataFrame) -> DataFrame:
    """Of the users whose first update falls in a month, how many were active in each later month.

    The feed is shuffled once: every user becomes the set of months with an update,
    which holds a month once however many updates a bulk importer sends.
    """
    users = feed.groupBy("user_id").agg(F.collect_set(utc_month("updated_at")).alias("months")).withColumn("cohort", F.array_min("months"))
    since = F.months_between("month", "cohort").cast("int")
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("n_active"))
    # One row per pair of months from here on.
    size = F.first("n_active").over(Window.partitionBy("cohort").orderBy("months_since"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))
