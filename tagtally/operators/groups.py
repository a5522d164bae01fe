"""Score by episode bucket and by source material."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.buckets import BUCKET_EDGES, episode_bucket
from tagtally.operators.items import filter_rated


def _mean_score():
    # Exact decimal sum, then one division in double.
    return F.try_divide(F.sum("score").cast("double"), F.count("score"))


def score_by_episode_bucket(catalogue: DataFrame, edges=BUCKET_EDGES) -> DataFrame:
    """Count and mean score of rated titles per episode bucket; always one row
    per bucket, an empty bucket with count 0 and NULL mean."""
    spark: SparkSession = catalogue.sparkSession
    stats = (filter_rated(catalogue)
             .groupBy(episode_bucket("episodes", edges).alias("bucket"))
             .agg(F.count(F.lit(1)).alias("n_items"), _mean_score().alias("mean_score")))
    buckets = spark.range(len(edges) + 1).select(F.col("id").cast("int").alias("bucket"))
    # The bucket list has len(edges)+1 rows by construction, so broadcasting the
    # statistics side (at most that many rows) is bounded.
    return (buckets.join(F.broadcast(stats), "bucket", "left")
            .select("bucket", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    "mean_score"))


def score_by_source(catalogue: DataFrame) -> DataFrame:
    """Count and mean score of rated titles per source (NULL is a group)."""
    return (filter_rated(catalogue).groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_items"), _mean_score().alias("mean_score")))


def score_by_source_and_bucket(catalogue: DataFrame, edges=BUCKET_EDGES) -> DataFrame:
    """Counts and means by (source, bucket), with subtotals per source and per
    bucket and an overall row that exists even without titles, all in one pass."""
    rated = filter_rated(catalogue).select("source", episode_bucket("episodes", edges).alias("bucket"),
                                           "score")
    sets = (rated.groupingSets([["source", "bucket"], ["source"], ["bucket"], []], "source", "bucket")
            .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_items"),
                 _mean_score().alias("mean_score")))
    level = (F.when(F.col("_g") == 0, "source_bucket").when(F.col("_g") == 1, "source")
             .when(F.col("_g") == 2, "bucket").otherwise("all"))
    totals = sets.select(level.alias("level"), "source", "bucket", "n_items", "mean_score")
    # Grouping sets give no overall row without titles, so an empty one always joins in.
    nothing = catalogue.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("source"), F.lit(None).cast("int").alias("bucket"),
        F.lit(0).cast("long").alias("n_items"), F.lit(None).cast("double").alias("mean_score"))
    return totals.unionByName(nothing).groupBy("level", "source", "bucket").agg(
        F.max("n_items").alias("n_items"), F.max("mean_score").alias("mean_score"))
