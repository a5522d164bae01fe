"""Sessions of continued viewing, put together from what each user did per day.

All updates of a user on one day lie in one session, so a day needs only its
first and last time and the ids it saw. A late update changes its own day; the
sessions on both sides join as soon as the days are read again. What a user did on
a day may come in several pieces, which needn't be put together before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.parse import utc_date

def daily_activity(feed: DataFrame) -> DataFrame:
    """Per user and UTC day: first and last update and the distinct updates and titles."""
    return feed.groupBy("user_id", utc_date("updated_at").alias("day")).agg(
        F.min("updated_at").alias("started_at"), F.max("updated_at").alias("ended_at"),
        F.collect_set("update_id").alias("updates"), F.collect_set("anime_id").alias("titles"))


def viewing_sessions(days: DataFrame, gap_days: int = 7) -> DataFrame:
    """Sessions from the active days, or pieces of them: updates at most ``gap_days`` after the one before belong together.

    Ids are counted one by one and not gathered per session, since an importer's
    session may last for years.
    """
    by_time = Window.partitionBy("user_id").orderBy("started_at")
    before = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("started_at") - F.unix_micros(before)
    starts = F.when(silence <= gap_days * 86_400_000_000, 0).otherwise(1)
    numbered = days.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
    kind = lambda name, ids: F.transform(ids, lambda i: F.struct(F.lit(name).alias("kind"), i.alias("id")))
    seen = numbered.select("user_id", "session", "started_at", "ended_at", F.explode(F.concat(kind("update", "updates"), kind("title", "titles"))).alias("seen"))
    span = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    return (seen.groupBy("user_id", "session", "seen").agg(*span).groupBy("user_id", "session").agg(
        *span, F.count(F.when(F.col("seen.kind") == "update", 1)).alias("n_updates"), F.count(F.when(F.col("seen.kind") == "title", 1)).alias("n_titles"))
        .drop("session"))
