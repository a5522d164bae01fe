"""Distinct users of a title over any span of days, from one stored sketch per day.

Daily numbers of users can't be added up, but HyperLogLog sketches can be
merged. The feed is read once to write the sketches; every window is answered
from them. With 4,096 registers the standard error is 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.parse import utc_date

REGISTERS_LOG2 = 12
TITLE_DAYS_PER_TASK = 200_000


def daily_audience(feed: DataFrame) -> DataFrame:
    """One sketch of the active users per title and day with an update."""
    return feed.groupBy("anime_id", utc_date("updated_at").alias("day")).agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("users"))


def audience_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct users per title from day ``first`` to day ``last``, both included."""
    span = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.groupBy("anime_id").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def rolling_audience(daily: DataFrame, days: int = 28) -> DataFrame:
    """Distinct users in the ``days`` days up to each day on which that isn't zero, until the last day of the table.

    Days without an update get a row without a sketch, so one window over a
    title's days serves all; a title has one row per day, however popular it is.
    ``daily`` is a stored table. As quiet days multiply its rows, the tasks are cut
    by their number and not by their size before that.
    """
    end = daily.agg(F.max("day").alias("end"))
    daily = daily.repartition(daily.count() // TITLE_DAYS_PER_TASK + 1, "anime_id")
    following = F.lead("day").over(Window.partitionBy("anime_id").orderBy("day"))
    until = F.least(F.date_add("day", days - 1), F.coalesce(F.date_sub("following", 1), end.scalar()), end.scalar())
    every_day = daily.withColumn("following", following).select(
        "anime_id", "users", F.posexplode(F.sequence("day", until)).alias("quiet", "day")).withColumn("users", F.when(F.col("quiet") == 0, F.col("users")))
    span = Window.partitionBy("anime_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return every_day.select("anime_id", "day", F.hll_sketch_estimate(F.hll_union_agg("users").over(span)).cast("double").alias("users"))
