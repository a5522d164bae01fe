"""Merging catalogue drops, load by load, into one stored catalogue table.

The table is a folder to which every load adds the latest crawl of each of its
titles, marked by what it did: ``inserted``, ``updated`` or ``stale``. The
current catalogue is the latest row that isn't stale, and the load log is a
count over the same rows, so table and log can't disagree. Rows already
written are never touched, and loading a drop again only adds stale rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.operators.catalogue import CATALOGUE_COLUMNS, current_catalogue

DROP_DATE = r"(?:^|/)([0-9]{4})/([0-9]{2})/[0-9]{2}(?:/|$)"


def drop_month(c: str) -> Column:
    """First day of the month in a drop's path (``.../2024/03/17/...``); NULL without such a part."""
    year, month = (F.regexp_extract(c, DROP_DATE, i) for i in (1, 2))
    return F.concat(year, F.lit("-"), month, F.lit("-01")).try_cast("date")


def classify_load(load: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The latest crawl of each title in ``load``, with its ``action`` on the stored catalogue."""
    latest = current_catalogue(load)
    if stored is None:
        return latest.withColumn("action", F.lit("inserted"))
    before = stored.select(F.col("item_id").alias("_id"), F.struct("crawled_at", "drop_file").alias("_stored"))
    newer = F.struct("crawled_at", "drop_file") > F.col("_stored")
    action = F.when(F.col("_id").isNull(), "inserted").when(newer, "updated").otherwise("stale")
    return latest.join(before, F.col("item_id") == F.col("_id"), "left").withColumn("action", action).drop("_id", "_stored")


def merged_catalogue(spark: SparkSession, table: str) -> DataFrame:
    """The catalogue stored at ``table``, one row per title."""
    return current_catalogue(spark.read.parquet(table).where("action <> 'stale'").select(*CATALOGUE_COLUMNS))


def merge_load(spark: SparkSession, table: str, load: DataFrame, number: int, month=None) -> None:
    """Merge the typed crawls of ``load`` into the catalogue at ``table`` as load ``number``, counted from 0."""
    stored = merged_catalogue(spark, table) if number else None
    classify_load(load, stored).withColumn("month", F.lit(month).cast("date")).write.parquet(f"{table}/load={number}")


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """Per load: its titles, how many it inserted, updated or left alone, and how many were stored afterwards."""
    did = lambda action: F.count(F.when(F.col("action") == action, 1))
    counts = spark.read.parquet(table).groupBy("load", "month").agg(
        F.count("*").alias("n_titles"), did("inserted").alias("n_inserted"), did("updated").alias("n_updated"), did("stale").alias("n_stale"))
    # One row per load, so the running sum is small.
    return counts.withColumn("n_stored", F.sum("n_inserted").over(Window.orderBy("load"))).drop("load")
