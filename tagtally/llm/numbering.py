"""Gapless numbering of rows, over a whole table or inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtally.plans.tables import publish


def number_in_group(df: DataFrame, group: str, key: Column, name: str, cells: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    A group may hold most of the table, so each is first dealt into ``cells``
    even parts by a hash of ``key``. Rows are numbered inside their part, and
    the parts' starting numbers come from a table of groups x cells counts,
    small whatever the input. ``df`` is read twice; ``group`` should take few
    values. Rows equal in ``key`` are numbered in any order.
    """
    dealt = df.withColumn("_key", key).withColumn("_cell", F.pmod(F.xxhash64("_key"), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_cell").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_cell").alias("_part"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy("_key")) - 1
    return (dealt.withColumn("_inside", inside)
            .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_part")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_key", "_cell", "_inside", "_group", "_part", "_start"))


def in_order(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows in the order of ``keys``; rows equal in the first two may not be split.

    Rows are dealt into ranges, sorted there and written with their place; the
    starts of the ranges are a table of one row per task.
    """
    placed = df.repartitionByRange(*keys[:2]).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    stored = publish(df.sparkSession, placed, "ordered")
    task = F.shiftright("_row", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (stored.join(F.broadcast(starts), task == F.col("_task"))
            .withColumn(name, F.col("_start") + inside).drop("_row", "_task", "_start"))
