"""Append-only keyed tables, used as micro-batch sinks.

Each micro-batch appends the rows it emits (absolute values for the keys it
touched), tagged with its batch id. A reader takes, per key, the row of the
greatest batch id. Nothing is ever rewritten or removed: a micro-batch that is
re-run after a failure appends the same rows again, which changes no key's
latest row, so the table stays exactly-once in effect.

Counts that depend on which row of a key is current are kept in two steps:
``fold_batch`` finds out which rows a micro-batch replaces, and the changes this
makes to the counts are appended; ``read_sums`` adds them up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows (at most one per key) to the table at ``path``."""
    batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, key: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The latest row of every key, or None before the first micro-batch. With
    ``before``, only micro-batches of a smaller id count.

    A two-phase aggregate per key: its cost grows with the appended rows, so a
    long-running table is compacted by writing this result to a new folder."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    key = list(key)
    rest = [c for c in rows.columns if c not in key and c != BATCH]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_r"))
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in rest])


def fold_batch(batch: DataFrame, path: str, key: Sequence[str], batch_id: int) -> DataFrame:
    """Fold a micro-batch into the rows stored under ``path``, which keep the
    greatest row of every key (compared column by column, missing values lowest).

    Returns what changed: each new greatest row with ``sign`` 1, and the row it
    replaces with ``sign`` -1. Every attempt writes a folder of its own and looks
    only at earlier micro-batches, so a re-run finds the same changes.
    """
    spark, key = batch.sparkSession, list(key)
    columns = [c for c in batch.columns if c not in key]
    changed = batch.groupBy(*key).agg(F.max(F.struct(*columns)).alias("new"))
    try:
        stored = spark.read.parquet(f"{path}/*").where(F.col(BATCH) < batch_id)
    except AnalysisException:  # the first micro-batch
        changed = changed.withColumn("old", F.when(F.lit(False), F.col("new")))
    else:
        changed = (changed.join(stored.groupBy(*key).agg(F.max("new").alias("old")), key, "left")
                   .where(F.col("old").isNull() | (F.col("new") > F.col("old"))))
    part = f"{path}/{batch_id}-{uuid.uuid4().hex}"
    append_batch(changed, part, batch_id)
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    return (spark.read.parquet(part).select(*key, F.explode(moves).alias("move")).where("move.row IS NOT NULL")
            .select(*key, "move.sign", "move.row.*"))


def read_sums(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    """Per key the sums of the changes appended by all micro-batches, each counted
    once, or None before the first micro-batch."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    key = list(key)
    once = rows.dropDuplicates([*key, BATCH])
    return once.groupBy(*key).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in key and c != BATCH])


def compact(spark: SparkSession, path: str, key: Sequence[str], new_path: str, batch_id: int) -> DataFrame:
    """Write the latest row of every key of the table at ``path`` as a new
    table at ``new_path``, tagged with ``batch_id`` (the last batch it covers),
    and return it. Later micro-batches can append to the new table; the old one
    is left untouched."""
    latest = read_latest(spark, path, key)
    if latest is None:
        raise ValueError(f"no table at {path}")
    latest.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.parquet(new_path)
    return read_latest(spark, new_path, key)
