"""Streaming upkeep of watch-list state, per-title counts and update
activity from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtally.functions.parse import utc_date
from tagtally.operators.lists import STATE_COLUMNS, STATUS_COLUMNS, clean_updates
from tagtally.sources.tables import LIST_ENTRY_SCHEMA
from tagtally.streaming.common import landing_stream, start
from tagtally.streaming.sink import append_batch, fold_batch, read_latest, read_sums


def _updates(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    return clean_updates(landing_stream(spark, landing, LIST_ENTRY_SCHEMA, max_files_per_trigger))


def start_list_state(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current entry per (user, title) at ``table``: a streaming max
    aggregate on (updated_at, update_id) held in the checkpoint, appended per
    micro-batch. Late older updates and redeliveries leave the max unchanged."""
    ups = _updates(spark, landing, max_files_per_trigger)
    latest = ups.groupBy("user_id", "anime_id").agg(
        F.max(F.struct("updated_at", "update_id", "status", "score", "episodes_seen")).alias("r"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "anime_id", *[F.col("r")[c].alias(c) for c in
                                                      ("update_id", "status", "score", "episodes_seen", "updated_at")])
        append_batch(rows, table, batch_id)

    return start(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_list_state_table(spark: SparkSession, table: str) -> DataFrame | None:
    df = read_latest(spark, table, ["user_id", "anime_id"])
    return None if df is None else df.select(*STATE_COLUMNS)


def start_title_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-title status counts and vote histograms at ``table`` current.

    The current update of each (user, title) entry is kept in the checkpoint
    folder. A newer update moves the entry (-1 from the old status and score,
    +1 to the new), an older one does nothing. Each micro-batch appends the sums
    of its moves per title."""
    ups = _updates(spark, landing, max_files_per_trigger).select("user_id", "anime_id", "updated_at", "update_id", "status", "score")
    sign = F.col("sign")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        moves = fold_batch(batch, f"{checkpoint}/entries", ["user_id", "anime_id"], batch_id)
        append_batch(moves.groupBy("anime_id").agg(
            F.sum(sign).alias("n_entries"),
            *[F.sum(F.when(F.col("status") == s, sign).otherwise(0)).alias(c) for s, c in STATUS_COLUMNS.items()],
            *[F.sum(F.when(F.col("score") == v, sign).otherwise(0)).alias(f"v{v}") for v in range(1, 11)],
            F.sum(F.when(F.col("score").isNotNull(), sign).otherwise(0)).alias("n_scored"),
            F.sum(F.coalesce(F.col("score"), F.lit(0)) * sign).alias("score_sum")), table, batch_id)

    return start(ups.writeStream.foreachBatch(upsert), checkpoint, trigger)


def read_title_counts_table(spark: SparkSession, table: str) -> DataFrame | None:
    df = read_sums(spark, table, ["anime_id"])
    if df is None:
        return None
    return df.select("anime_id", F.col("n_entries").cast("bigint"), *[F.col(c).cast("bigint") for c in STATUS_COLUMNS.values()],
                     F.array(*[F.col(f"v{v}").cast("bigint") for v in range(1, 11)]).alias("votes"),
                     F.col("n_scored").cast("bigint"),
                     F.try_divide(F.col("score_sum").cast("double"), F.col("n_scored")).alias("mean_score"))


def start_daily_status_updates(spark: SparkSession, landing: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Count each user's updates per UTC day (one-day event-time windows on
    updated_at) and normalised status, however late the rows arrive.

    Copies of one update may disagree. The checkpoint folder keeps the copy of
    each update that counts: the one with the greatest updated_at, then status,
    then user. A greater copy takes the count of the old one away and adds its own.
    Each micro-batch appends its changes per (day, status, user), from which
    ``read_daily_status_table`` derives updates and distinct users.
    """
    ups = _updates(spark, landing, max_files_per_trigger).select("update_id", "updated_at", "status", "user_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        moves = fold_batch(batch, f"{checkpoint}/copies", ["update_id"], batch_id)
        counts = moves.groupBy(F.window("updated_at", "1 day").alias("w"), "status", "user_id").agg(F.sum("sign").alias("n"))
        append_batch(counts.select(utc_date(F.col("w.start")).alias("day"), "status", "user_id", "n"), table, batch_id)

    return start(ups.writeStream.foreachBatch(upsert), checkpoint, trigger)


def read_daily_status_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Updates and distinct users per day and status."""
    counts = read_sums(spark, table, ["day", "status", "user_id"])
    return None if counts is None else counts.where("n > 0").groupBy("day", "status").agg(
        F.sum("n").alias("n_updates"), F.count("*").alias("n_users"))


def start_windowed_updates(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None,
                           watermark: str = "3 days", window: str = "1 hour") -> StreamingQuery:
    """Hourly update counts per title with an event-time watermark: updates
    older than the watermark when they arrive are dropped, redeliveries within
    it are counted once, and each window's count is appended as it changes."""
    rows = (landing_stream(spark, landing, LIST_ENTRY_SCHEMA, max_files_per_trigger)
            .withWatermark("updated_at", watermark)
            .dropDuplicatesWithinWatermark(["update_id"])
            .groupBy(F.window("updated_at", window).alias("w"), "anime_id")
            .agg(F.count(F.lit(1)).alias("n_updates"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "anime_id", "n_updates"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)

    return start(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_windowed_table(spark: SparkSession, table: str) -> DataFrame | None:
    df = read_latest(spark, table, ["window_start", "anime_id"])
    return None if df is None else df.select("window_start", "window_end", "anime_id", "n_updates")
