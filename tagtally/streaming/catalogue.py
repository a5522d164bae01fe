"""Streaming upkeep of the current catalogue and of tag statistics from crawl
drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtally.functions.parse import UNKNOWN
from tagtally.operators.catalogue import CATALOGUE_COLUMNS, ingest_catalogue
from tagtally.operators.items import total_views
from tagtally.operators.tags import floor_mean
from tagtally.sources.tables import TITLE_ROW_SCHEMA
from tagtally.streaming.common import landing_stream, start
from tagtally.streaming.sink import append_batch, fold_batch, read_latest, read_sums


def start_catalogue_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current catalogue at ``table`` up to date from crawl files.

    The newest crawl per title (greatest crawled_at, then drop_file) is a
    streaming max aggregate whose state lives in the checkpoint; each
    micro-batch appends the titles it touched.
    """
    crawls = ingest_catalogue(landing_stream(spark, landing, TITLE_ROW_SCHEMA, max_files_per_trigger)) \
        .filter(F.col("item_id").isNotNull())
    rest = [c for c in CATALOGUE_COLUMNS if c not in ("item_id", "crawled_at", "drop_file")]
    latest = crawls.groupBy("item_id").agg(F.max(F.struct("crawled_at", "drop_file", *rest)).alias("r"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("item_id", *[F.col("r")[c].alias(c) for c in CATALOGUE_COLUMNS[1:]])
        append_batch(rows, table, batch_id)

    return start(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_catalogue_table(spark: SparkSession, table: str) -> DataFrame | None:
    df = read_latest(spark, table, ["item_id"])
    return None if df is None else df.select(*CATALOGUE_COLUMNS)


def start_tag_stats(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None,
                    unknown: str = UNKNOWN) -> StreamingQuery:
    """Keep tag statistics at ``table`` current while crawls stream in.

    The current crawl of each title is kept in the checkpoint folder; a newer
    crawl takes the old one's tag occurrences, views and score away and adds its
    own, and an older late crawl changes nothing. Each micro-batch appends the
    sums of these changes per tag.
    """
    crawls = ingest_catalogue(landing_stream(spark, landing, TITLE_ROW_SCHEMA, max_files_per_trigger)) \
        .filter(F.col("item_id").isNotNull()) \
        .select("item_id", "crawled_at", "drop_file", "tags", total_views().alias("views"),
                (F.col("score") * 100).cast("bigint").alias("score_cents"))
    sign = F.col("sign")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        moves = fold_batch(batch, f"{checkpoint}/crawls", ["item_id"], batch_id)
        tags = moves.withColumn("tag", F.explode("tags")).where(F.col("tag") != unknown)
        append_batch(tags.groupBy("tag").agg(
            F.sum(sign).alias("n_items"), F.sum(sign * F.col("views")).alias("views"),
            F.sum(sign * F.coalesce("score_cents", F.lit(0))).alias("score_cents"),
            F.sum(F.when(F.col("score_cents").isNotNull(), sign).otherwise(0)).alias("scored")), table, batch_id)

    return start(crawls.writeStream.foreachBatch(upsert), checkpoint, trigger)


def read_tag_stats_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Tag statistics from the stored totals; tags no current crawl carries are gone."""
    df = read_sums(spark, table, ["tag"])
    if df is None:
        return None
    return df.filter(F.col("n_items") > 0).select(
        "tag", "n_items", floor_mean(F.col("views").cast("bigint"), F.col("n_items")).alias("avg_views"),
        F.try_divide(F.col("score_cents") / F.lit(100.0), F.col("scored")).alias("avg_score"))
