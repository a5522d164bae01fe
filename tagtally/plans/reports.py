"""The catalogue report job: crawls in, eleven report tables out.

The current catalogue is written first and read back, so every report starts
from a stored table instead of re-running the ingest. Each ranking family is
computed once and kept in memory while its four tables are written; the
eleven writes run as concurrent jobs and their row counts are observed during
the writes.

Every run writes into its own folder ``<out>/runs/<run id>`` and, once all
tables are written, appends its row counts to the run log ``<out>/_runs``.
``read_report`` serves a table from the latest finished run, so rerunning the
job replaces what readers see; nothing is overwritten or removed, and a run
that fails half way is never served.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import catalogue as cat
from tagtally.operators import groups, items, tags
from tagtally.plans.tables import write_table

RANKING_TABLES = {"score": "by_score", "count": "by_count", "views": "by_views", "composite": "by_composite"}


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` and return its row count, observed during the write."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return int(seen.get["n"])


def _rankings(stats: DataFrame, prefix: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    rankings = tags.tag_rankings(stats).persist()
    return rankings, {f"{prefix}_{suffix}": rankings.filter(F.col("ranking") == ranking).drop("ranking")
                      for ranking, suffix in RANKING_TABLES.items()}


def run_reports(spark: SparkSession, title_rows: DataFrame, out: str, pivot: str = "Comedy",
                k: int = 10, parallel_writes: int = 4) -> DataFrame:
    """Write the current catalogue and the eleven reports as a new run under
    ``out``; return one row per report with its row count.

    The reports are independent once the current catalogue is stored, so
    their writes are submitted as concurrent Spark jobs."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    base = f"{out}/runs/{run_id}"
    current = write_table(cat.current_catalogue(cat.ingest_catalogue(title_rows)), f"{base}/current_catalogue")
    tag_cache, tag_tables = _rankings(tags.tag_stats(current), "top_tags")
    cotag_cache, cotag_tables = _rankings(tags.cotag_stats(current, pivot), "top_cotags")
    tables = {"top_items": items.top_items(current, k),
              "score_by_episode_bucket": groups.score_by_episode_bucket(current),
              "score_by_source": groups.score_by_source(current), **tag_tables, **cotag_tables}
    try:
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            futures = {name: pool.submit(_write_counted, df, f"{base}/{name}") for name, df in tables.items()}
            counts = {name: f.result() for name, f in futures.items()}
    finally:
        tag_cache.unpersist()
        cotag_cache.unpersist()
    # Eleven (name, count) pairs: the job's own summary, not table data.
    summary = spark.createDataFrame(list(counts.items()), "report string, n_rows bigint")
    summary.select(F.lit(run_id).alias("run_id"), "report", "n_rows").write.mode("append").parquet(f"{out}/_runs")
    return summary


def latest_run(spark: SparkSession, out: str) -> str | None:
    """Id of the latest finished run under ``out`` (ids sort by start time)."""
    row = spark.read.parquet(f"{out}/_runs").agg(F.max("run_id")).first()
    return row[0] if row else None


def read_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Report table ``name`` (or ``current_catalogue``) of the latest finished run."""
    return spark.read.parquet(f"{out}/runs/{latest_run(spark, out)}/{name}")
