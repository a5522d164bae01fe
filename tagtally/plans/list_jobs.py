"""Jobs over the watch-list feed (``list_entries``), some joined to the catalogue."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import approx, audience, lists, next_title, retention
from tagtally.plans.catalogue_jobs import current, parsed_crawls, stored_current
from tagtally.plans.tables import publish
from tagtally.sources.tables import read_list_entries, read_title_lines, table_path
from tagtally.sources import csv_lines

AS_OF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_list_entries(spark, table_path(folder, "list_entries"))


def state(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_state(feed(spark, folder))


def counts(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_counts_by_title(state(spark, folder))


def list_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, state(spark, folder), "list_state")


def merge_updates(spark: SparkSession, stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The next version of a stored list state, with new feed rows merged in.
    Written as a new table; merging the same rows again changes nothing."""
    return publish(spark, lists.upsert_list_state(stored, lists.clean_updates(updates)), "list_state")


def list_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_state_as_of(feed(spark, folder), AS_OF)


def list_counts_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, counts(spark, folder), "title_counts")


def list_profile_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_profile_by_title(counts(spark, folder), current(spark, folder))


def user_list_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lists.user_list_summary(state(spark, folder))


def user_tag_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return lists.user_tag_affinity(state(spark, folder), stored_current(spark, folder))


def list_tag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_tag_stats(counts(spark, folder), current(spark, folder))


def list_vs_catalogue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_vs_catalogue_reconciliation(current(spark, folder), counts(spark, folder))


def episode_progress_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return lists.episode_progress_anomalies(state(spark, folder), stored_current(spark, folder))


def orphan_list_titles(spark: SparkSession, folder: str) -> DataFrame:
    return lists.orphan_list_titles(feed(spark, folder), parsed_crawls(spark, folder))


def duplicate_update_report(spark: SparkSession, folder: str) -> DataFrame:
    return lists.duplicate_update_report(feed(spark, folder))


def list_entries_validation(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, lists.list_entries_validation(feed(spark, folder)), "list_entries_rejects")


def monthly_title_activity(spark: SparkSession, folder: str) -> DataFrame:
    return lists.monthly_title_activity(feed(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return lists.status_transitions(feed(spark, folder))


def monthly_status_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return lists.monthly_status_snapshots(feed(spark, folder))


def approx_distinct_users_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users_by_title(feed(spark, folder))


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_arrival_lag_quantiles(feed(spark, folder))


def approx_top_titles_by_updates(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_titles_by_updates(feed(spark, folder))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_title_lines(spark, table_path(folder, "title_lines"))


def title_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, csv_lines.title_lines_ingest(lines(spark, folder)), "title_lines_rows")


def title_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, csv_lines.title_lines_quarantine(lines(spark, folder)), "title_lines_quarantine")


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.csv_file_audit(lines(spark, folder))


def co_watched_titles(spark: SparkSession, folder: str) -> DataFrame:
    from tagtally.operators.cowatch import co_watched_titles as build
    return build(state(spark, folder))


def user_title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    from tagtally.operators.models import user_title_recommendations as recommend
    return recommend(state(spark, folder))


def monthly_tag_activity(spark: SparkSession, folder: str) -> DataFrame:
    return lists.monthly_tag_activity(feed(spark, folder), stored_current(spark, folder))


def next_title_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by the long-run share of viewers that consecutive completions bring them."""
    stored = publish(spark, state(spark, folder).where("status = 'Completed'"), "completed")
    steps = publish(spark, next_title.completion_steps(stored), "steps")
    ranked = next_title.long_run_shares(steps)
    return publish(spark, ranked.withColumnsRenamed({"node": "anime_id", "score": "rank_score"}), "next_title_rank")


def episode_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, retention.episode_retention_curve(state(spark, folder)), "episode_retention")


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.user_cohort_retention(feed(spark, folder))


def rolling_title_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of each title in the last 28 days, from stored daily sketches."""
    daily = publish(spark, audience.daily_audience(feed(spark, folder)), "daily_audience")
    return publish(spark, audience.rolling_audience(daily), "rolling_audience")
