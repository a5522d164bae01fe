"""Jobs over the catalogue crawls (``title_rows``).

Each function takes a session and the folder holding the landing tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import catalogue as cat
from tagtally.operators import details, groups, history, items, loads, tags, validation
from tagtally.plans.reports import RANKING_TABLES
from tagtally.plans.tables import publish, write_table
from tagtally.session import new_run_folder
from tagtally.sources.tables import read_title_rows, table_path

PIVOT = "Comedy"


def title_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_title_rows(spark, table_path(folder, "title_rows"))


def parsed_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return cat.ingest_catalogue(title_rows(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue, built from all crawls."""
    return cat.current_catalogue(parsed_crawls(spark, folder))


def stored_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue as a table written once, for jobs that use it more
    than once or join it to the feed: only a stored side lets adaptive execution
    split a hot title's partition."""
    return publish(spark, current(spark, folder), "current_catalogue")


def catalogue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue, one row per crawl, written as a table."""
    return publish(spark, parsed_crawls(spark, folder), "catalogue")


def catalogue_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All crawls merged into an empty current catalogue, written as a table."""
    empty = spark.createDataFrame([], parsed_crawls(spark, folder).schema)
    return publish(spark, cat.upsert_catalogue(empty, parsed_crawls(spark, folder)), "current_catalogue")


def merge_crawls(spark: SparkSession, stored: DataFrame, title_rows: DataFrame) -> DataFrame:
    """The next version of a stored current catalogue, with a new drop of crawls
    merged in. Written as a new table; merging a drop again changes nothing."""
    return publish(spark, cat.upsert_catalogue(stored, cat.ingest_catalogue(title_rows)), "current_catalogue")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return cat.display_names(title_rows(spark, folder))


def item_profile(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, items.item_profile(current(spark, folder)), "item_profile")


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, items.top_items(current(spark, folder)), "top_items")


def top_items_by_retention(spark: SparkSession, folder: str) -> DataFrame:
    return items.top_items_by_retention(current(spark, folder))


def top_items_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return items.top_items_per_source(current(spark, folder))


def top_items_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    return items.top_items_per_tag(current(spark, folder))


def true_median_score(spark: SparkSession, folder: str) -> DataFrame:
    return items.true_median_score(current(spark, folder))


def group_by_clamped_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return items.group_by_clamped_episodes(current(spark, folder))


def score_by_episode_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, groups.score_by_episode_bucket(current(spark, folder)), "score_by_episode_bucket")


def score_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, groups.score_by_source(current(spark, folder)), "score_by_source")


def score_by_source_and_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return groups.score_by_source_and_bucket(current(spark, folder))


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags.explode_tags(current(spark, folder))


def distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags.distinct_tags(current(spark, folder))


def tag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_stats(current(spark, folder))


def cotag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tags.cotag_stats(current(spark, folder), PIVOT)


def tag_maxima(spark: SparkSession, folder: str) -> DataFrame:
    cur = stored_current(spark, folder)
    return tags.tag_maxima(tags.tag_stats(cur), tags.cotag_stats(cur, PIVOT))


def stored_tag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Tag statistics as a small table, from which both rows and maxima are taken."""
    return publish(spark, tag_stats(spark, folder), "tag_stats")


def stored_cotag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, cotag_stats(spark, folder), "cotag_stats")


def tag_composite(spark: SparkSession, folder: str) -> DataFrame:
    return tags.with_composite(stored_tag_stats(spark, folder)).select("tag", "composite")


def cotag_composite(spark: SparkSession, folder: str) -> DataFrame:
    return tags.with_composite(stored_cotag_stats(spark, folder)).select("tag", "composite")


def write_rankings(spark: SparkSession, stats: DataFrame, prefix: str) -> DataFrame:
    """The four rankings of ``stats``, each written as a table such as ``top_tags_by_score``."""
    rankings, run = publish(spark, tags.tag_rankings(stats), prefix), new_run_folder(spark, prefix)
    with ThreadPoolExecutor(len(RANKING_TABLES)) as pool:  # small independent jobs
        list(pool.map(lambda ranking: write_table(rankings.where(F.col("ranking") == ranking).drop("ranking"),
                                                  f"{run}/{prefix}_{RANKING_TABLES[ranking]}"), RANKING_TABLES))
    return rankings


def tag_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return write_rankings(spark, stored_tag_stats(spark, folder), "top_tags")


def cotag_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return write_rankings(spark, stored_cotag_stats(spark, folder), "top_cotags")


def cotag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return tags.cotag_matrix(current(spark, folder))


def top_cotags_per_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return tags.top_cotags_per_pivot(tags.cotag_matrix(current(spark, folder)))


def tag_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_pair_counts(current(spark, folder))


def tag_stats_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_stats_by_source(current(spark, folder))


def tag_median_votes(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_median_votes(current(spark, folder))


def approx_tag_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tags.approx_tag_score_quantiles(current(spark, folder))


def title_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.title_score_history(cat.distinct_crawls(parsed_crawls(spark, folder)))


def title_changes_between_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return history.title_changes_between_crawls(
        publish(spark, cat.distinct_crawls(parsed_crawls(spark, folder)), "distinct_crawls"))


def title_rows_validation(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, validation.title_rows_validation(title_rows(spark, folder)), "title_rows_rejects")


def drop_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return validation.drop_file_audit(title_rows(spark, folder))


def catalogue_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report job into a fresh output folder of this run."""
    from tagtally.plans.reports import run_reports
    return run_reports(spark, title_rows(spark, folder), new_run_folder(spark, "reports"), PIVOT)


def title_score_model(spark: SparkSession, folder: str) -> DataFrame:
    from tagtally.operators.models import title_score_model as fit_and_score
    return fit_and_score(stored_current(spark, folder))


def catalogue_monthly_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all drops month by month into a new stored catalogue; returns the load log."""
    return merge_months(spark, parsed_crawls(spark, folder), f"{new_run_folder(spark, 'monthly-merge')}/catalogue")


def merge_months(spark: SparkSession, crawls: DataFrame, table: str) -> DataFrame:
    """Load typed crawls into the new catalogue table at ``table``, one load per month of their drops, and log it.

    The crawls are first written by month, so that each load reads its own files only.
    """
    months = write_by_month(crawls.where("item_id IS NOT NULL").withColumn("_month", loads.drop_month("drop_file")), new_run_folder(spark, "drops"))
    for number, row in enumerate(months.select("_month").distinct().orderBy("_month").collect()):
        loads.merge_load(spark, table, months.where(F.col("_month").eqNullSafe(F.lit(row[0]).cast("date"))).drop("_month"), number, row[0])
    return publish(spark, loads.load_log(spark, table), "load_log")


def write_by_month(crawls: DataFrame, path: str) -> DataFrame:
    crawls.write.partitionBy("_month").parquet(path)
    return crawls.sparkSession.read.schema(crawls.schema).parquet(path)


def catalogue_details_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, details.catalogue_details(title_rows(spark, folder)), "catalogue_details")


def catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each title's descriptive fields, written as a table."""
    crawls = publish(spark, parsed_crawls(spark, folder).where("item_id IS NOT NULL").select(
        "item_id", "crawled_at", "drop_file", *history.VERSION_FIELDS), "crawls")
    return publish(spark, history.catalogue_history(crawls), "catalogue_history")
