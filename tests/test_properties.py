"""Invariants that hold on any input, checked on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagtally.operators import groups, lists, tags
from tagtally.operators.items import filter_rated
from tagtally.plans import catalogue_jobs, list_jobs

from tests.compare import normalise_rows, spark_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sub", FOLDERS)
def test_group_counts_sum_to_rated_titles(spark, sub):
    cur = catalogue_jobs.current(spark, f"{data_dir()}/{sub}").cache()
    rated = filter_rated(cur).count()
    assert groups.score_by_episode_bucket(cur).agg(F.sum("n_items")).first()[0] == rated
    assert groups.score_by_source(cur).agg(F.sum("n_items")).first()[0] == rated
    parts = groups.score_by_source_and_bucket(cur)
    assert parts.filter(F.col("level") == "all").first().n_items == rated


@pytest.mark.parametrize("sub", FOLDERS)
def test_cotag_counts_never_exceed_tag_counts(spark, sub):
    cur = catalogue_jobs.current(spark, f"{data_dir()}/{sub}").cache()
    overall = {r.tag: r.n_items for r in tags.tag_stats(cur).collect()}
    for r in tags.cotag_matrix(cur).collect():
        assert r.n_items <= overall[r.tag]


@pytest.mark.parametrize("sub", FOLDERS)
def test_month_end_entries_never_decrease(spark, sub):
    snap = list_jobs.monthly_status_snapshots(spark, f"{data_dir()}/{sub}")
    w = Window.partitionBy("anime_id").orderBy("month")
    drops = snap.withColumn("prev", F.lag("n_entries").over(w)).filter(F.col("n_entries") < F.col("prev")).count()
    assert drops == 0
    bad = snap.filter(F.col("watching") + F.col("completed") + F.col("on_hold") + F.col("dropped")
                      + F.col("plan_to_watch") > F.col("n_entries")).count()
    assert bad == 0


@pytest.mark.parametrize("sub", FOLDERS)
def test_transitions_total_updates_minus_entries(spark, sub):
    folder = f"{data_dir()}/{sub}"
    feed = list_jobs.feed(spark, folder)
    total = list_jobs.status_transitions(spark, folder).agg(F.sum("n_transitions")).first()[0]
    updates = lists.distinct_updates(feed)
    assert total == updates.count() - updates.select("user_id", "anime_id").distinct().count()


@pytest.mark.parametrize("sub", FOLDERS)
def test_list_counts_are_consistent(spark, sub):
    counts = list_jobs.counts(spark, f"{data_dir()}/{sub}")
    status_sum = F.col("watching") + F.col("completed") + F.col("on_hold") + F.col("dropped") + F.col("plan_to_watch")
    vote_sum = F.aggregate("votes", F.lit(0).cast("bigint"), lambda a, x: a + x)
    assert counts.filter((status_sum > F.col("n_entries")) | (vote_sum != F.col("n_scored"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = f"{data_dir()}/sf0.01"
    jobs = (catalogue_jobs.tag_stats, catalogue_jobs.tag_rankings, catalogue_jobs.title_changes_between_crawls,
            list_jobs.status_transitions, list_jobs.monthly_status_snapshots)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [normalise_rows(spark_rows(job(spark, folder))) for job in jobs]
        assert results["1"] == results["13"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("sub", FOLDERS)
def test_pivot_views_agree(spark, sub):
    cur = catalogue_jobs.current(spark, f"{data_dir()}/{sub}").cache()
    matrix = tags.cotag_matrix(cur).filter(F.col("pivot") == "Comedy").drop("pivot")
    assert normalise_rows(spark_rows(matrix)) == normalise_rows(spark_rows(tags.cotag_stats(cur, "Comedy")))
    per_pivot = tags.top_cotags_per_pivot(tags.cotag_matrix(cur)).filter(F.col("pivot") == "Comedy") \
        .select("rank", "tag", "composite")
    ranking = tags.tag_rankings(tags.cotag_stats(cur, "Comedy")).filter(F.col("ranking") == "composite") \
        .select("rank", "tag", "composite")
    assert normalise_rows(spark_rows(per_pivot)) == normalise_rows(spark_rows(ranking))


@pytest.mark.parametrize("sub", FOLDERS)
def test_true_median_is_slot_plus_one(spark, sub):
    from tagtally.operators.items import item_profile, true_median_score
    cur = catalogue_jobs.current(spark, f"{data_dir()}/{sub}")
    both = true_median_score(cur).join(item_profile(cur).select("item_id", "median"), "item_id")
    assert both.filter((F.col("total_votes") > 0) & (F.col("median_score") != F.col("median") + 1)).count() == 0
    assert both.filter((F.col("total_votes") == 0) & F.col("median_score").isNotNull()).count() == 0
