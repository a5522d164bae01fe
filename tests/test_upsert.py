"""Merging crawl drops and feed updates: order-independent and idempotent."""

import datetime as dt

from tagtally.operators import catalogue as cat
from tagtally.operators import lists
from tagtally.plans import catalogue_jobs, list_jobs
from tagtally.sources.tables import LIST_ENTRY_SCHEMA, TITLE_ROW_SCHEMA

from tests.compare import normalise_rows, spark_rows
from tests.test_streaming import crawl, update


def rows_df(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_catalogue_upsert_is_idempotent_and_order_free(spark):
    d1 = cat.ingest_catalogue(rows_df(spark, [crawl(1, 0), crawl(2, 3)], TITLE_ROW_SCHEMA))
    d2 = cat.ingest_catalogue(rows_df(spark, [crawl(1, 5, score="8.00"), crawl(2, 1, score="1.00")], TITLE_ROW_SCHEMA))
    empty = d1.limit(0).select(*cat.CATALOGUE_COLUMNS)
    a = cat.upsert_catalogue(cat.upsert_catalogue(empty, d1), d2)
    b = cat.upsert_catalogue(cat.upsert_catalogue(empty, d2), d1)
    c = cat.upsert_catalogue(a, d2)
    assert normalise_rows(spark_rows(a)) == normalise_rows(spark_rows(b)) == normalise_rows(spark_rows(c))
    scores = {r.item_id: float(r.score) for r in a.collect()}
    assert scores == {1: 8.0, 2: 7.0}


def test_list_state_upsert_ignores_older_and_redelivered(spark):
    first = lists.clean_updates(rows_df(spark, [update(1, 10, 100, "Watching", None, 10)], LIST_ENTRY_SCHEMA))
    late = lists.clean_updates(rows_df(spark, [update(2, 10, 100, "Dropped", 2, 5), update(1, 10, 100, "Watching", None, 10, 99)],
                                       LIST_ENTRY_SCHEMA))
    state = lists.upsert_list_state(lists.list_state(rows_df(spark, [update(1, 10, 100, "Watching", None, 10)], LIST_ENTRY_SCHEMA)), late)
    assert [(r.update_id, r.status) for r in state.collect()] == [(1, "Watching")]
    assert first.count() == 1


def test_stored_tables_take_a_new_drop_once(spark):
    # Made-up crawls and updates: a newer one for key 1, an older one for key 2.
    stored = catalogue_jobs.merge_crawls(spark, cat.ingest_catalogue(rows_df(spark, [crawl(1, 0), crawl(2, 3)], TITLE_ROW_SCHEMA)),
                                         rows_df(spark, [], TITLE_ROW_SCHEMA))
    drop = rows_df(spark, [crawl(1, 5, score="8.00"), crawl(2, 1, score="1.00")], TITLE_ROW_SCHEMA)
    once = catalogue_jobs.merge_crawls(spark, stored, drop)
    assert {r.item_id: float(r.score) for r in once.collect()} == {1: 8.0, 2: 7.0}
    assert normalise_rows(spark_rows(catalogue_jobs.merge_crawls(spark, once, drop))) == normalise_rows(spark_rows(once))

    state = lists.list_state(rows_df(spark, [update(1, 10, 100, "Watching", None, 10), update(2, 11, 100, "Dropped", 2, 20)], LIST_ENTRY_SCHEMA))
    new = rows_df(spark, [update(3, 10, 100, "Completed", 9, 30), update(4, 11, 100, "Watching", None, 5)], LIST_ENTRY_SCHEMA)
    merged = list_jobs.merge_updates(spark, state, new)
    assert {r.user_id: r.status for r in merged.collect()} == {10: "Completed", 11: "Dropped"}
    assert normalise_rows(spark_rows(list_jobs.merge_updates(spark, merged, new))) == normalise_rows(spark_rows(merged))


def test_as_of_uses_arrival_time(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [update(1, 10, 100, "Watching", None, 0), update(2, 10, 100, "Completed", 9, 5)]
    rows[0]["updated_at"] = t - dt.timedelta(days=2)
    rows[0]["received_at"] = t - dt.timedelta(days=1)
    rows[1]["updated_at"] = t - dt.timedelta(hours=1)
    rows[1]["received_at"] = t + dt.timedelta(hours=1)
    feed = rows_df(spark, rows, LIST_ENTRY_SCHEMA)
    assert [r.update_id for r in lists.list_state_as_of(feed, t).collect()] == [1]
    assert [r.update_id for r in lists.list_state(feed).collect()] == [2]
