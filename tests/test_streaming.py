"""Streaming jobs on small made-up landing files: results after a restart in
the middle of the input equal the batch jobs over all of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagtally.operators import catalogue as cat
from tagtally.operators import lists, tags
from tagtally.sources.tables import LIST_ENTRY_SCHEMA, TITLE_ROW_SCHEMA, TITLE_TEXT_COLUMNS
from tagtally.streaming import catalogue as sc
from tagtally.streaming import lists as sl
from tagtally.streaming.common import run_to_end

from tests.compare import normalise_rows, spark_rows

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def crawl(anime_id, day, genres="Action, Comedy", score="7.00", completed="10", drop=None):
    row = {c: "1" for c in TITLE_TEXT_COLUMNS}
    row.update(anime_id=str(anime_id), name=f"Title {anime_id}", score=score, genres=genres, source="Manga",
               completed=completed, episodes="12")
    ts = T0 + dt.timedelta(days=day)
    row["drop_file"] = drop or f"landing/catalogue/{ts:%Y/%m/%d}/crawl-000-00.csv"
    row["crawled_at"] = ts
    return row


def header_row():
    row = {c: c for c in TITLE_TEXT_COLUMNS}
    row.update(drop_file="landing/catalogue/2024/03/09/crawl-000-01.csv", crawled_at=T0)
    return row


def land(spark, rows, schema, folder):
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema) \
        .coalesce(1).write.parquet(folder)


def same(a, b):
    return normalise_rows(spark_rows(a)) == normalise_rows(spark_rows(b.select(*a.columns)))


@pytest.fixture()
def crawl_drops():
    first = [crawl(1, 0), crawl(2, 0, genres="Drama"), crawl(3, 1, genres="Comedy, Comedy", score="Unknown")]
    # Title 1 gains a tag; title 2's older crawl lands late; repeats and a header row arrive.
    second = [crawl(1, 5, genres="Action, Comedy, Drama", score="8.00"), crawl(2, -3, genres="Horror"),
              crawl(3, 1, genres="Comedy, Comedy", score="Unknown"), header_row()]
    third = [crawl(2, 4, genres="Drama, Romance", score="6.50"), crawl(1, 5, genres="Action, Comedy, Drama", score="8.00")]
    return [first, second, third]


def test_catalogue_upsert_restarts(spark, scratch, crawl_drops):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for i, drop in enumerate(crawl_drops):
        land(spark, drop, TITLE_ROW_SCHEMA, f"{landing}/{i:03d}")
        run_to_end(sc.start_catalogue_upsert(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1))
    everything = spark.read.schema(TITLE_ROW_SCHEMA).parquet(f"{landing}/*")
    want = cat.current_catalogue(cat.ingest_catalogue(everything))
    got = sc.read_catalogue_table(spark, table)
    assert same(got, want)
    assert {r.item_id: r.score for r in got.collect()}[2] is not None


def test_tag_stats_retracts_replaced_crawls(spark, scratch, crawl_drops):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for i, drop in enumerate(crawl_drops):
        land(spark, drop, TITLE_ROW_SCHEMA, f"{landing}/{i:03d}")
        run_to_end(sc.start_tag_stats(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1))
    everything = spark.read.schema(TITLE_ROW_SCHEMA).parquet(f"{landing}/*")
    want = tags.tag_stats(cat.current_catalogue(cat.ingest_catalogue(everything)))
    got = sc.read_tag_stats_table(spark, table)
    assert same(got, want)
    assert "Horror" not in {r.tag for r in got.collect()}


def update(uid, user, anime, status, score, minutes, received_delay=1, seen=1):
    at = T0 + dt.timedelta(minutes=minutes)
    return {"update_id": uid, "user_id": user, "anime_id": anime, "status": status, "score": score,
            "episodes_seen": seen, "client": "web", "updated_at": at,
            "received_at": at + dt.timedelta(minutes=received_delay)}


@pytest.fixture()
def feed_files():
    first = [update(1, 10, 100, "Plan to Watch", None, 0), update(2, 10, 100, "watching", 0, 10),
             update(3, 11, 100, "Completed", 8, 5), update(4, 11, 101, "Dropped", 3, 6)]
    # A late update older than the stored one, a redelivery, a status in odd form.
    second = [update(5, 10, 100, "Completed", 9, 1, received_delay=500), update(2, 10, 100, "watching", 0, 10, 700),
              update(6, 11, 101, " on_hold ", 4, 90), update(7, 12, 101, None, 11, 50)]
    third = [update(8, 10, 100, "Completed", 10, 200), update(9, 12, 100, "Dropped", 2, 300)]
    return [first, second, third]


def test_list_state_and_counts_restart(spark, scratch, feed_files):
    landing = f"{scratch}/landing"
    for i, part in enumerate(feed_files):
        land(spark, part, LIST_ENTRY_SCHEMA, f"{landing}/{i:03d}")
        run_to_end(sl.start_list_state(spark, f"{landing}/*", f"{scratch}/state", f"{scratch}/c1", max_files_per_trigger=1))
        run_to_end(sl.start_title_counts(spark, f"{landing}/*", f"{scratch}/counts", f"{scratch}/c2", max_files_per_trigger=1))
        run_to_end(sl.start_daily_status_updates(spark, f"{landing}/*", f"{scratch}/daily", f"{scratch}/c3", max_files_per_trigger=1))
    everything = spark.read.schema(LIST_ENTRY_SCHEMA).parquet(f"{landing}/*")
    state = lists.list_state(everything)
    assert same(sl.read_list_state_table(spark, f"{scratch}/state"), state)
    assert same(sl.read_title_counts_table(spark, f"{scratch}/counts"), lists.list_counts_by_title(state))
    daily = sl.read_daily_status_table(spark, f"{scratch}/daily").collect()
    assert sum(r.n_updates for r in daily) == 9
    got = {(r.user_id, r.anime_id): (r.status, r.score) for r in state.collect()}
    assert got[(10, 100)] == ("Completed", 10) and got[(11, 101)] == ("On-Hold", 4) and got[(12, 101)] == (None, None)


def test_watermark_drops_late_updates(spark, scratch):
    # Spark filters late rows with the watermark of the preceding micro-batch,
    # so the late update lands two files after the one that moved the watermark.
    early = [update(i, 10, 100, "Watching", None, 60 * 24 * 10 + i) for i in range(1, 4)]
    more = [update(5, 12, 101, "Watching", None, 60 * 24 * 10 + 5), update(1, 10, 100, "Watching", None, 60 * 24 * 10 + 1, 9)]
    late = [update(10, 11, 100, "Watching", None, 0, received_delay=60 * 24 * 10)]
    landing = f"{scratch}/landing"
    for i, part in enumerate((early, more, late)):
        land(spark, part, LIST_ENTRY_SCHEMA, f"{landing}/{i:03d}")
    run_to_end(sl.start_windowed_updates(spark, f"{landing}/*", f"{scratch}/t", f"{scratch}/c", max_files_per_trigger=1))
    rows = sl.read_windowed_table(spark, f"{scratch}/t").collect()
    # Four distinct updates within the watermark (one redelivered), the late one dropped.
    assert sum(r.n_updates for r in rows) == 4
    assert min(r.window_start for r in rows) > dt.datetime(2024, 3, 5)


def test_compaction_keeps_latest_rows(spark, scratch):
    from tagtally.streaming.sink import append_batch, compact, read_latest
    rows = lambda vals: spark.createDataFrame(vals, "k bigint, s string, v bigint")
    append_batch(rows([(1, "a", 1), (2, None, 2)]), f"{scratch}/t", 0)
    append_batch(rows([(1, "a", 5)]), f"{scratch}/t", 1)
    append_batch(rows([(1, "a", 5)]), f"{scratch}/t", 1)   # the same batch re-run
    append_batch(rows([(3, "c", 3), (2, None, 7)]), f"{scratch}/t", 2)
    want = sorted(tuple(r) for r in read_latest(spark, f"{scratch}/t", ["k"]).collect())
    assert want == [(1, "a", 5), (2, None, 7), (3, "c", 3)]
    got = compact(spark, f"{scratch}/t", ["k"], f"{scratch}/t2", 2)
    assert sorted(tuple(r) for r in got.collect()) == want
    append_batch(rows([(3, "c", 9)]), f"{scratch}/t2", 3)
    assert sorted(tuple(r) for r in read_latest(spark, f"{scratch}/t2", ["k"]).collect())[-1] == (3, "c", 9)


@pytest.mark.parametrize("start", [
    sl.start_daily_status_updates,
    sl.start_title_counts,
    sc.start_tag_stats,
])
def test_many_keys_pass_within_a_minute(spark, scratch, start):
    # 100,000 made-up updates or crawls, each with a key of its own.
    schema = TITLE_ROW_SCHEMA if start is sc.start_tag_stats else LIST_ENTRY_SCHEMA
    made = {"bigint": F.col("id"), "int": F.lit(5), "timestamp": F.timestamp_seconds(F.col("id") * 60), "string": F.col("id").cast("string")}
    spark.range(1, 100_001).select(*[made[f.dataType.simpleString()].alias(f.name) for f in schema]).write.parquet(f"{scratch}/landing/0")
    query = start(spark, f"{scratch}/landing/*", f"{scratch}/table", f"{scratch}/checkpoint")
    done = query.awaitTermination(60)
    query.stop()
    assert done and query.exception() is None
