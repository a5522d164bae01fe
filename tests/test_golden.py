"""The seven-title sample: CSV ingest through every report, against values
worked out by hand. The titles and numbers are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tagtally.operators import groups, items, tags
from tagtally.operators.catalogue import display_names
from tagtally.sources.csv_files import ingest_csv_catalogue

SAMPLE = """MAL_ID,Name,Score,Genres,Episodes,Source,Watching,Completed,On-Hold,Dropped,Plan to Watch,Score-1,Score-2,Score-3,Score-4,Score-5,Score-6,Score-7,Score-8,Score-9,Score-10
1,Alpha,9.00,"Action, Comedy",6,Manga,10,60,10,20,0,0,0,0,0,0,0,0,1,2,1
2,"Beta, Two",8.00,"Comedy, Drama",7,Manga,4,11,0,5,30,0,0,0,0,0,0,2,0,2,0
3,Gam;ma,9.50,Drama,15,Original,1,10,0,0,3,0,0,0,0,0,0,0,0,0,3
4,"Del ""D, d"" ta",7.00,"Action, Comedy, Drama",16,Original,0,30,0,10,0,0,0,0,0,0,1.0,3.0,Unknown,0,0
MAL_ID,Name,Score,Genres,Episodes,Source,Watching,Completed,On-Hold,Dropped,Plan to Watch,Score-1,Score-2,Score-3,Score-4,Score-5,Score-6,Score-7,Score-8,Score-9,Score-10
5,Epsilon,Unknown,"Comedy, Music",Unknown,Game,2,12,1,0,9,Unknown,Unknown,Unknown,Unknown,Unknown,Unknown,Unknown,Unknown,Unknown,Unknown
6,Zeta,6.00,Unknown,Unknown,Unknown,0,20,0,0,0,5,0,0,0,0,0,0,0,0,0
7,Eta,5.00,Action,61,Manga,1,2,0,0,0,0,0,0,0,1,0,0,0,0,0
"""


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "catalogue.csv"
    path.write_text(SAMPLE)
    return ingest_csv_catalogue(spark, str(path)).cache()


def approx(rows, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


def test_ingest_drops_repeated_header_and_keeps_text(catalogue):
    rows = {r.item_id: r for r in catalogue.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[4].name == 'Del "D, d" ta'
    assert rows[4].votes == [0, 0, 0, 0, 0, 1, 3, 0, 0, 0]
    assert rows[5].score is None and rows[5].episodes is None


def test_display_text(catalogue):
    df = catalogue.select(F.col("item_id").cast("string").alias("anime_id"), F.lit(None).cast("timestamp").alias("crawled_at"),
                          "name", F.array_join("tags", ", ").alias("genres"))
    names = {r.anime_id: r.name for r in display_names(df).collect()}
    assert (names["2"], names["3"], names["4"]) == ("Beta/ Two", "Gam!ma", "Del D/ d ta")


def test_medians(catalogue):
    got = {r.item_id: r.median for r in items.item_profile(catalogue).collect()}
    assert [got[i] for i in range(1, 8)] == [8, 8, 9, 6, 0, 0, 4]


def test_top_items(catalogue):
    rows = [(r.item_id, r.score, r.median, r.retention_score) for r in items.top_items(catalogue).orderBy("rank").collect()]
    assert approx(rows) == [(1, 9.0, 8, 6.4), (2, 8.0, 8, 7.2), (4, 7.0, 6, 4.5), (6, 6.0, 0, 0.0), (5, None, 0, 0.0)]


def test_score_by_bucket_and_source(catalogue):
    b = groups.score_by_episode_bucket(catalogue).orderBy("bucket").collect()
    assert approx([tuple(r) for r in b]) == [(0, 2, 7.5), (1, 2, 8.75), (2, 1, 7.0), (3, 0, None), (4, 1, 5.0)]
    s = sorted(approx([tuple(r) for r in groups.score_by_source(catalogue).collect()]))
    assert s == [("Manga", 3, 7.333333), ("Original", 2, 8.25), ("Unknown", 1, 6.0)]


def test_tag_statistics(catalogue):
    assert sorted(r.tag for r in tags.distinct_tags(catalogue).collect()) == ["Action", "Comedy", "Drama", "Music"]
    st = sorted(approx([tuple(r) for r in tags.tag_stats(catalogue).collect()]))
    assert st == [("Action", 3, 47, 7.0), ("Comedy", 4, 43, 8.0), ("Drama", 3, 23, 8.166667), ("Music", 1, 15, None)]
    co = sorted(approx([tuple(r) for r in tags.cotag_stats(catalogue, "Comedy").collect()]))
    assert co == [("Action", 2, 70, 8.0), ("Drama", 2, 30, 7.5)]
    m = {r.scope: (r.max_items, r.max_views) for r in tags.tag_maxima(tags.tag_stats(catalogue),
                                                                        tags.cotag_stats(catalogue, "Comedy")).collect()}
    assert m == {"tags": (4, 47), "cotags": (2, 70)}


def test_composites_and_rankings(catalogue):
    comp = dict(approx([tuple(r) for r in tags.with_composite(tags.tag_stats(catalogue)).select("tag", "composite").collect()]))
    assert comp == {"Comedy": 27.148936, "Action": 24.5, "Drama": 20.560284, "Music": None}
    co = dict(approx([tuple(r) for r in tags.with_composite(tags.cotag_stats(catalogue, "Comedy")).select("tag", "composite").collect()]))
    assert co == {"Action": 28.0, "Drama": 21.785714}
    r = tags.tag_rankings(tags.tag_stats(catalogue)).collect()
    order = lambda name: [x.tag for x in sorted((x for x in r if x.ranking == name), key=lambda x: x.rank)]
    assert order("score") == ["Drama", "Comedy", "Action", "Music"]
    assert order("count") == ["Comedy", "Action", "Drama", "Music"]
    assert order("views") == ["Action", "Comedy", "Drama", "Music"]
    assert order("composite") == ["Comedy", "Action", "Drama", "Music"]
    c = tags.tag_rankings(tags.cotag_stats(catalogue, "Comedy")).collect()
    for name in ("score", "count", "views", "composite"):
        assert [x.tag for x in sorted((x for x in c if x.ranking == name), key=lambda x: x.rank)] == ["Action", "Drama"]


def test_clamped_episodes(catalogue):
    assert [tuple(r) for r in items.group_by_clamped_episodes(catalogue).collect()] == [(200, 7)]


def test_pivot_nobody_carries(catalogue):
    assert tags.cotag_stats(catalogue, "Nothing").count() == 0
    assert tags.tag_rankings(tags.cotag_stats(catalogue, "Nothing")).count() == 0


def test_empty_catalogue(catalogue):
    empty = catalogue.limit(0)
    b = groups.score_by_episode_bucket(empty).orderBy("bucket").collect()
    assert [tuple(r) for r in b] == [(i, 0, None) for i in range(5)]
    assert tags.tag_stats(empty).count() == 0
    assert items.top_items(empty).count() == 0
    allrow = groups.score_by_source_and_bucket(empty).collect()
    assert [tuple(r) for r in allrow] == [("all", None, None, 0, None)]


def test_short_rows_permissive_and_failfast(spark, tmp_path):
    header = SAMPLE.splitlines()[0]
    path = tmp_path / "short.csv"
    path.write_text(header + "\n8,Theta,7.00\n9,Iota,6.00,Drama,12,Manga,1,20,0,0,0,0,0,0,0,0,0,1,0,0,0\n")
    rows = {r.item_id: r for r in ingest_csv_catalogue(spark, str(path)).collect()}
    assert rows[8].tags == [] and rows[8].completed == 0 and rows[8].votes == [0] * 10
    assert rows[9].completed == 20
    with pytest.raises(Exception):
        ingest_csv_catalogue(spark, str(path), mode="FAILFAST").collect()


def test_unclosed_quote_in_last_field_without_multiline(spark, tmp_path):
    header = SAMPLE.splitlines()[0]
    path = tmp_path / "unclosed.csv"
    body = "8,Theta,7.00,Drama,12,Manga,1,20,0,0,0,0,0,0,0,0,0,1,0,0,\"0\n" \
           "9,Iota,6.00,Drama,12,Manga,1,30,0,0,0,0,0,0,0,0,0,1,0,0,0\n"
    path.write_text(header + "\n" + body)
    for mode in ("PERMISSIVE", "FAILFAST"):
        rows = {r.item_id: r for r in ingest_csv_catalogue(spark, str(path), mode=mode, multi_line=False).collect()}
        assert sorted(rows) == [8, 9] and rows[9].completed == 30
