"""Column functions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from tagtally.functions import (episode_bucket, median_slot, normalize_status, parse_count,
                                parse_episodes, parse_id, parse_score, split_tags, true_median,
                                display_text, utc_date)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_count_truncates_and_defaults(spark):
    got = one_col(spark, ["12", " 12 ", "1234.0", "7.9", "-7.9", "n/a", "", None, "1e3", ".5"], parse_count)
    assert got == [12, 12, 1234, 7, -7, 0, 0, 0, 0, 0]


def test_parse_score(spark):
    got = one_col(spark, ["8.12", " 5.79", "Unknown", "0", "n/a", None, "100"], parse_score)
    assert [None if g is None else float(g) for g in got] == [8.12, 5.79, None, 0.0, None, None, None]


def test_parse_episodes_and_id(spark):
    assert one_col(spark, ["12", " 13 ", "12.0", "Unknown", "-3", None], parse_episodes) == [12, 13, None, None, -3, None]
    assert one_col(spark, ["10000003", "anime_id", " 7 ", "1.0"], parse_id) == [10000003, None, 7, None]


def test_split_tags(spark):
    got = one_col(spark, ["Action, Comedy", "Action, Action", "", None, "Action,Comedy", "Unknown", "a, "], split_tags)
    assert got == [["Action", "Comedy"], ["Action", "Action"], [], [], ["Action,Comedy"], ["Unknown"], ["a", ""]]


def test_display_text(spark):
    got = one_col(spark, ['Beta, Two', 'Gam;ma', 'Del "D, d" ta', None, "Action, Comedy"], display_text)
    assert got == ["Beta/ Two", "Gam!ma", "Del D/ d ta", None, "Action/ Comedy"]


def test_status_normalisation(spark):
    got = one_col(spark, ["Watching", " completed ", "on_hold", "ON-HOLD", "Plan To Watch", "plan_to_watch",
                          "Plan-to-watch", "rewatching", None, "On Hold"], normalize_status)
    assert got == ["Watching", "Completed", "On-Hold", "On-Hold", "Plan to Watch", "Plan to Watch",
                   "Plan to Watch", None, None, "On-Hold"]


def test_median_slot_and_true_median(spark):
    hist = [[0, 0, 0, 0, 0, 0, 2, 0, 2, 0],   # votes 7, 7, 9, 9: upper median
            [0] * 10,                          # no votes
            [5, 0, 0, 0, 0, 0, 0, 0, 0, 0],    # all score 1
            [0, 0, 0, 0, 1, 0, 0, 0, 0, 0],
            [0, 0, 0, 0, 0, 0, 0, 1, 2, 1]]
    df = spark.createDataFrame([(h,) for h in hist], "v array<bigint>")
    rows = df.select(median_slot("v"), true_median("v")).collect()
    assert [r[0] for r in rows] == [8, 0, 0, 4, 8]
    assert [r[1] for r in rows] == [9, None, 1, 5, 9]


def test_median_matches_sorted_votes(spark):
    import random
    rng = random.Random(3)
    hists = [[rng.choice([0, 0, 1, 2, 5, 40]) for _ in range(10)] for _ in range(200)]
    df = spark.createDataFrame([(h,) for h in hists], "v array<bigint>")
    got = [r[0] for r in df.select(true_median("v")).collect()]
    for h, g in zip(hists, got):
        votes = sorted(s + 1 for s, n in enumerate(h) for _ in range(n))
        assert g == (votes[len(votes) // 2] if votes else None)


def test_episode_buckets(spark):
    got = one_col(spark, [6, 7, 15, 16, 28, 29, 60, 61, None, -2, 0], episode_bucket, "int")
    assert got == [0, 1, 1, 2, 2, 3, 3, 4, 0, 0, 0]


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
