"""Format and clock checks on made-up crawl rows and feed rows, one fault each."""

import datetime as dt

from tagtally.operators.lists import list_entries_validation
from tagtally.operators.validation import drop_file_audit, title_rows_validation
from tagtally.sources.tables import LIST_ENTRY_SCHEMA, TITLE_ROW_SCHEMA, TITLE_TEXT_COLUMNS

T = dt.datetime(2024, 5, 2, 12, tzinfo=dt.timezone.utc)


def crawl(**fields):
    row = {c: "1" for c in TITLE_TEXT_COLUMNS}
    row.update(anime_id="7", score="7.25", episodes="12", genres="Action")
    row.update({f"score_{i}": "1.0" for i in range(1, 11)})
    row.update(drop_file="landing/catalogue/2024/05/03/crawl-000-00.csv", crawled_at=T)
    row.update(fields)
    return tuple(row[f.name] for f in TITLE_ROW_SCHEMA.fields)


def test_title_row_checks(spark):
    cases = {
        "ok": crawl(),
        "ok_unknown": crawl(score=" Unknown ", episodes="Unknown", **{f"score_{i}": "Unknown" for i in range(1, 11)}),
        "ok_null_score": crawl(score=None, episodes=None),
        "id": crawl(anime_id="7a"),
        "score_zero": crawl(score="0"),
        "score_text": crawl(score="n/a"),
        "episodes": crawl(episodes="12.0"),
        "counts": crawl(watching=None),
        "counts_text": crawl(dropped="n/a"),
        "votes_mixed": crawl(score_3="Unknown"),
        "votes_null": crawl(score_10=None),
        "tags": crawl(genres=""),
        "many": crawl(anime_id="x", score="11", genres=None),
    }
    rows = list(cases.values())
    df = spark.createDataFrame(rows, TITLE_ROW_SCHEMA)
    got = sorted(tuple(r.checks) for r in title_rows_validation(df).collect())
    assert got == sorted([("id",), ("score",), ("score",), ("episodes",), ("counts",), ("counts",), ("votes",),
                          ("votes",), ("tags",), ("id", "score", "tags")])


def test_header_rows_and_late_crawls_in_audit(spark):
    header = {c: c for c in TITLE_TEXT_COLUMNS}
    rows = [crawl(), crawl(), crawl(anime_id="8", crawled_at=T - dt.timedelta(days=3)),
            tuple({**header, "drop_file": "landing/catalogue/2024/05/03/crawl-000-00.csv", "crawled_at": T}[f.name]
                  for f in TITLE_ROW_SCHEMA.fields)]
    r = drop_file_audit(spark.createDataFrame(rows, TITLE_ROW_SCHEMA)).first()
    assert (r.drop_date, r.n_rows, r.header_rows, r.repeat_rows, r.late_rows, r.n_titles) == \
        (dt.date(2024, 5, 3), 4, 1, 1, 3, 2)


def entry(uid, status="Watching", score=5, seen=1, lag_minutes=1):
    return (uid, 1, 2, status, score, seen, "web", T, T + dt.timedelta(minutes=lag_minutes))


def test_feed_checks(spark):
    rows = [entry(1), entry(2, status=None), entry(3, status="watching"), entry(4, status="rewatching"),
            entry(5, score=0), entry(6, score=None), entry(7, seen=None), entry(8, seen=-1),
            entry(9, lag_minutes=-5), entry(10, status=" ON_HOLD", score=11, seen=-2, lag_minutes=-1)]
    df = spark.createDataFrame(rows, LIST_ENTRY_SCHEMA)
    got = {r.update_id: list(r.checks) for r in list_entries_validation(df).collect()}
    assert got == {2: ["status"], 3: ["status_form"], 4: ["status"], 5: ["score"], 7: ["episodes"],
                   8: ["episodes"], 9: ["clock"], 10: ["status_form", "score", "episodes", "clock"]}
