"""Rolling audiences against exact counts, and title ranks against a dense
solution, on the given tables and on small made-up graphs."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtally.operators import audience, next_title
from tagtally.plans import list_jobs
from tagtally.plans.tables import publish

from tests.conftest import data_dir

EXACT = """
WITH days AS (SELECT DISTINCT anime_id, CAST(updated_at AS DATE) AS day, user_id FROM read_parquet('{0}/list_entries.parquet')),
grid AS (SELECT DISTINCT anime_id, CAST(day + i AS DATE) AS day FROM days, (SELECT CAST(range AS INTEGER) AS i FROM range(28)) WHERE day + i <= (SELECT max(day) FROM days))
SELECT g.anime_id, g.day, count(DISTINCT d.user_id) FROM grid g JOIN days d ON d.anime_id = g.anime_id AND d.day BETWEEN g.day - 27 AND g.day
GROUP BY ALL
"""


@pytest.mark.parametrize("sub", ["odd", "sf0.01"])
def test_rolling_audience_is_near_the_exact_count(spark, sub):
    folder = f"{data_dir()}/{sub}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = {(a, d): n for a, d, n in con.sql(EXACT.format(folder)).fetchall()}
    got = {(r.anime_id, r.day): r.users for r in list_jobs.rolling_title_audience(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.1 * n for k, n in want.items())


def test_any_span_from_the_same_sketches(spark):
    # Made-up users: 3,000 on each of ten days, half of them also on the next day.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(7, u + 1500 * d, t0 + dt.timedelta(days=d)) for d in range(10) for u in range(3000)]
    daily = audience.daily_audience(spark.createDataFrame(rows, "anime_id long, user_id long, updated_at timestamp"))
    for first, last in (("2024-01-01", "2024-01-01"), ("2024-01-03", "2024-01-09")):
        days = int(last[-2:]) - int(first[-2:]) + 1
        assert audience.audience_between(daily, first, last).first().users == pytest.approx(1500 * (days + 1), rel=0.08)


def dense_rank(edges):
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    at, size = {n: i for i, n in enumerate(nodes)}, len(nodes)
    flow = np.zeros((size, size))
    for a, b, w in edges:
        flow[at[b], at[a]] += w
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / size)
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15))))


@pytest.mark.parametrize("edges", [
    [(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 4, 5)],
    [(1, 2, 3)],
    [(1, 2, 1), (2, 1, 1), (3, 4, 9), (4, 3, 1), (5, 1, 2)],
    [(i, i * i % 37, 1 + i % 3) for i in range(2, 36) if i * i % 37 != i] + [(36, 99, 1)],
])
def test_rank_equals_a_dense_solution(spark, edges):
    steps = publish(spark, spark.createDataFrame(edges, "src long, dst long, n long"), "steps")
    got = {r.node: r for r in next_title.long_run_shares(steps).collect()}
    want = dense_rank(edges)
    assert got.keys() == want.keys()
    assert all(got[n].score == pytest.approx(s, rel=1e-3) for n, s in want.items())
    assert sum(r.n_in for r in got.values()) == sum(r.n_out for r in got.values()) == sum(e[2] for e in edges)
    assert sum(r.score for r in got.values()) == pytest.approx(len(got))


def test_no_steps_no_ranks(spark):
    steps = publish(spark, spark.createDataFrame([], "src long, dst long, n long"), "steps")
    assert next_title.long_run_shares(steps).count() == 0


def test_rank_of_the_given_titles(spark):
    folder = f"{data_dir()}/odd"
    got = {r.anime_id: r for r in list_jobs.next_title_rank(spark, folder).collect()}
    done = sorted((r.user_id, r.updated_at, r.anime_id) for r in list_jobs.state(spark, folder).where("status = 'Completed'").collect())
    want = dense_rank([(a[2], b[2], 1) for a, b in zip(done, done[1:]) if a[0] == b[0]])
    assert got.keys() == want.keys()
    assert all(got[n].rank_score == pytest.approx(s, rel=1e-3) for n, s in want.items())


def test_tasks_are_cut_by_title_days(spark, monkeypatch):
    # Made-up titles with one user on one day each, followed by 27 quiet days.
    monkeypatch.setattr(audience, "TITLE_DAYS_PER_TASK", 100)
    feed = spark.range(1000).selectExpr("id AS anime_id", "id AS user_id", "timestamp'2024-01-01' + make_interval(0, 0, 0, cast(id % 2 * 40 AS int)) AS updated_at")
    rolling = audience.rolling_audience(publish(spark, audience.daily_audience(feed), "daily"))
    tasks = rolling.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 11 and sum(r["count"] for r in tasks) == 500 * 28 + 500
