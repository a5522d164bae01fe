"""Approximate queries checked against exact answers within their bounds."""

import duckdb
import pytest
from tagtally.plans import list_jobs

from tests.conftest import data_dir


def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("title_rows", "list_entries"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_distinct_users_within_error(spark, sub):
    folder = f"{data_dir()}/{sub}"
    est = {r.anime_id: r.users for r in list_jobs.approx_distinct_users_by_title(spark, folder).collect()}
    exact = dict(con(folder).sql("SELECT anime_id, count(DISTINCT user_id) FROM list_entries GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    errors = sorted(abs(est[k] - v) / v for k, v in exact.items())
    assert errors[-1] <= 0.15
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def _rank_ok(sorted_values, value, q, n):
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    target, slack = q * n, 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_arrival_lag_quantiles(spark, sub):
    folder = f"{data_dir()}/{sub}"
    got = {r.day: r for r in list_jobs.approx_arrival_lag_quantiles(spark, folder).collect()}
    exact = {d: (n, sorted(lags)) for d, n, lags in con(folder).sql(
        "SELECT CAST(timezone('UTC', received_at) AS DATE), count(*), "
        "list((epoch_us(received_at) - epoch_us(updated_at)) / 1e6) FROM list_entries GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for day, row in got.items():
        n, lags = exact[day]
        assert row.n_rows == n
        assert _rank_ok(lags, row.lag_p50, 0.5, n) and _rank_ok(lags, row.lag_p99, 0.99, n)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_heavy_hitters(spark, sub):
    folder = f"{data_dir()}/{sub}"
    got = {r.anime_id: r.est_rows for r in list_jobs.approx_top_titles_by_updates(spark, folder).collect()}
    c = con(folder)
    total = c.sql("SELECT count(*) FROM list_entries").fetchall()[0][0]
    counts = dict(c.sql("SELECT anime_id, count(*) FROM list_entries GROUP BY 1").fetchall())
    for k, v in counts.items():
        if v > 0.01 * total:
            assert k in got
        if v <= 0.009 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total
