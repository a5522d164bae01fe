"""Adjusted scores against a dense least-squares solution, and taste segments
against the rule that defines them."""

import time

import numpy as np
import pytest

from tagtally.operators import ratings
from tagtally.plans import rating_jobs
from tagtally.plans.catalogue_jobs import current
from tagtally.plans.tables import publish

from tests.conftest import data_dir


def least_squares(rows):
    users, titles = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    at = {("u", u): i for i, u in enumerate(users)} | {("t", t): i + len(users) for i, t in enumerate(titles)}
    mean = np.mean([r[2] for r in rows])
    left, right = 5 * np.eye(len(at)), np.zeros(len(at))
    for u, t, s in rows:
        i, j = at["u", u], at["t", t]
        left[np.ix_([i, j], [i, j])] += 1
        right[[i, j]] += s - mean
    solution = np.linalg.solve(left, right)
    return {t: mean + solution[at["t", t]] for t in titles}


def test_adjusted_scores_equal_a_dense_solution(spark):
    folder = f"{data_dir()}/odd"
    latest = {}
    for r in sorted(rating_jobs.title_ratings(spark, folder).where("score BETWEEN 1 AND 10").collect(), key=lambda r: (r.rated_at, r.score)):
        latest[r.user_id, r.anime_id] = r.score
    want = least_squares([(u, t, s) for (u, t), s in latest.items()])
    got = {r.anime_id: r for r in rating_jobs.adjusted_title_scores(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[t].adjusted_score == pytest.approx(s, rel=5e-4) for t, s in want.items())
    assert sum(r.n_scores for r in got.values()) == len(latest)


def test_no_scores_no_rows(spark):
    none = publish(spark, spark.createDataFrame([], "user_id long, anime_id long, score int"), "scores")
    assert ratings.adjusted_title_scores(none).count() == 0


@pytest.mark.parametrize("sub", ["odd", "sf0.01"])
def test_users_are_in_the_nearest_segment(spark, sub):
    folder = f"{data_dir()}/{sub}"
    profiles = publish(spark, ratings.taste_profiles(rating_jobs.title_ratings(spark, folder), current(spark, folder)), "profiles")
    rows = ratings.taste_segments(profiles).collect()
    points, own = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    means = np.array([points[own == s].mean(0) for s in range(1, 9)])
    far = ((points[:, None] - means) ** 2).sum(2)
    assert (far[np.arange(len(own)), own - 1] > far.min(1) + 1e-9).mean() <= 0.01
    assert list(np.bincount(own)[1:]) == sorted(np.bincount(own)[1:], reverse=True)
    assert len(rows) == len({r.user_id for r in rows}) == rating_jobs.user_taste_segments(spark, folder).count()


def test_few_profiles_are_segments_of_their_own(spark):
    rows = [(i, 2, [1.0, 0.0] if i % 3 else [0.5, 0.5]) for i in range(10)]
    profiles = publish(spark, spark.createDataFrame(rows, "user_id long, n_titles long, profile array<double>"), "profiles")
    found = ratings.taste_segments(profiles)
    assert {r.user_id: r.segment for r in found.collect()} == {i: 1 if i % 3 else 2 for i in range(10)}
    assert {r.segment: (r.n_users, r.profile) for r in ratings.segment_profiles(found).collect()} == {1: (6, [1.0, 0.0]), 2: (4, [0.5, 0.5])}
    assert ratings.taste_segments(profiles.where("false")).count() == 0


def test_profiles_over_thousands_of_tags(spark):
    # Made-up titles with five tags each, none of them shared.
    titles = spark.range(400).selectExpr("id AS item_id", "transform(sequence(0, 4), i -> format_string('tag %04d', id * 5 + i)) AS tags")
    seen = spark.range(800).selectExpr("id % 40 AS user_id", "id % 400 AS anime_id")
    started = time.monotonic()
    rows = ratings.taste_profiles(seen, titles).collect()
    assert time.monotonic() - started < 15
    assert all(r.n_titles == 10 and [i // 5 for i, x in enumerate(r.profile) if x == 0.1] == [t for t in range(r.user_id, 400, 40) for _ in range(5)] for r in rows)
    assert len(rows) == 40
