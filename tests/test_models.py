"""Learned models: held-out accuracy against a constant baseline, and
recommendation structure."""

import math
import random

from pyspark.sql import functions as F

from tagtally.operators.models import title_score_model
from tagtally.plans import catalogue_jobs, list_jobs

from tests.conftest import data_dir


def held_out_rmse(out):
    train_mean = out.filter(F.col("split") == "train").agg(F.avg("score")).first()[0]
    test = out.filter(F.col("split") == "test").select("score", "prediction").collect()
    rmse = math.sqrt(sum((r.score - r.prediction) ** 2 for r in test) / len(test))
    base = math.sqrt(sum((r.score - train_mean) ** 2 for r in test) / len(test))
    return rmse, base, len(test)


def test_score_model_learns_a_planted_signal(spark):
    # Made-up titles whose score depends on one tag, the source and completions.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        drama = rng.random() < 0.4
        source = rng.choice(["Manga", "Original", "Game"])
        completed = rng.randrange(10, 100000)
        score = 5.0 + 1.5 * drama + {"Manga": 0.5, "Original": 0.0, "Game": -0.5}[source] \
            + 0.2 * math.log1p(completed) + rng.gauss(0, 0.2)
        tags = ["Drama", "Action"] if drama else ["Action"]
        rows.append((i, round(min(score, 9.99), 2), tags, 12, source, 5, completed, 1, 3, 7))
    cat = spark.createDataFrame(rows, "item_id bigint, score double, tags array<string>, episodes int, source string, "
                                      "watching bigint, completed bigint, on_hold bigint, dropped bigint, plan_to_watch bigint") \
        .withColumn("score", F.col("score").cast("decimal(4,2)"))
    rmse, base, n = held_out_rmse(title_score_model(cat).cache())
    assert n > 60 and rmse < 0.5 * base


def test_score_model_on_tables_is_no_worse_than_the_mean(spark):
    out = catalogue_jobs.title_score_model(spark, f"{data_dir()}/sf0.01").cache()
    rmse, base, n = held_out_rmse(out)
    assert n > 20 and rmse <= 1.05 * base
    assert out.filter(F.col("prediction").isNull()).count() == 0


def test_recommendations_are_unseen_and_at_most_ten(spark):
    folder = f"{data_dir()}/sf0.01"
    recs = list_jobs.user_title_recommendations(spark, folder).cache()
    state = list_jobs.state(spark, folder)
    assert recs.join(state, ["user_id", "anime_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r")).collect()
    assert per_user and all(r.n <= 10 and r.r == r.n for r in per_user)
    assert recs.select("user_id", "anime_id").distinct().count() == recs.count()


def test_dense_index_covers_large_ids(spark):
    from tagtally.operators.models import dense_index
    values = [5, 2 ** 40, -3, 7, 5, 2 ** 62, 11, 2 ** 33]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = dense_index(df, "v", per_bucket=3).collect()
    assert sorted(r.idx for r in rows) == list(range(len(set(values))))
    assert {r.v for r in rows} == set(values)


def test_recommender_beats_the_mean_on_held_out_scores(spark):
    from tagtally.operators.models import recommendation_holdout
    r = recommendation_holdout(list_jobs.state(spark, f"{data_dir()}/sf0.01")).first()
    assert r.n_test > 500
    assert r.rmse < r.baseline_rmse


def test_best_unseen_equals_all_products(spark):
    # Made-up factors; one user has seen all titles but three, one has seen none, one has factors of length 0.
    import numpy as np
    from tagtally.operators.models import best_unseen
    rng = np.random.default_rng(4)
    of_users, of_titles = rng.normal(size=(40, 3)).astype("float32"), rng.normal(size=(700, 3)).astype("float32")
    of_users[7] = 0
    seen = {(u, i) for u in range(2, 40) for i in rng.choice(700, 30).tolist()} | {(0, i) for i in range(697)} | {(1, 5)}
    schema = "id int, features array<float>"
    users, titles = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], schema) for x in (of_users, of_titles))
    rows = best_unseen(users, titles, spark.createDataFrame(sorted(seen), "user int, item int"), 5, 4, 15).collect()
    products = of_users @ of_titles.T
    for u in range(40):
        got = {r.item: r.product for r in rows if r.user == u}
        want = sorted((-products[u, i] for i in range(700) if (u, i) not in seen))[:5]
        assert len(got) == len(want) and not any((u, i) in seen for i in got), u
        assert np.allclose(sorted(-p for p in got.values()), want, atol=1e-5), u
        assert all(abs(products[u, i] - p) < 1e-5 for i, p in got.items()), u
