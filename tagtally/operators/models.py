"""Learned models on Spark ML: title score regression and collaborative-
filtering recommendations. Training and scoring are distributed (tree
aggregates for the regression, blocked ALS for the factorisation)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.parse import UNKNOWN
from tagtally.operators.ranking import top_k_per_group
from tagtally.session import checkpoint_root

COUNT_FEATURES = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")


def holdout_split(id_col: str, fraction: float = 0.2, seed: int = 7):
    """Deterministic split by a hash of the id, stable across runs and
    partitionings: True for held-out rows."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1000)) < int(fraction * 1000)


def title_features(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Model inputs per title: tag set, source, log episode count and log list
    counts; label = score where known and non-zero."""
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}") for c in COUNT_FEATURES]
    return catalogue.select(
        "item_id", F.array_distinct(F.filter("tags", lambda t: t != unknown)).alias("tag_set"),
        F.coalesce("source", F.lit(unknown)).alias("source_text"),
        F.log1p(F.greatest(F.coalesce("episodes", F.lit(0)), F.lit(0)).cast("double")).alias("log_episodes"),
        F.col("episodes").isNull().cast("double").alias("episodes_unknown"), *logs,
        F.when(F.col("score") != 0, F.col("score").cast("double")).alias("score"))


def title_score_model(catalogue: DataFrame, holdout: float = 0.2,
                      regs: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0), seed: int = 7) -> DataFrame:
    """Fit a ridge regression of score on title features over the training
    titles, choosing the penalty on a validation split of them, and score every
    title: held-out titles measure accuracy, titles without a score get a
    predicted one. With little signal the chosen penalty shrinks predictions
    toward the training mean.

    Returns item_id, split ('train', 'test' or 'unscored'), score, prediction.
    """
    data = title_features(catalogue)
    data = data.withColumn("split", F.when(F.col("score").isNull(), "unscored")
                           .when(holdout_split("item_id", holdout), "test").otherwise("train"))
    n_tags = data.select(F.explode("tag_set").alias("tag")).distinct().count()
    regression = LinearRegression(featuresCol="features", labelCol="score", elasticNetParam=0.0)
    stages = [
        CountVectorizer(inputCol="tag_set", outputCol="tag_vec", minDF=1.0, binary=True, vocabSize=max(n_tags, 1)),
        StringIndexer(inputCol="source_text", outputCol="source_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_idx"], outputCols=["source_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tag_vec", "source_vec", "log_episodes", "episodes_unknown",
                                   *[f"log_{c}" for c in COUNT_FEATURES]], outputCol="features"),
        regression,
    ]
    search = TrainValidationSplit(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(regs)).build(),
        evaluator=RegressionEvaluator(labelCol="score", metricName="rmse"), trainRatio=0.75, seed=seed)
    model = search.fit(data.filter(F.col("split") == "train")).bestModel
    return model.transform(data).select("item_id", "split", "score", F.col("prediction").cast("double"))


def dense_index(ids: DataFrame, col: str, per_bucket: int = 100_000) -> DataFrame:
    """Map the distinct values of ``col`` to dense integers 0..n-1.

    Values are hashed into buckets of about ``per_bucket``; a row number within each bucket plus
    the bucket's offset (a running sum over the per-bucket counts, one row per
    bucket) gives the index. No task sees more than one bucket of values and
    nothing goes through the driver.
    """
    buckets = ids.select(F.greatest(F.lit(1), F.ceil(F.approx_count_distinct(col) / F.lit(per_bucket))).cast("long")).scalar()
    distinct = ids.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), buckets))
    within = distinct.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    return within.join(F.broadcast(offsets), "_b").select(col, (F.col("_off") + F.col("_rn") - 1).cast("int").alias("idx"))


def _indexed_ratings(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    # Every later step reads these tables, so each is computed once.
    checkpoint_root(state.sparkSession)
    state = state.select("user_id", "anime_id", "score").checkpoint()
    users = dense_index(state, "user_id").withColumnRenamed("idx", "user").checkpoint()
    titles = dense_index(state, "anime_id").withColumnRenamed("idx", "item").checkpoint()
    indexed = state.join(users, "user_id").join(titles, "anime_id").checkpoint()
    return indexed, users, titles


def _fit_factorisation(ratings: DataFrame, rank: int, max_iter: int, reg: float, user_shrink: float, seed: int):
    """Fit ALS to scores centred on the global mean and a shrunken per-user
    bias. Returns the model, the mean (a scalar subquery) and the user biases.
    Within one user the bias is constant, so ranking titles by the factor
    product ranks them by the full prediction mean + bias + product."""
    mean = ratings.select(F.avg("rating")).scalar()
    bias = ratings.groupBy("user").agg(
        (F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + F.lit(user_shrink))).alias("user_bias"))
    residual = ratings.join(bias, "user").select("user", "item", (F.col("rating") - mean - F.col("user_bias")).alias("res"))
    als = ALS(userCol="user", itemCol="item", ratingCol="res", rank=rank, maxIter=max_iter, regParam=reg,
              coldStartStrategy="drop", nonnegative=False, seed=seed)
    return als.fit(residual), mean, bias


def _best_titles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k unseen titles with the largest products for each user, from rows of users followed by rows of titles,
    those with the longest factors first. A product is at most the length of both factors multiplied, so users whose
    k-th product is above this are done."""
    def factors(rows: pa.RecordBatch) -> np.ndarray:
        return rows["features"].flatten().to_numpy().reshape(rows.num_rows, -1)

    held, n_titles, best = [], 0, None
    for batch in batches:
        is_user = pc.is_valid(batch["user"])
        if pc.any(is_user).as_py():
            held.append(batch.filter(is_user))
        titles = batch.filter(pc.is_valid(batch["item"]))
        if not held or not titles.num_rows:
            continue
        if best is None:
            users = np.concatenate([rows["user"].to_numpy() for rows in held])
            of_users = np.concatenate([factors(rows) for rows in held])
            lengths = np.linalg.norm(of_users, axis=1)
            n_seen = np.concatenate([pc.list_value_length(rows["seen"]).to_numpy() for rows in held])
            seen = np.repeat(np.arange(len(users)) << 32, n_seen)
            seen = np.sort(seen + np.concatenate([rows["seen"].flatten().to_numpy() for rows in held]))
            best, items = np.full((len(users), k), -np.inf, np.float32), np.full((len(users), k), -1, np.int64)
        ids, of_titles, start = titles["item"].to_numpy(), factors(titles), 0
        while start < len(ids):
            end = start + min(max(n_titles, 64), 2048)  # few at first, as all of them are candidates
            piece, piece_ids = of_titles[start:end], ids[start:end]
            start, n_titles = end, n_titles + len(piece)
            longest = np.linalg.norm(piece, axis=1).max() * 1.0001  # room for rounding
            active = np.flatnonzero(lengths * longest > best[:, -1])
            for some in np.split(active, range(512, len(active), 512)):
                products = of_users[some] @ piece.T
                row, column = np.nonzero(products > best[some, -1:])
                user, item, product = some[row], piece_ids[column].astype(np.int64), products[row, column]
                key = (user << 32) + item
                at = np.searchsorted(seen, key)
                new = seen[np.minimum(at, len(seen) - 1)] != key
                changed = np.unique(user[new])
                user = np.concatenate([np.repeat(changed, k), user[new]])
                item = np.concatenate([items[changed].ravel(), item[new]])
                product = np.concatenate([best[changed].ravel(), product[new]])
                order = np.lexsort((item, -product, user))
                top = order[(np.searchsorted(user[order], changed)[:, None] + np.arange(k)).ravel()]
                best[changed], items[changed] = product[top].reshape(-1, k), item[top].reshape(-1, k)
    if best is not None:
        row, column = np.nonzero(items >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(users[row]), pa.array(items[row, column].astype(np.int32)),
                                          pa.array(best[row, column])], ["user", "item", "product"])


def best_unseen(user_factors: DataFrame, title_factors: DataFrame, seen: DataFrame, k: int,
                most_copies: int = 32, users_per_group: int = 1 << 18) -> DataFrame:
    """For each user the k titles with the largest factor product that are not in ``seen`` (user, item).

    The factors are tables of (id, features). Users are cut into up to ``most_copies`` groups, or more if a group
    would exceed ``users_per_group``; a task reads all titles for its group, but stops once no product can be
    large enough. Of titles with equal products at the end of a user's list, any may be left out.
    """
    n_users = user_factors.count()
    n_groups = max(min(n_users // 1024 + 1, most_copies), n_users // users_per_group)
    lists = seen.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("seen"))
    users = user_factors.join(lists, "id").select(
        F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int").alias("group"), F.col("id").alias("user"),
        F.lit(None).cast("int").alias("item"), "features", "seen", F.lit(None).cast("double").alias("length"))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    titles = title_factors.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"), F.lit(None).cast("int").alias("user"),
        F.col("id").alias("item"), "features", F.lit(None).cast("array<int>").alias("seen"), length.alias("length"))
    return (users.unionByName(titles).repartitionById(n_groups, "group")
            .sortWithinPartitions(F.col("length").desc_nulls_first(), "item").select("user", "item", "features", "seen")
            .mapInArrow(lambda batches: _best_titles(batches, k), "user int, item int, product float"))


def user_title_recommendations(state: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10,
                               reg: float = 0.5, user_shrink: float = 20.0, seed: int = 7) -> DataFrame:
    """Ten unseen titles per user from an ALS factorisation of list scores.

    Ids are mapped to dense integers for ALS. A user's seen titles are every
    title on the list; all others are ranked by ``best_unseen``.
    ``predicted`` is mean + user bias + factor product.
    """
    indexed, users, titles = _indexed_ratings(state)
    ratings = indexed.filter(F.col("score").isNotNull()).select("user", "item", F.col("score").cast("double").alias("rating"))
    model, mean, bias = _fit_factorisation(ratings, rank, max_iter, reg, user_shrink, seed)
    unseen = best_unseen(model.userFactors, model.itemFactors, indexed.select("user", "item"), k)
    title_ids = titles.select(F.col("item").alias("_item"), F.col("anime_id").alias("_anime_id"))
    user_ids = users.select(F.col("user").alias("_user"), F.col("user_id").alias("_user_id"))
    named = unseen.join(title_ids, F.col("item") == F.col("_item")).select(
        "user", F.col("_anime_id").alias("anime_id"), "product")
    top = top_k_per_group(named, ["user"], "product", ["anime_id"], k)
    return (top.join(user_ids, F.col("user") == F.col("_user")).join(bias, "user", "left")
            .select(F.col("_user_id").alias("user_id"), "rank", "anime_id",
                    (mean + F.coalesce("user_bias", F.lit(0.0)) + F.col("product")).cast("double").alias("predicted")))


def recommendation_holdout(state: DataFrame, holdout: float = 0.2, rank: int = 10, max_iter: int = 10,
                           reg: float = 0.5, user_shrink: float = 20.0, seed: int = 7) -> DataFrame:
    """Held-out check of the factorisation behind the recommendations: fit on
    the training (user, title) scores, predict the held-out ones, and return
    one row with the model's RMSE, the RMSE of the training mean and the
    number of held-out scores predicted."""
    indexed, _, _ = _indexed_ratings(state)
    ratings = indexed.filter(F.col("score").isNotNull()).select(
        "user_id", "anime_id", "user", "item", F.col("score").cast("double").alias("rating"))
    test_rows = F.pmod(F.xxhash64("user_id", "anime_id", F.lit(seed)), F.lit(1000)) < int(holdout * 1000)
    train, test = ratings.filter(~test_rows), ratings.filter(test_rows)
    model, mean, bias = _fit_factorisation(train, rank, max_iter, reg, user_shrink, seed)
    scored = model.transform(test.join(bias, "user", "left")).withColumn(
        "pred", mean + F.coalesce("user_bias", F.lit(0.0)) + F.col("prediction"))
    base = train.select(F.avg("rating")).scalar()
    return scored.agg(F.sqrt(F.avg((F.col("pred") - F.col("rating")) ** 2)).alias("rmse"),
                      F.sqrt(F.avg((base - F.col("rating")) ** 2)).alias("baseline_rmse"),
                      F.count(F.lit(1)).alias("n_test"))
