"""What rating histories say about titles and users, free of how generous a title's raters are."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.parse import UNKNOWN
from tagtally.functions.status import clean_score
from tagtally.operators.catalogue import latest_per_key
from tagtally.plans.tables import publish


def latest_scores(ratings: DataFrame) -> DataFrame:
    """The latest score from 1 to 10 of each user for each title."""
    scored = ratings.select("user_id", "anime_id", clean_score("score").alias("score"), "rated_at").where("score IS NOT NULL")
    return latest_per_key(scored, ["user_id", "anime_id"], ["rated_at"]).select("user_id", "anime_id", "score")


def adjusted_title_scores(scores: DataFrame, shrink: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """Per title: its scores, their mean, and its mean score had all its raters been equally generous.

    Every score is taken as the overall mean plus a part of the user's and a part of
    the title's, which minimise the squared error plus ``shrink`` times their
    squares. Titles and users are fitted in turn, each with the others held still,
    until no title moves by more than ``tolerance``. ``scores`` is a stored table;
    each turn joins it once to one number per user or title.
    """
    spark = scores.sparkSession
    mean = scores.agg(F.avg("score")).first()[0]
    titles = scores.groupBy("anime_id").agg(F.count("*").alias("n_scores"), F.avg("score").alias("mean_score"))
    if mean is None:
        return titles.withColumn("adjusted_score", F.lit(None).cast("double"))
    rest = scores.select("user_id", "anime_id", (F.col("score") - F.lit(mean)).alias("rest"))

    def fit(key: str, other: str, parts: DataFrame) -> DataFrame:
        # A joined side without a match hasn't been fitted yet and counts as 0.
        left = rest.join(parts.withColumnRenamed("part", "held"), other, "left")
        return left.groupBy(key).agg((F.sum(F.col("rest") - F.coalesce("held", F.lit(0.0))) / (F.count("*") + shrink)).alias("part"))

    fitted, moved = titles.select("anime_id", F.lit(0.0).alias("part")), tolerance + 1
    while moved > tolerance:
        for _ in range(2):
            before, fitted = fitted, fit("anime_id", "user_id", fit("user_id", "anime_id", fitted))
        both = fitted.join(before.withColumnRenamed("part", "before"), "anime_id")
        both = publish(spark, both.select("anime_id", "part", F.abs(F.col("part") - F.col("before")).alias("moved")), "title_parts")
        fitted, moved = both.select("anime_id", "part"), both.agg(F.max("moved")).first()[0]
    return titles.join(fitted, "anime_id").select("anime_id", "n_scores", "mean_score", (F.lit(mean) + F.col("part")).alias("adjusted_score"))


def taste_profiles(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per user: the number of tagged titles in the history and, for every tag, the share of them that carry it.

    ``profile`` follows the tags in ascending order. The vocabulary is one short
    text per genre and the only thing that the driver sees.
    """
    tags = F.array_distinct(F.filter("tags", lambda t: t != UNKNOWN))
    tagged = catalogue.select(F.col("item_id").alias("anime_id"), tags.alias("tag_set")).where(F.size("tag_set") > 0)
    vocabulary = [r.tag for r in tagged.select(F.explode("tag_set").alias("tag")).distinct().orderBy("tag").collect()]
    # Titles carry the places of their tags in the vocabulary, and place 0 for the title itself.
    words = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    numbered = (tagged.select("anime_id", F.explode("tag_set").alias("tag")).groupBy("anime_id")
                .agg(F.array_append(F.collect_list(F.array_position(words, F.col("tag")).cast("int")), F.lit(0)).alias("places")))
    seen = ratings.select("user_id", "anime_id").distinct().join(numbered, "anime_id")
    counts = seen.select("user_id", F.explode("places").alias("place")).groupBy("user_id", "place").agg(F.count("*").alias("n"))
    users = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("found"))
    share = lambda _, i: F.coalesce(F.col("found")[i + 1], F.lit(0)) / F.col("found")[0]
    return users.select("user_id", F.col("found")[0].alias("n_titles"), F.transform(words, share).alias("profile"))


def taste_segments(profiles: DataFrame, segments: int = 8) -> DataFrame:
    """Divide a stored table of user profiles into audiences of like taste: user_id, segment, n_titles, profile.

    Segments are numbered by falling size. With fewer distinct profiles than
    ``segments``, each distinct profile is a segment.
    """
    distinct = profiles.select("profile").distinct().limit(segments).count()
    if not distinct:
        return profiles.select("user_id", F.lit(1).alias("segment"), "n_titles", "profile")
    # The table may be one small file, but every pass over the users should keep all cores busy.
    spread = profiles.repartition(profiles.sparkSession.sparkContext.defaultParallelism, "user_id")
    points = spread.select("*", array_to_vector("profile").alias("features"))
    if distinct < segments:
        order = profiles.groupBy("profile").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "profile").collect()
        labelled = profiles.withColumn("cluster", F.array_position(F.array(*[F.array(*map(F.lit, r.profile)) for r in order]), F.col("profile")))
    else:
        model = KMeans(k=segments, seed=7, maxIter=200, tol=1e-7).fit(points)
        labelled = model.transform(points).withColumnRenamed("prediction", "cluster")
    sizes = {r.cluster: r["count"] for r in labelled.groupBy("cluster").count().collect()}
    ranked = sorted(sizes, key=lambda c: (-sizes[c], c))
    number = F.array_position(F.array(*map(F.lit, ranked)), F.col("cluster").cast("int")).cast("int")
    return labelled.select("user_id", number.alias("segment"), "n_titles", "profile")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Users and mean profile of each segment."""
    shares = segments.select("segment", F.posexplode("profile").alias("tag", "share")).groupBy("segment", "tag").agg(F.avg("share").alias("share"), F.count("*").alias("n_users"))
    return shares.groupBy("segment").agg(F.max("n_users").alias("n_users"), F.array_sort(F.collect_list(F.struct("tag", "share"))).alias("s")).select(
        "segment", "n_users", F.col("s.share").alias("profile"))
