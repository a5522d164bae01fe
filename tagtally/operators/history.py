"""How each title changes between crawls, and what held at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.histogram import vote_total
from tagtally.functions.parse import utc_date
from tagtally.functions.status import clean_score
from tagtally.operators.sequence import with_previous


def title_score_history(crawls: DataFrame) -> DataFrame:
    """Per title: crawl count, first and last crawl, their scores and the
    growth of completions. Two-phase aggregates, no per-title sort."""
    packed = F.struct("crawled_at", "drop_file", F.col("score").cast("double").alias("score"), "completed")
    agg = crawls.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_crawls"), F.min(packed).alias("f"),
                                        F.max(packed).alias("l"))
    return agg.select("item_id", "n_crawls", F.col("f.crawled_at").alias("first_crawled_at"),
                      F.col("l.crawled_at").alias("last_crawled_at"), F.col("f.score").alias("first_score"),
                      F.col("l.score").alias("last_score"),
                      (F.col("l.completed") - F.col("f.completed")).alias("completed_growth"))


def title_changes_between_crawls(crawls: DataFrame) -> DataFrame:
    """One row per crawl after a title's first: differences to the preceding
    crawl in score, completions, drops and total votes."""
    rows = crawls.select("item_id", "crawled_at", "drop_file", "score", "completed", "dropped",
                         vote_total("votes").alias("n_votes"))
    seq = with_previous(rows, ["item_id"], ["crawled_at", "drop_file"],
                        ["score", "completed", "dropped", "n_votes"], utc_date("crawled_at"))
    return seq.filter(F.col("prev_crawled_at").isNotNull()).select(
        "item_id", "crawled_at", "prev_crawled_at",
        (F.col("score").cast("double") - F.col("prev_score").cast("double")).alias("score_change"),
        (F.col("completed") - F.col("prev_completed")).alias("completed_change"),
        (F.col("dropped") - F.col("prev_dropped")).alias("dropped_change"),
        (F.col("n_votes") - F.col("prev_n_votes")).alias("votes_change"))


VERSION_FIELDS = ("name", "source", "tags", "episodes")


def catalogue_history(crawls: DataFrame) -> DataFrame:
    """Every version of a title's name, source, tags and episodes with the span in which it held.

    A version is an unbroken run of crawls with equal fields; a value that
    returns later starts a new one. ``valid_to`` is the next version's start and
    NULL for the last. ``crawls`` is read twice and should be a stored table.

    Crawls are compared with their predecessor and counted within days, so a
    title crawled millions of times is spread over many tasks; only one row per
    title and day or version goes on.
    """
    fields = F.struct(*VERSION_FIELDS)
    once = crawls.groupBy("item_id", "crawled_at").agg(F.max_by(fields, "drop_file").alias("fields"))
    seen = with_previous(once, ["item_id"], ["crawled_at"], ["fields"], utc_date("crawled_at"))
    starts = F.col("prev_crawled_at").isNull() | ~F.col("fields").eqNullSafe(F.col("prev_fields"))
    day = utc_date("crawled_at")
    within = Window.partitionBy("item_id", "day").orderBy("crawled_at")
    runs = (seen.select("item_id", day.alias("day"), "crawled_at", F.when(starts, F.struct("crawled_at", "fields")).alias("start"))
            .withColumn("run", F.last(F.col("start.crawled_at"), ignorenulls=True).over(within))
            .groupBy("item_id", "day", "run").agg(F.count("*").alias("n"), F.max_by("start.fields", "start.crawled_at").alias("fields")))
    # Crawls before a day's first change belong to the last version of an earlier day.
    days = runs.groupBy("item_id", "day").agg(F.max("run").alias("last_run"), F.sum(F.when(F.col("run").isNull(), F.col("n"))).alias("n"))
    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("run", F.last("last_run", ignorenulls=True).over(earlier)).where("n IS NOT NULL")
    none = F.lit(None).cast(runs.schema["fields"].dataType)
    versions = runs.where("run IS NOT NULL").select("item_id", "run", "n", F.struct("fields").alias("v")).unionByName(
        carried.select("item_id", "run", "n", F.when(F.lit(False), F.struct(none.alias("fields"))).alias("v"))) \
        .groupBy("item_id", "run").agg(F.sum("n").alias("n_crawls"), F.first("v", ignorenulls=True).alias("v"))
    ahead = with_previous(versions.withColumn("back", -F.unix_micros("run")), ["item_id"], ["back"], ["run"],
                          F.floor(F.col("back") / 86_400_000_000))
    return ahead.select("item_id", F.col("run").alias("valid_from"), F.col("prev_run").alias("valid_to"),
                        *[F.col(f"v.fields.{c}").alias(c) for c in VERSION_FIELDS], "n_crawls")


def ratings_as_of(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Each rating with the version of its title that held at ``rated_at``; older ratings take the first version.

    Ratings and versions are put in one order per title and day, where each rating
    takes the last version before it. The version at the start of a day comes from a
    table of one row per title and day. No title's ratings meet in one task, and no
    rating is compared with versions that don't hold.
    """
    version = F.struct("valid_from", *VERSION_FIELDS)
    facts = history.select(F.col("item_id").alias("anime_id"), F.col("valid_from").alias("at"), version.alias("version"))
    asked = ratings.dropDuplicates(["user_id", "anime_id", "rated_at", "score"]).select(
        "anime_id", F.col("rated_at").alias("at"), F.struct("user_id", clean_score("score").alias("score")).alias("rating"))
    rows = facts.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_date("at"))
    within = Window.partitionBy("anime_id", "day").orderBy("at", F.col("rating").isNotNull())
    # Equal times: the version comes first, so it already holds for the rating.
    placed = rows.withColumn("held", F.last("version", ignorenulls=True).over(
        within.rowsBetween(Window.unboundedPreceding, 0))).where("rating IS NOT NULL")
    days = rows.groupBy("anime_id", "day").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("at"))).alias("latest"),
                                               F.min_by("version", F.when(F.col("version").isNotNull(), F.col("at"))).alias("earliest"))
    by_day = Window.partitionBy("anime_id").orderBy("day")
    opening = days.select("anime_id", "day",
                          F.last("latest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                          F.first("earliest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("oldest"))
    joined = placed.join(opening, ["anime_id", "day"]).withColumn("v", F.coalesce("held", "before", "oldest"))
    return joined.select("rating.user_id", "anime_id", F.col("at").alias("rated_at"), "rating.score", *[f"v.{c}" for c in VERSION_FIELDS],
                         "v.valid_from", F.coalesce(F.col("v.valid_from") <= F.col("at"), F.lit(False)).alias("known_then"))
