"""Watch-list state and everything derived from it.

The feed delivers updates at least once and out of order. The current state of
a (user, title) entry is the update with the greatest ``updated_at``, ties by
greatest ``update_id``; arrival time plays no part, so late rows and
redeliveries cannot change the result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.histogram import median_slot
from tagtally.functions.parse import UNKNOWN, utc_date, utc_month
from tagtally.functions.status import STATUSES, clean_score, is_canonical_status, normalize_status
from tagtally.operators.catalogue import latest_per_key
from tagtally.operators.sequence import with_previous

STATE_COLUMNS = ("user_id", "anime_id", "update_id", "status", "score", "episodes_seen", "updated_at")
STATUS_COLUMNS = {"Watching": "watching", "Completed": "completed", "On-Hold": "on_hold",
                  "Dropped": "dropped", "Plan to Watch": "plan_to_watch"}


def timestamp_utc(value: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def clean_updates(feed: DataFrame) -> DataFrame:
    """Feed rows with normalised status and cleaned score."""
    return feed.select("update_id", "user_id", "anime_id", normalize_status("status").alias("status"),
                       clean_score("score").alias("score"), "episodes_seen", "updated_at")


def distinct_updates(feed: DataFrame) -> DataFrame:
    """One row per update_id. Deliveries of one update normally carry the same
    content; if copies disagree, the greatest (updated_at, user, title,
    status, score, episodes) wins, so the choice never depends on arrival."""
    return latest_per_key(clean_updates(feed), ["update_id"],
                          ["updated_at", "user_id", "anime_id", "status", "score", "episodes_seen"]) \
        .select("update_id", "user_id", "anime_id", "status", "score", "episodes_seen", "updated_at")


def list_state(feed: DataFrame) -> DataFrame:
    """Current entry per (user_id, anime_id)."""
    latest = latest_per_key(clean_updates(feed), ["user_id", "anime_id"], ["updated_at", "update_id"])
    return latest.select(*STATE_COLUMNS)


def upsert_list_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge cleaned updates into a stored state; older updates never win."""
    rows = state.select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS))
    return latest_per_key(rows, ["user_id", "anime_id"], ["updated_at", "update_id"]).select(*STATE_COLUMNS)


def list_state_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """The state built only from rows received before ``as_of``; the filter is
    pushed into the scan."""
    return list_state(feed.filter(F.col("received_at") < timestamp_utc(as_of)))


def _status_counts() -> list[Column]:
    status = F.col("status")
    return [F.count(F.when(status == s, 1)).alias(c) for s, c in STATUS_COLUMNS.items()]


def list_counts_by_title(state: DataFrame) -> DataFrame:
    """Per title: entries, entries per status, vote histogram of scores 1-10,
    scored entries and their mean."""
    return state.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_entries"), *_status_counts(),
        F.array(*[F.count(F.when(F.col("score") == s, 1)) for s in range(1, 11)]).alias("votes"),
        F.count("score").alias("n_scored"),
        F.try_divide(F.sum("score").cast("double"), F.count("score")).alias("mean_score"))


def list_profile_by_title(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Median vote slot and retention score from list counts, with names."""
    names = catalogue.select(F.col("item_id").alias("anime_id"), "name")
    median = median_slot("votes")
    pos = F.col("watching") + F.col("completed") + F.col("on_hold") + F.col("plan_to_watch")
    return counts.join(names, "anime_id", "left").select(
        "anime_id", "name", "n_entries", median.alias("median"),
        F.try_divide(median.cast("double") * pos, pos + F.col("dropped")).alias("retention_score"))


def user_list_summary(state: DataFrame) -> DataFrame:
    """Per user: list size, completions, drops, scoring and activity span."""
    return state.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("status") == "Completed", 1)).alias("n_completed"),
        F.count(F.when(F.col("status") == "Dropped", 1)).alias("n_dropped"),
        F.count("score").alias("n_scored"),
        F.try_divide(F.sum("score").cast("double"), F.count("score")).alias("mean_score"),
        F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at"))


def title_tag_sets(catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Each title's tags as a set without ``unknown``."""
    return catalogue.select(F.col("item_id").alias("anime_id"),
                            F.array_distinct(F.filter("tags", lambda t: t != unknown)).alias("tag_set"))


def user_tag_affinity(state: DataFrame, catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Per (user, tag): titles on the list carrying the tag, completions and
    mean score. The join happens per title before the tag explode."""
    rows = (state.select("user_id", "anime_id", "status", "score")
            .join(title_tag_sets(catalogue, unknown), "anime_id")
            .select("user_id", F.explode("tag_set").alias("tag"), "status", "score"))
    return rows.groupBy("user_id", "tag").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count(F.when(F.col("status") == "Completed", 1)).alias("n_completed"),
        F.try_divide(F.sum("score").cast("double"), F.count("score")).alias("mean_score"))


def list_tag_stats(counts: DataFrame, catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Tag statistics from list counts: titles, entries, completions, drops and
    the mean user score pooled over the tag's titles."""
    score_sum = F.aggregate(F.transform("votes", lambda v, i: v * (i + 1)), F.lit(0).cast("bigint"),
                            lambda a, x: a + x)
    rows = (counts.select("anime_id", "n_entries", "completed", "dropped", "n_scored",
                          score_sum.alias("score_sum"))
            .join(title_tag_sets(catalogue, unknown), "anime_id")
            .select(F.explode("tag_set").alias("tag"), "n_entries", "completed", "dropped", "n_scored",
                    "score_sum"))
    agg = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("n_entries").alias("n_entries"),
        F.sum("completed").alias("completed"), F.sum("dropped").alias("dropped"),
        F.sum("score_sum").alias("_s"), F.sum("n_scored").alias("_n"))
    return agg.select("tag", "n_titles", "n_entries", "completed", "dropped",
                      F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("mean_score"))


def list_vs_catalogue_reconciliation(catalogue: DataFrame, counts: DataFrame) -> DataFrame:
    """Catalogue counts minus counts rebuilt from watch lists, per title in both."""
    cat = catalogue.select("item_id", *[F.col(c).alias("c_" + c) for c in STATUS_COLUMNS.values()],
                           F.aggregate("votes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("c_votes"))
    lst = counts.select(F.col("anime_id").alias("item_id"), *STATUS_COLUMNS.values(), "n_scored")
    joined = cat.join(lst, "item_id")
    return joined.select("item_id", *[(F.col("c_" + c) - F.col(c)).alias(c + "_diff") for c in STATUS_COLUMNS.values()],
                         (F.col("c_votes") - F.col("n_scored")).alias("votes_diff"))


def episode_progress_anomalies(state: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Entries with a negative watched count or one above the title's known
    episode count."""
    eps = catalogue.select(F.col("item_id").alias("anime_id"), "episodes")
    joined = state.select("user_id", "anime_id", "episodes_seen").join(eps, "anime_id", "left")
    bad = (F.col("episodes_seen") < 0) | (F.col("episodes").isNotNull() & (F.col("episodes_seen") > F.col("episodes")))
    return joined.filter(bad).select("user_id", "anime_id", "episodes_seen", "episodes")


def orphan_list_titles(feed: DataFrame, crawls: DataFrame) -> DataFrame:
    """Feed titles without any crawl. The feed is aggregated per title first
    (map-side partial aggregation absorbs hot titles), then anti-joined."""
    per_title = feed.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count_distinct("user_id").alias("n_users"))
    known = crawls.filter(F.col("item_id").isNotNull()).select(F.col("item_id").alias("anime_id")).distinct()
    return per_title.join(known, "anime_id", "left_anti")


def duplicate_update_report(feed: DataFrame) -> DataFrame:
    """Updates delivered more than once, with their delivery span and whether
    all copies agree on content."""
    content = F.struct(*[F.col(c) for c in feed.columns if c != "received_at"])
    agg = feed.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("received_at").alias("distinct_received"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return agg.filter(F.col("deliveries") > 1).select(
        "update_id", "deliveries", "distinct_received", "first_received_at", "last_received_at",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def list_entries_validation(feed: DataFrame) -> DataFrame:
    """Rows breaking the feed's format or clock rules, with the failed checks
    in a fixed order."""
    norm = normalize_status("status")
    checks = [
        ("status", norm.isNull()),
        ("status_form", norm.isNotNull() & ~is_canonical_status("status")),
        ("score", F.col("score").isNotNull() & ~F.col("score").between(1, 10)),
        ("episodes", F.col("episodes_seen").isNull() | (F.col("episodes_seen") < 0)),
        ("clock", F.col("received_at") < F.col("updated_at")),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (feed.select("update_id", "received_at", failed.alias("checks"))
            .filter(F.size("checks") > 0))


def monthly_title_activity(feed: DataFrame) -> DataFrame:
    """Per (title, month): updates, distinct active users and completions."""
    updates = distinct_updates(feed)
    return updates.groupBy("anime_id", utc_month("updated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_distinct("user_id").alias("n_users"),
        F.count(F.when(F.col("status") == "Completed", 1)).alias("n_completed"))


def status_transitions(feed: DataFrame) -> DataFrame:
    """Counts of consecutive status steps within each (user, title) history."""
    updates = distinct_updates(feed).select("user_id", "anime_id", "updated_at", "update_id", "status")
    seq = with_previous(updates, ["user_id", "anime_id"], ["updated_at", "update_id"], ["status"],
                        utc_date("updated_at"))
    steps = seq.filter(F.col("prev_update_id").isNotNull())
    return steps.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")) \
        .agg(F.count(F.lit(1)).alias("n_transitions"))


def monthly_status_snapshots(feed: DataFrame, first_month: str = "2021-01-01",
                             last_month: str = "2024-12-01") -> DataFrame:
    """Status counts of every title at each month end from ``first_month`` to
    ``last_month``.

    Each entry is reduced to its last update per month; the change from the
    previous month's state becomes +1/-1 deltas per (title, month, status), and
    running sums over them give the snapshots, each repeated until the title's
    next change. Work grows with the number of changes, not with entries times
    months, and the feed is read once.
    """
    first, last = F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))
    updates = clean_updates(feed).withColumn("month", F.greatest(utc_month("updated_at"), first)) \
        .filter(F.col("month") <= last)
    monthly = latest_per_key(updates.select("user_id", "anime_id", "month", "updated_at", "update_id", "status"),
                             ["user_id", "anime_id", "month"], ["updated_at", "update_id"])
    w = Window.partitionBy("user_id", "anime_id").orderBy("month")
    monthly = monthly.select("anime_id", "month", "status",
                             F.lag("status").over(w).alias("prev_status"),
                             (F.row_number().over(w) == 1).alias("is_new"))
    s_old, s_new = F.col("prev_status"), F.col("status")
    delta = F.array(
        F.struct(F.lit("_entries").alias("k"), F.when(F.col("is_new"), 1).otherwise(0).alias("d")),
        F.struct(F.coalesce(s_new, F.lit("_none")).alias("k"), F.lit(1).alias("d")),
        F.struct(F.when(F.col("is_new"), F.lit("_skip")).otherwise(F.coalesce(s_old, F.lit("_none"))).alias("k"),
                 F.lit(-1).alias("d")))
    deltas = (monthly.select("anime_id", "month", F.explode(delta).alias("x"))
              .filter(F.col("x.k") != "_skip")
              .groupBy("anime_id", "month").agg(
                  F.sum(F.when(F.col("x.k") == "_entries", F.col("x.d"))).alias("d_entries"),
                  *[F.sum(F.when(F.col("x.k") == s, F.col("x.d"))).alias("d_" + c) for s, c in STATUS_COLUMNS.items()]))
    by_month = Window.partitionBy("anime_id").orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    cols = [("d_entries", "n_entries")] + [("d_" + c, c) for c in STATUS_COLUMNS.values()]
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    changed = deltas.select("anime_id", F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
                            *[F.coalesce(F.sum(d).over(running), F.lit(0)).cast("bigint").alias(o) for d, o in cols])
    return changed.select(F.explode("months").alias("month"), "anime_id", *[o for _, o in cols])


def monthly_tag_activity(feed: DataFrame, catalogue: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Per (tag, month): updates on titles carrying the tag, distinct active
    users and completions, over distinct updates and each title's tag set.

    Updates are first reduced to (title, month, user) counts, so a user's many
    updates of one title cross the join once; the join to the per-title tag
    sets is left to adaptive execution (broadcast when small, skew-split
    otherwise)."""
    updates = distinct_updates(feed)
    per_user = updates.groupBy("anime_id", utc_month("updated_at").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "Completed", 1)).alias("c"))
    rows = per_user.join(title_tag_sets(catalogue, unknown), "anime_id") \
        .select(F.explode("tag_set").alias("tag"), "month", "user_id", "n", "c")
    return rows.groupBy("tag", "month").agg(F.sum("n").alias("n_updates"), F.count_distinct("user_id").alias("n_users"),
                                            F.sum("c").alias("n_completed"))
