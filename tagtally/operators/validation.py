"""Quality checks and audits of landed catalogue crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.parse import INTEGER_TEXT, NUMBER_TEXT, UNKNOWN, parse_id, utc_date
from tagtally.operators.catalogue import STATUS_COUNT_COLUMNS, VOTE_COLUMNS, drop_header_rows


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _is_number(c: str) -> Column:
    return F.col(c).rlike(NUMBER_TEXT)


def title_rows_validation(title_rows: DataFrame) -> DataFrame:
    """Crawl rows (headers dropped, repeats kept) failing any format check,
    with the failed checks in the order id, score, episodes, counts, votes, tags."""
    score_value = F.regexp_extract("score", NUMBER_TEXT, 1).try_cast("decimal(38,9)")
    score_ok = F.col("score").isNull() | (_trimmed("score") == UNKNOWN) | score_value.between(1, 10)
    episodes_ok = F.col("episodes").isNull() | (_trimmed("episodes") == UNKNOWN) | F.col("episodes").rlike(r"^\s*[0-9]+\s*$")
    counts_bad = F.lit(False)
    for c in STATUS_COUNT_COLUMNS:
        counts_bad = counts_bad | F.col(c).isNull() | ~_is_number(c)
    any_bad_vote, any_number, any_unknown = F.lit(False), F.lit(False), F.lit(False)
    for c in VOTE_COLUMNS:
        unknown = _trimmed(c) == UNKNOWN
        any_bad_vote = any_bad_vote | F.col(c).isNull() | ~(_is_number(c) | unknown)
        any_number = any_number | _is_number(c)
        any_unknown = any_unknown | unknown
    checks = [
        ("id", parse_id("anime_id").isNull()),
        ("score", ~score_ok),
        ("episodes", ~episodes_ok),
        ("counts", counts_bad),
        ("votes", any_bad_vote | (any_number & any_unknown)),
        ("tags", F.col("genres").isNull() | (F.col("genres") == "")),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in checks]))
    return (drop_header_rows(title_rows).select("anime_id", "drop_file", "crawled_at", failed.alias("checks"))
            .filter(F.size("checks") > 0))


def drop_file_audit(title_rows: DataFrame) -> DataFrame:
    """Per landed file: rows, header rows, repeated rows, late crawls and titles.

    Rows are first grouped by their keys and a digest of all columns, so that only
    these are shuffled; the per-file figures come from the groups' sizes."""
    is_header = F.col("anime_id").eqNullSafe(F.lit("anime_id"))
    digest = F.md5(F.to_json(F.struct(*title_rows.columns)).cast("binary"))  # JSON leaves nulls out, so they differ from empty texts
    counted = title_rows.groupBy("drop_file", "anime_id", "crawled_at", digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    drop_date = F.try_to_date(F.regexp_extract("drop_file", r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")
    late = ~is_header & (utc_date("crawled_at") < drop_date)
    return counted.groupBy("drop_file").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_header, F.col("_n"))), F.lit(0)).alias("header_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeat_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("late_rows"),
        F.count_distinct(F.when(~is_header, F.col("anime_id"))).alias("n_titles"),
    ).select("drop_file", drop_date.alias("drop_date"),
             "n_rows", "header_rows", "repeat_rows", "late_rows", "n_titles")
