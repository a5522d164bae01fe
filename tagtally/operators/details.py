"""The descriptive catalogue fields beside those that reports use: air dates,
season, running time, companies and site counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.parse import NUMBER_TEXT, UNKNOWN, parse_id
from tagtally.operators.catalogue import drop_header_rows

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
SEASON = r"^(Winter|Spring|Summer|Fall) ([0-9]{4})$"
DAY = r"([A-Z][a-z]{2}) ([0-9]{1,2}), ([0-9]{4})"
AIRED = rf"^{DAY}(?: to {DAY})?$"
RUNNING_TIME = r"^(?=[0-9])(?:([0-9]+) hr\.)? ?(?:([0-9]+) min\.)?(?: per ep\.)?$"
# Company names are separated by a comma and a blank, but "Roka Co., Ltd." is one name.
COMPANY_SEPARATOR = r", (?!Ltd\.)"
DETAIL_TEXTS = ("media_type", "rating", "aired", "premiered", "duration", "producers", "licensors", "studios",
                "ranked", "popularity", "members", "favorites")


def known_text(c: str) -> Column:
    """The text without surrounding white space; NULL when it is empty or 'Unknown'."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(~text.isin("", UNKNOWN), text)


def _day(text: Column, first: int) -> Column:
    month, day, year = (F.regexp_extract(text, AIRED, first + i) for i in range(3))
    number = F.array_position(F.array(*map(F.lit, MONTHS)), month)
    return F.concat_ws("-", year, number.cast("string"), day).try_cast("date")


def parse_aired(c: str) -> tuple[Column, Column]:
    """First and last air date of 'Apr 3, 2011 to Sep 25, 2011'; a single date is both."""
    text = known_text(c)
    start, end = _day(text, 1), _day(text, 4)
    end = F.when(F.regexp_extract(text, AIRED, 4) == "", start).otherwise(end)
    whole = start.isNotNull() & end.isNotNull()
    return F.when(whole, start), F.when(whole, end)


def parse_season(c: str) -> tuple[Column, Column]:
    """Season and year of 'Spring 2011'."""
    text = known_text(c)
    return F.nullif(F.regexp_extract(text, SEASON, 1), F.lit("")), F.regexp_extract(text, SEASON, 2).try_cast("int")


def parse_minutes(c: str) -> Column:
    """Minutes of '1 hr. 30 min.', '2 hr.' or '24 min. per ep.'."""
    text = known_text(c)
    part = lambda i: F.coalesce(F.regexp_extract(text, RUNNING_TIME, i).try_cast("int"), F.lit(0))
    return F.when(text.rlike(RUNNING_TIME), 60 * part(1) + part(2))


def parse_companies(c: str) -> Column:
    """Company names in their order; an empty list when none is known."""
    return F.coalesce(F.split(known_text(c), COMPANY_SEPARATOR, -1), F.array().cast("array<string>"))


def parse_counter(c: str) -> Column:
    """A site counter such as '1234' or '1234.0', truncated; NULL when it is no number."""
    return F.regexp_extract(c, NUMBER_TEXT, 1).try_cast("decimal(38,9)").try_cast("bigint")


def catalogue_details(title_rows: DataFrame) -> DataFrame:
    """One row per title with its descriptive fields.

    A crawl may leave fields out, so each field is taken from the latest crawl
    that has a text for it, all in one two-phase aggregate per title.
    """
    rows = drop_header_rows(title_rows).withColumn("item_id", parse_id("anime_id")).where("item_id IS NOT NULL")
    latest = rows.groupBy("item_id").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("crawled_at", "drop_file", F.col(c).alias("text")))).alias(c) for c in DETAIL_TEXTS])
    texts = latest.select("item_id", *[F.col(f"{c}.text").alias(c) for c in DETAIL_TEXTS])
    aired_from, aired_to = parse_aired("aired")
    season, year = parse_season("premiered")
    return texts.select(
        "item_id", known_text("media_type").alias("media_type"), known_text("rating").alias("rating"),
        aired_from.alias("aired_from"), aired_to.alias("aired_to"), season.alias("season"), year.alias("premiere_year"),
        parse_minutes("duration").alias("minutes"), *[parse_companies(c).alias(c) for c in ("producers", "licensors", "studios")],
        *[parse_counter(c).alias(c) for c in ("ranked", "popularity", "members", "favorites")])
