"""Parsing of the catalogue's all-text fields into typed columns.

All rules are null-safe and never raise under ANSI mode: unparseable text becomes
NULL (scores, episodes, ids) or 0 (status and vote counts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed run of digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# An integer or decimal number such as 12, 12.0, .5 or -3.25, white space allowed.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
# Separator between tags in the genres field.
TAG_SEPARATOR = ", "
# What the source writes for a value it does not know.
UNKNOWN = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c) -> Column:
    """Integer id text as bigint; NULL when the text is not an integer."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("bigint")


def parse_episodes(c) -> Column:
    """Episode count: a signed run of digits as int, otherwise NULL ('12.0' is NULL)."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def parse_score(c, score_type: str = "decimal(4,2)") -> Column:
    """Mean score text as a two-decimal number; NULL for 'Unknown' or junk; '0' stays 0."""
    return F.regexp_extract(_col(c), NUMBER_TEXT, 1).try_cast(score_type)


def parse_count(c, default: int = 0) -> Column:
    """Counter text such as '1234' or '1234.0' as bigint truncated toward zero.

    Null, empty or unparseable text gives ``default``.
    """
    number = F.regexp_extract(_col(c), NUMBER_TEXT, 1).try_cast("decimal(38,9)")
    return F.coalesce(number.try_cast("bigint"), F.lit(default).cast("bigint"))


def split_tags(c, separator: str = TAG_SEPARATOR) -> Column:
    """Split the genres text at each separator, keeping every part exactly.

    Null or empty text gives an empty list; repeats, case and 'Unknown' are kept.
    """
    c = _col(c)
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(c, pattern, -1))


def display_text(c) -> Column:
    """Rewrite text for the compact console display of reports.

    ';' becomes '!', ',' becomes '/', and '"' is removed; all else is unchanged.
    """
    return F.translate(_col(c), ';,"', "!/")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
