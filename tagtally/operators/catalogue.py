"""From raw crawl rows to the typed catalogue and the current catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.parse import (parse_count, parse_episodes, parse_id, parse_score,
                                      split_tags, display_text)

STATUS_COUNT_COLUMNS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
VOTE_COLUMNS = tuple(f"score_{i}" for i in range(1, 11))

# Canonical catalogue columns, in output order.
CATALOGUE_COLUMNS = ("item_id", "name", "score", "tags", "episodes", "source", *STATUS_COUNT_COLUMNS,
                     "votes", "drop_file", "crawled_at")

# Canonical field -> source column of the crawl table.
DEFAULT_BINDING = {
    "item_id": "anime_id", "name": "name", "score": "score", "tags": "genres",
    "episodes": "episodes", "source": "source", "watching": "watching", "completed": "completed",
    "on_hold": "on_hold", "dropped": "dropped", "plan_to_watch": "plan_to_watch",
    **{f"vote_{i}": f"score_{i}" for i in range(1, 11)},
}


def drop_header_rows(rows: DataFrame, first_column: str = "anime_id") -> DataFrame:
    """Remove every repeated header row: rows whose first field holds the
    first column's own name."""
    return rows.filter(~F.col(first_column).eqNullSafe(F.lit(first_column)))


def parse_catalogue(rows: DataFrame, binding: Mapping[str, str] | None = None,
                    keep: tuple[str, ...] = ("drop_file", "crawled_at"),
                    score_type: str = "decimal(4,2)") -> DataFrame:
    """Type one crawl row per input row.

    ``binding`` maps canonical fields to source column names; a field bound to
    a missing column is read as NULL text. Columns in ``keep`` are copied.
    """
    b = dict(DEFAULT_BINDING)
    b.update(binding or {})
    present = set(rows.columns)

    def text(field: str):
        name = b[field]
        return F.col(name) if name in present else F.lit(None).cast("string")

    out = [
        parse_id(text("item_id")).alias("item_id"),
        text("name").alias("name"),
        parse_score(text("score"), score_type).alias("score"),
        split_tags(text("tags")).alias("tags"),
        parse_episodes(text("episodes")).alias("episodes"),
        text("source").alias("source"),
        *[parse_count(text(c)).alias(c) for c in STATUS_COUNT_COLUMNS],
        F.array(*[parse_count(text(f"vote_{i}")) for i in range(1, 11)]).alias("votes"),
    ]
    return rows.select(*out, *[F.col(c) for c in keep if c in present])


def ingest_catalogue(title_rows: DataFrame, binding: Mapping[str, str] | None = None) -> DataFrame:
    """Typed catalogue, one row per crawl, repeated header rows dropped and
    repeats kept."""
    first = (binding or {}).get("item_id", DEFAULT_BINDING["item_id"])
    return parse_catalogue(drop_header_rows(title_rows, first), binding)


def distinct_crawls(catalogue: DataFrame) -> DataFrame:
    """Crawls with a usable id, exact repeats removed."""
    return catalogue.filter(F.col("item_id").isNotNull()).dropDuplicates()


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, later
    columns breaking ties; remaining ties go to the greatest whole row.

    Runs as a two-phase aggregate, so a key crawled a million times is reduced
    on the map side before the shuffle.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (rows.groupBy(*key).agg(F.max(packed).alias("_latest"))
            .select(*key, *[F.col("_latest")[c].alias(c) for c in order + rest]))


def current_catalogue(catalogue: DataFrame) -> DataFrame:
    """The latest crawl of each title: greatest ``crawled_at``, then greatest
    ``drop_file``. Independent of arrival order and idempotent.

    Each column is taken with its own ``max_by`` on (crawled_at, drop_file),
    so Catalyst drops the aggregates a query does not use and the scan reads
    only the columns that query needs. Crawls of a title that share
    (crawled_at, drop_file) are copies, so every column comes from the same
    crawl. The aggregate is two-phase: a title crawled a million times is
    reduced on the map side before the shuffle.
    """
    order = F.struct("crawled_at", "drop_file")
    rest = [c for c in CATALOGUE_COLUMNS if c not in ("item_id", "crawled_at", "drop_file")]
    latest = (catalogue.filter(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(*[F.max_by(c, order).alias(c) for c in rest], F.max(order).alias("_order")))
    return latest.select("item_id", *rest, F.col("_order.drop_file").alias("drop_file"),
                         F.col("_order.crawled_at").alias("crawled_at"))


def upsert_catalogue(current: DataFrame, drop: DataFrame) -> DataFrame:
    """Merge a drop of typed crawls into a current catalogue. A newer crawl
    wins; an older or repeated one changes nothing."""
    return current_catalogue(current.select(*CATALOGUE_COLUMNS).unionByName(drop.select(*CATALOGUE_COLUMNS)))


def display_names(title_rows: DataFrame) -> DataFrame:
    """Names and genres rewritten for the compact console display, over
    de-duplicated crawl rows without headers."""
    rows = drop_header_rows(title_rows).dropDuplicates()
    return rows.select("anime_id", "crawled_at", display_text("name").alias("name"),
                       display_text("genres").alias("genres"))
