"""Schema-enforced readers of the landing tables.

Reading with an explicit schema avoids inference, binds Parquet columns by name
(so file column order does not matter) and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text columns of a catalogue crawl, in the crawler's order.
TITLE_TEXT_COLUMNS = (
    "anime_id", "name", "score", "genres", "english_name", "japanese_name", "media_type", "episodes",
    "aired", "premiered", "producers", "licensors", "studios", "source", "duration", "rating",
    "ranked", "popularity", "members", "favorites", "watching", "completed", "on_hold", "dropped",
    "plan_to_watch", "score_1", "score_2", "score_3", "score_4", "score_5", "score_6", "score_7",
    "score_8", "score_9", "score_10",
)

TITLE_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TITLE_TEXT_COLUMNS]
    + [T.StructField("drop_file", T.StringType()), T.StructField("crawled_at", T.TimestampType())]
)

TITLE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LIST_ENTRY_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("anime_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("episodes_seen", T.IntegerType()),
    T.StructField("client", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TITLE_RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("anime_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_title_rows(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue crawl rows, every field as text plus ``drop_file`` and ``crawled_at``."""
    return spark.read.schema(TITLE_ROW_SCHEMA).parquet(path)


def read_title_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of exported catalogue CSV files."""
    return spark.read.schema(TITLE_LINE_SCHEMA).parquet(path)


def read_list_entries(spark: SparkSession, path: str) -> DataFrame:
    """The watch-list update feed."""
    return spark.read.schema(LIST_ENTRY_SCHEMA).parquet(path)


def read_title_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating histories taken over from a partner site."""
    return spark.read.schema(TITLE_RATING_SCHEMA).parquet(path)
