"""Loading catalogue CSV files with Spark's CSV reader.

Quoted fields may hold commas, doubled quotes and line breaks. Every column is
read as text and bound by the name in its own file's header, so files may differ
in column order and optional columns; repeated header rows inside a file are
dropped.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.catalogue import drop_header_rows, parse_catalogue

# Header names of the common catalogue export layout (MAL_ID, Name, Score-1 ...), by canonical field.
EXPORT_BINDING = {
    "item_id": "MAL_ID", "name": "Name", "score": "Score", "tags": "Genres", "episodes": "Episodes",
    "source": "Source", "watching": "Watching", "completed": "Completed", "on_hold": "On-Hold",
    "dropped": "Dropped", "plan_to_watch": "Plan to Watch",
    **{f"vote_{i}": f"Score-{i}" for i in range(1, 11)},
}


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path`` grouped by their first line. One short row per
    file reaches the driver, as in Spark's own file listing."""
    first_blocks = spark.read.text(path).where("_metadata.file_block_start = 0")
    lines = first_blocks.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [[unquote(f) for f in g.files] for g in groups]


def read_csv_text(spark: SparkSession, path: str | list[str], mode: str = "PERMISSIVE", multi_line: bool = True) -> DataFrame:
    """All columns of CSV files with one common header as strings, header names as column names."""
    return (spark.read.option("header", True).option("escape", '"').option("mode", mode)
            .option("multiLine", multi_line).option("inferSchema", False).csv(path))


def ingest_csv_catalogue(spark: SparkSession, path: str, binding: dict | None = None,
                         mode: str = "PERMISSIVE", multi_line: bool = True) -> DataFrame:
    """Typed catalogue rows from CSV files (``binding`` maps canonical fields to
    header names; the common export layout by default). With ``multi_line``
    a quoted field may hold line breaks; without it every physical line is one
    record, so an unclosed quote cannot swallow the lines after it."""
    b = dict(EXPORT_BINDING)
    b.update(binding or {})
    tables = [read_csv_text(spark, files, mode, multi_line) for files in files_by_header(spark, path) or [path]]
    return reduce(DataFrame.unionByName, [parse_catalogue(drop_header_rows(t, b["item_id"]), b, keep=()) for t in tables])
