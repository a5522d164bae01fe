"""Turning a raw document table into packed training batches.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of ``documents``; the last returns the batches with
their bytes, which are all that training needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import length_buckets, near_duplicates, phrase_index, quality, secrets
from tagtally.plans.tables import publish
from tagtally.sources.tables import table_path


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``; those without one stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rated = quality.rate_documents(docs, labels, F.col("source"), F.col("lang"))
    return without(docs, rated.where("quality < 0.5"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of a document delivered twice.

    Documents that share a doc_id count as one; the row with the greatest text stays.
    """
    again = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    row = F.struct("text", *[c for c in docs.columns if c != "text"])
    first = docs.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("row")).select("row.*")
    once = without(docs, again).unionByName(first)
    return without(once, near_duplicates.near_duplicates(once).where("NOT kept"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words from a benchmark item, or are a shorter item as a whole.

    Passages with other words put in between or their words reordered count too.
    """
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = phrase_index.find_phrases(docs, items, reach=20, short_inside=False)
    return without(docs, found.where((F.size("items") > 0) | (F.size("near_items") > 0)))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials by a mark."""
    return secrets.mask_secrets(docs, secrets.scan_secrets(docs, F.col("source"), F.md5(F.col("text").cast("binary"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents' tokens into batches of similar lengths, each piece with its own bytes."""
    return length_buckets.pack_documents(docs, with_bytes=True)


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("benchmark", drop_benchmark),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each writing its result for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
