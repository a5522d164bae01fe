"""Runnable corpus jobs of (session, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import (byte_model, language, length_buckets, near_duplicates, phrase_index, pivot_search, quality, secrets,
                          sharding, suffix_dedup, toxicity)
from tagtally.session import checkpoint_root
from tagtally.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # where the session has no shared folder yet, a local one gets a temporary one
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """Deals documents into folds by a checksum of doc_id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 200-byte strings that also start elsewhere."""
    cut = suffix_dedup.remove_repeats(_read(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a byte model, with a fifth of them held out of learning."""
    scored = byte_model.score_texts(_read(spark, folder, "documents"), _fold(5) != 1)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes that keep copies together."""
    shards = sharding.shard_documents(_read(spark, folder, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from its text and its source."""
    return quality.rate_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"), F.col("source"), F.col("lang"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.when(pivot_search.usable("embedding"), steps).alias("vector"))
    return pivot_search.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in length-bucketed batches."""
    return length_buckets.pack_documents(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word passages of benchmark items, and of which ones.

    near_items also has the items whose passages have other words put in between or their words reordered.
    """
    found = phrase_index.find_phrases(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), reach=20)
    hit = phrase_index.words_covered("spans")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "near_items")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and how many look live because only their owner has them.

    The source is the owner. Documents name no repository, so each distinct text is one.
    """
    found = secrets.scan_secrets(_read(spark, folder, "documents"), F.col("source"), F.md5(F.col("text").cast("binary")))
    spans = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"), "n_live")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), shingle_words=2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels."""
    held_out = _fold(4) == 2
    docs = _read(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, _read(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them."""
    held_out = _fold(4) == 2
    found = language.identify_languages(_read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
