"""Telling a text's language by the nearest of several centroids per language.

A text becomes a vector of its letter pairs and triples, weighted by how few
documents have them and scaled to length one. The documents of each language
fall into a few clusters, since prose, lists and shouted lines differ; a text
has the language of the cluster whose centroid has the largest cosine with it.
Texts further away than nearly all that the centroid was learnt from are rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = 8192  # hashed letter pairs and triples
BATCH = 256


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str) -> np.ndarray:
    """How often a text has each pair and triple of letters; all between two words counts as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = (pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]) * np.uint32(0xC2B2AE35)
    spread = np.concatenate((pairs * np.uint32(0x27D4EB2F), triples))
    return np.bincount(spread >> np.uint32(19), minlength=GRAMS)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rows of counts as vectors of length one; rows without grams stay 0."""
    vectors = np.sqrt(counts).astype(np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length one, and how near nearly all their vectors are.

    The first centroid is the mean; each further one starts at the vector furthest from those before.
    """
    centroids = weigh(vectors.mean(0, keepdims=True) ** 2, np.float32(1))
    while len(centroids) < k:
        near = (vectors @ centroids.T).max(1)
        if near.min() > 0.999:
            break
        centroids = np.vstack((centroids, vectors[near.argmin()]))
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        kept = [vectors[own == c].mean(0) for c in range(len(centroids)) if (own == c).any()]
        centroids = np.array([m / max(np.linalg.norm(m), 1e-9) for m in kept], np.float32)
    near = vectors @ centroids.T
    own, best = near.argmax(1), near.max(1)
    return centroids, np.array([np.quantile(best[own == c], 0.01) if (own == c).any() else 1.0 for c in range(len(centroids))])


def _document_counts(batches):
    seen = np.zeros(GRAMS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            seen += gram_counts(text.as_py()) > 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS)), pa.array(seen)], ["gram", "n"])


def _vectors(rarity: np.ndarray):
    def run(batches):
        for batch in batches:
            for part in map(batch.slice, range(0, batch.num_rows, BATCH), [BATCH] * batch.num_rows):
                made = weigh(np.array([gram_counts(t.as_py()) for t in part.column("text")]), rarity)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([v.tobytes() for v in made], pa.binary())], ["lang", "vector"])
    return run


def _clusters(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.frombuffer(b"".join(rows["vector"].sort_values()), np.float32).reshape(-1, GRAMS)
        centroids, limits = cluster(vectors, k)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in centroids], "limit": limits})
    return run


def _nearest(rarity: np.ndarray, langs: list[str], centroids: np.ndarray, limits: np.ndarray):
    def run(batches):
        for batch in batches:
            for part in map(batch.slice, range(0, batch.num_rows, BATCH), [BATCH] * batch.num_rows):
                near = weigh(np.array([gram_counts(t.as_py()) for t in part.column("_text")]), rarity) @ centroids.T
                best = near.argmax(1)
                score = near[np.arange(len(best)), best].clip(0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([langs[i] for i in best], pa.string()), pa.array(score), pa.array(score < limits[best])],
                    ["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, learn: Column, clusters: int = 4, max_learnt: int = 2000) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score, rejected.

    Languages are learnt from the rows where ``learn`` holds and text and lang
    aren't null: how many documents have a gram from all of them, the centroids from
    about ``max_learnt`` of each language, chosen by a hash of the text. ``score``
    is the cosine with the nearest centroid. ``rejected`` marks texts that are
    further from it than 99% of those it was learnt from; they keep the nearest
    language. Null texts, those without a letter, and all texts where there is
    nothing to learn from get ``und``, 0.0 and true. Repeated rows keep a row each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = docs.where(learn & has_letter & F.col("lang").isNotNull()).select(F.col("lang").cast("string").alias("lang"), "text")
    seen = {r.gram: r.n for r in known.select("text").mapInArrow(_document_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    und = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")]
    n_learnt = sizes.agg(F.sum("n")).first()[0]
    if not n_learnt:
        return docs.select("doc_id", *und)
    rarity = np.log((1 + n_learnt) / (1 + np.array([seen.get(g, 0) for g in range(GRAMS)]))).astype(np.float32) + np.float32(0.1)

    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    # One row per language is far less than the centroids that go to every task anyway.
    sample = known.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < max_learnt).select("lang", "text")
    found = (sample.mapInArrow(_vectors(rarity), "lang string, vector binary").groupBy("lang")
             .applyInPandas(_clusters(clusters), "lang string, centroid binary, limit double").orderBy("lang", "centroid").collect())
    if not found:
        return docs.select("doc_id", *und)
    centroids = np.array([np.frombuffer(r.centroid, np.float32) for r in found])
    nearest = _nearest(rarity, [r.lang for r in found], centroids, np.array([r.limit for r in found]))
    scored = docs.where(has_letter).select("doc_id", F.col("text").alias("_text")).mapInArrow(
        nearest, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
    return scored.unionByName(docs.where(~has_letter).select("doc_id", *und))
