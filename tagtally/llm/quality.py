"""Judging documents by their own text and by the sites they come from.

A logistic model over simple text measures gives each document its own
evidence. Sites tell something too, but many have few documents. So a
hierarchy of beta priors shrinks each site's rate of good documents towards
the whole corpus, and each section's rate towards its site's, the more so the
fewer documents there are. The posterior combines both.
"""

from __future__ import annotations

from operator import eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("upper", "digits", "marks", "bars", "bangs", "repeats", "word_length", "short")
LETTERS_UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = b"#$%&*@^~<>{}[]\\_="


def measure(text: bytes) -> list[float]:
    """Shares of the text's bytes or words that say how it is written; all 0 for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(text)
    count = lambda chars: size - len(text.translate(None, chars))
    return [count(LETTERS_UPPER) / size, count(DIGITS) / size, min(1.0, count(MARKS) / n), min(1.0, text.count(b"|") / n),
            min(1.0, text.count(b"!") / n), sum(map(eq, words, words[1:])) / n, min(size / n, 40) / 10, 1 / (1 + n / 10)]


def _measure(batches):
    for batch in batches:
        rows = [measure(text.as_py()) for text in batch.column("_text")]
        kept = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in kept] + [pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [[]] * len(MEASURES))],
            [batch.schema.names[i] for i in kept] + list(MEASURES))


def rate_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, strength: float = 20.0,
                   max_labelled: int = 200_000) -> DataFrame:
    """Probability that each document is good: doc_id, evidence, host_rate, path_rate, quality.

    ``labels`` has doc_id and quality (1 good, 0 bad); the model is fitted on a
    random sample of about ``max_labelled`` labelled documents, on all if there are
    fewer. ``evidence`` is the model's own probability. A host's rate is the mean
    evidence of its documents plus ``strength`` imagined documents at the corpus
    rate; a path's rate leans on its host's the same way. ``quality`` shifts the
    evidence's log odds by those of the path against the corpus.

    A null text counts as empty, and null hosts and paths form groups of their own.
    Without labels of both kinds, the evidence is 0.5 for all. Repeated doc_ids keep
    a row each.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    measured = docs.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                           F.coalesce(path.cast("string"), F.lit("")).alias("path"),
                           F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text")).mapInArrow(
        _measure, f"doc_id {id_type}, host string, path string, " + ", ".join(f"{m} double" for m in MEASURES)).checkpoint()
    known = measured.join(labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label")),
                          F.col("doc_id") == F.col("_id")).select("label", *MEASURES)
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        scored = measured.select("doc_id", "host", "path", F.lit(0.5).alias("evidence"))
    else:
        share = min(1.0, max_labelled / sum(counts.values()))
        sample = known.sample(share, seed=1) if share < 1 else known
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(
            VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(sample.coalesce(1)))
        # Written out as a column: a fitted model holds its session and can't go into tasks once a query was observed.
        odds = sum((F.col(m) * float(w) for m, w in zip(MEASURES, model.coefficients)), F.lit(float(model.intercept)))
        scored = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-odds))).alias("evidence"))
    sums = scored.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")).checkpoint()
    whole = sums.agg(F.sum("good"), F.sum("n")).first()
    rate = min(max((whole[0] or 0.0) / (whole[1] or 1), 1e-3), 1 - 1e-3)
    hosts = sums.groupBy("host").agg(((F.sum("good") + strength * rate) / (F.sum("n") + strength)).alias("host_rate"))
    sites = sums.join(hosts, "host").select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "host_rate",
        ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate")).checkpoint()
    logit = lambda p: F.log(p / (1 - p))
    sure = F.least(F.greatest("evidence", F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = logit(sure) + logit(F.col("path_rate")) - logit(F.lit(rate))
    return scored.join(sites, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))).select(
        "doc_id", "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("quality"))
