"""Packing sequences into token-budget batches inside padding-optimal length buckets.

Every sequence of a batch is padded to its bucket's length. Dynamic programming
over the corpus-wide length histogram picks the bucket lengths that waste the
fewest padding tokens, and each bucket is then dealt into full batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.numbering import number_in_group
from tagtally.plans.tables import publish


def best_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = sorted(histogram)
    if not lengths:
        return []
    size = np.array(lengths, dtype=np.float64)
    count = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths])]).astype(np.float64)
    # cost[j]: padded tokens of the j shortest lengths. Real tokens are constant, so least padded is least padding.
    cost = np.concatenate([[0], size * count[1:]])
    choices = []
    for _ in range(min(buckets, len(lengths)) - 1):
        new, choice = cost.copy(), np.zeros(len(cost), dtype=np.int64)
        for j in range(1, len(cost)):
            options = cost[:j] + size[j - 1] * (count[j] - count[:j])
            choice[j] = options.argmin()
            new[j] = options[choice[j]]
        cost = new
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(lengths[j - 1])
        j = int(choice[j])
        if not j:
            return bounds[::-1]
    return [lengths[j - 1], *bounds[::-1]]


def pack_documents(docs: DataFrame, n_tokens: Column | None = None, max_length: int = 8192, buckets: int = 16,
                   batch_tokens: int = 262144, with_bytes: bool = False) -> DataFrame:
    """Assign every document's tokens to batches.

    ``n_tokens`` counts a document's tokens; by default its UTF-8 bytes and one
    end token, so a null or empty text is a single token. A document longer than
    ``max_length`` becomes several pieces that together cover it. Returns one row
    per piece: doc_id, piece (from 0), first_token, n_tokens, bucket_length,
    batch (numbered inside its bucket), row (inside its batch). A batch holds at
    most ``batch_tokens`` padded tokens, or one piece if even that is more. Only
    the histogram, of at most ``max_length`` counts, reaches the driver.

    ``with_bytes`` adds the column bytes, the piece's own part of the text in UTF-8,
    so that the batches can be read without the documents. The end token has no
    byte: a document's last piece has one byte less than tokens. Pieces may end
    inside a character. It needs the default ``n_tokens``.
    """
    if with_bytes and n_tokens is not None:
        raise ValueError("with_bytes needs tokens that are bytes")
    if n_tokens is None:
        n_tokens = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    last = F.greatest(F.ceil(F.col("_all") / max_length) - 1, F.lit(0)).cast("int")
    numbers = F.sequence(F.lit(0), last)
    counted = docs.select("doc_id", n_tokens.cast("long").alias("_all"), *(["text"] if with_bytes else []))
    if with_bytes:
        text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
        cut = F.transform(numbers, lambda i: F.struct(
            i.alias("piece"), F.substring(text, i * max_length + 1, F.lit(max_length)).alias("bytes")))
        cut = counted.select("doc_id", "_all", F.inline(cut))
    else:
        cut = counted.select("doc_id", "_all", F.explode(numbers).alias("piece"))
    pieces = (cut.withColumn("first_token", F.col("piece").cast("long") * max_length)
              .withColumn("n_tokens", F.least(F.col("_all") - F.col("first_token"), F.lit(max_length)))
              .drop("_all"))
    # As a table of columns, the pieces can be counted without reading their bytes.
    pieces = publish(docs.sparkSession, pieces, "pieces") if with_bytes else pieces.checkpoint()
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    bounds = best_bounds(histogram, buckets) or [1]
    lengths = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucketed = pieces.withColumn("bucket_length", F.filter(lengths, lambda b: b >= F.col("n_tokens"))[0])
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return (number_in_group(bucketed, "bucket_length", F.struct("doc_id", "piece"), "_slot")
            .withColumn("batch", F.floor(F.col("_slot") / per_batch))
            .withColumn("row", (F.col("_slot") % per_batch).cast("int"))
            .drop("_slot"))
