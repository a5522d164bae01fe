"""Previous-row lookup within ordered sequences, safe for hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in one
task; a title crawled millions of times would then sit in a single task. Here
the sequence is cut into time buckets: ``lag`` runs within (key, bucket), and
the first row of each bucket takes the last row of the key's preceding
non-empty bucket from a per-(key, bucket) summary, whose size is the number of
buckets, not the number of rows. The bucket heads come straight from that
summary, so the full data is shuffled once and never joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column of ``order`` and ``carry``: its value
    in the preceding row of the same key, ordered by ``order``; NULL for a
    key's first row. ``bucket`` must be non-decreasing in ``order`` (for
    example the day of the first ordering timestamp)."""
    key, order, carry = list(key), list(order), list(carry)
    fields = order + [c for c in carry if c not in order]
    others = [c for c in df.columns if c not in key and c not in fields]
    row = F.struct(*[F.col(c) for c in fields + others])
    b = df.select(*key, bucket.alias("_bucket"), row.alias("_row"))

    within = Window.partitionBy(*key, "_bucket").orderBy(*[F.col("_row")[c] for c in order])
    inner = (b.withColumn("_prev", F.lag("_row").over(within)).filter(F.col("_prev").isNotNull())
             .select(*key, "_row", "_prev"))

    summary = b.groupBy(*key, "_bucket").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    across = Window.partitionBy(*key).orderBy("_bucket")
    heads = summary.select(*key, F.col("_first").alias("_row"), F.lag("_last").over(across).alias("_prev"))

    both = inner.unionByName(heads)
    return both.select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in df.columns],
                       *[F.col("_prev")[c].alias(prefix + c) for c in fields])
