"""Episode-count buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower edges of buckets 1 to 4: 7-15, 16-28, 29-60 and 61 or more episodes;
# bucket 0 holds 6 or fewer and unknown counts.
BUCKET_EDGES = (7, 16, 29, 61)


def episode_bucket(episodes, edges=BUCKET_EDGES) -> Column:
    """Bucket number 0..len(edges) of an episode count; NULL counts fall in 0."""
    e = F.coalesce(F.col(episodes) if isinstance(episodes, str) else episodes, F.lit(0))
    expr = F.lit(0)
    for i, edge in enumerate(edges, start=1):
        expr = F.when(e >= edge, F.lit(i)).otherwise(expr)
    return expr.cast("int")
