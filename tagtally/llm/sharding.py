"""Cutting a corpus into shards of nearly equal size that never split copies.

Documents are ordered by a hash of their text. All copies of a text share one
hash range, and each range is an atomic group. The smallest capacity for which
the ordered groups fit into the wanted number of shards is found by binary
search with a greedy check, and the shards are cut at group boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.numbering import number_in_group


def greedy_cuts(ends: list[int], shards: int, capacity: int) -> list[int] | None:
    """Where ``shards`` shards end if each takes as many groups as fit, or None if some are left over.

    ``ends`` holds the running total of group sizes; cuts are numbers of groups.
    """
    cuts, filled = [], 0
    for _ in range(shards):
        cuts.append(bisect_right(ends, filled + capacity))
        filled = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts if cuts[-1] == len(ends) else None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least possible size of the largest shard when ordered groups stay whole."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts under the smallest capacity, each as near as allowed to an equal share of what is left."""
    if not sizes:
        return [0] * shards
    capacity, ends = smallest_capacity(sizes, shards), list(accumulate(sizes))
    # The latest shards filled from the right say how little the earlier ones may take.
    backwards = greedy_cuts(list(accumulate(reversed(sizes))), shards, capacity)
    least = [len(sizes) - cut for cut in backwards[-2::-1]] + [len(sizes)]
    cuts, filled = [], 0
    for shard in range(shards):
        share = filled + (ends[-1] - filled) / (shards - shard)
        most = bisect_right(ends, filled + capacity)
        near = bisect_right(ends, share)
        if near < len(ends) and ends[near] - share < share - (ends[near - 1] if near else 0):
            near += 1
        cuts.append(min(max(near, least[shard]), most))
        filled = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, groups: int = 65536) -> DataFrame:
    """Put every document into a shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus 1 and ``slot`` numbers the rows of
    a shard from 0 without gaps. A null text counts as empty. Repeated doc_ids
    keep a row each; equal texts always share a shard. Of the corpus, only the
    ``groups`` summed sizes reach the driver.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(groups)).alias("_range")).checkpoint()
    sized = sorted(rows.groupBy("_range").agg(F.sum("size")).collect())
    cuts = even_cuts([size for _, size in sized], shards)
    # A shard starts with the range after its predecessor's last one; shards left empty start nowhere.
    starts = [sized[cut][0] if cut < len(sized) else groups for cut in cuts[:-1]]
    shard = reduce(lambda a, b: a + b, [(F.col("_range") >= start).cast("int") for start in starts], F.lit(0))
    placed = rows.withColumn("shard", shard).drop("_range")
    return (number_in_group(placed, "shard", F.col("doc_id"), "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
