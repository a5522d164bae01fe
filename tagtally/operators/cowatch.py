"""Titles completed by the same users.

shared(A, B) is the number of users with a Completed entry for both A and B,
i.e. the off-diagonal of M^T M for the sparse user x title incidence matrix M.

Titles are cut into blocks, and one task finds all partners of a block's titles. It
gets the block's own completions, and the whole lists of the users they belong to,
sorted by title, so that it can count one partner after the other. As a title's
partners are all counted in one task, only the best of them leave it: the pairs, far
more than the completions, are never shuffled or stored. A list is copied once for
each block that it touches: once per title at most, and once per block if a bulk
importer's list spans most of the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.session import checkpoint_root

PAIR_SCHEMA = "a bigint, b bigint, shared bigint"
TOP_SCHEMA = "anime_id bigint, rank int, other_id bigint, shared_users bigint"
COMPLETIONS_PER_BLOCK = 1 << 22


def _count_pairs(own: pd.DataFrame, batches: Iterator[pd.DataFrame], pairs_at_once: int) -> Iterator[pd.DataFrame]:
    """The pairs of ``own`` titles (a) with the titles of ``batches`` (b), which come in ascending order; all
    pairs of one b are in one frame."""
    own = own.sort_values("user_id")
    users, first, n_own = np.unique(own["user_id"].to_numpy(), return_index=True, return_counts=True)
    titles, title_at = np.unique(own["anime_id"].to_numpy(), return_inverse=True)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        others, other_at = np.unique(rows["anime_id"].to_numpy(), return_inverse=True)
        user_at = np.searchsorted(users, rows["user_id"].to_numpy())
        n = n_own[user_at]
        at = np.arange(n.sum()) + np.repeat(first[user_at] - np.cumsum(n) + n, n)
        pairs, shared = np.unique(title_at[at] * len(others) + np.repeat(other_at, n), return_counts=True)
        found = pd.DataFrame({"a": titles[pairs // len(others)], "b": others[pairs % len(others)], "shared": shared})
        return found[found["a"] != found["b"]]

    def pairs_of(rows: pd.DataFrame) -> np.ndarray:
        return n_own[np.searchsorted(users, rows["user_id"].to_numpy())]

    held, n_held = [], 0
    for batch in batches:
        held.append(batch)
        n_held += pairs_of(batch).sum()
        if n_held < pairs_at_once:
            continue
        rows = pd.concat(held)
        title, n_pairs, done = rows["anime_id"].to_numpy(), np.append(0, np.cumsum(pairs_of(rows))), 0
        for end in (np.flatnonzero(title[1:] != title[:-1]) + 1).tolist():  # the last title may go on in the next batch
            if n_pairs[end] - n_pairs[done] >= pairs_at_once:
                yield count(rows[done:end])
                done = end
        held, n_held = [rows[done:]], n_pairs[-1] - n_pairs[done]
    yield count(pd.concat(held))


def _best_partners(found: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k partners with the largest counts for each title, ties by ascending b, from pairs in ascending order of b."""
    held, n_held, n_best, least = [], 0, 0, pd.Series(dtype="int64")

    def best_of(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.iloc[np.lexsort((pairs["b"], -pairs["shared"], pairs["a"]))]
        rank = pairs.groupby("a").cumcount() + 1
        return pairs.assign(rank=rank)[rank <= k]

    for pairs in found:
        # Of equal counts the earlier b stays, so a pair must exceed the k-th count of its title.
        held.append(pairs[pairs["shared"].to_numpy() > least.reindex(pairs["a"], fill_value=0).to_numpy()])
        n_held += len(held[-1])
        if n_held > 2 * n_best:
            best = best_of(pd.concat(held))
            least = best[best["rank"] == k].set_index("a")["shared"]
            held, n_held, n_best = [best], len(best), len(best)
    best = best_of(pd.concat(held))
    yield pd.DataFrame({"anime_id": best["a"], "rank": best["rank"], "other_id": best["b"],
                        "shared_users": best["shared"]})


def _by_block(completed: DataFrame, titles_per_block: int, pairs_at_once: int, most_tasks: int,
              use: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``use`` applied to the pairs of each block of titles."""
    # The block sizing and both sides of the pairs read this table; a reliable checkpoint computes it once.
    checkpoint_root(completed.sparkSession)
    completed = completed.select("user_id", "anime_id").dropna().checkpoint()
    titles, n = completed.agg(F.count_distinct("anime_id"), F.count(F.lit(1))).first()
    n_blocks = min(max(titles // titles_per_block, n // COMPLETIONS_PER_BLOCK) + 1, most_tasks)

    placed = completed.withColumn("block", F.pmod(F.xxhash64("anime_id"), F.lit(n_blocks)).cast("int"))
    own = placed.withColumn("partner", F.lit(False))
    partners = (placed.repartition(n_blocks, "user_id")
                .withColumn("blocks", F.collect_set("block").over(Window.partitionBy("user_id")))
                .select("user_id", "anime_id", F.explode("blocks").alias("block"), F.lit(True).alias("partner")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch[~batch["partner"]])
            if batch["partner"].any():
                yield from use(_count_pairs(pd.concat(held), chain([batch[batch["partner"]]], batches), pairs_at_once))

    return (own.unionByName(partners).repartitionById(n_blocks, "block").sortWithinPartitions("partner", "anime_id")
            .select("user_id", "anime_id", "partner").mapInPandas(run, schema))


def shared_completions(completed: DataFrame, titles_per_block: int = 16384, pairs_at_once: int = 1 << 18,
                       most_tasks: int = 4096) -> DataFrame:
    """Unordered title pairs (a < b) with their number of shared users, from
    distinct (user_id, anime_id) completions.

    A task counts the partners of about ``titles_per_block`` titles, ``pairs_at_once`` or those of one partner
    at a time. There are up to ``most_tasks`` tasks.
    """
    return _by_block(completed, titles_per_block, pairs_at_once, most_tasks,
                     lambda found: (pairs[pairs["a"] < pairs["b"]] for pairs in found), PAIR_SCHEMA)


def co_watched_titles(state: DataFrame, k: int = 10, titles_per_block: int = 16384, pairs_at_once: int = 1 << 18,
                      most_tasks: int = 4096) -> DataFrame:
    """For each title, the k other titles most often completed by the same
    users (ties by ascending id), from the current list state. The sizes are those of ``shared_completions``."""
    completed = state.filter(F.col("status") == "Completed").select("user_id", "anime_id").distinct()
    return _by_block(completed, titles_per_block, pairs_at_once, most_tasks,
                     lambda found: _best_partners(found, k), TOP_SCHEMA)
