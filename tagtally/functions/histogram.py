"""Medians of ten-slot vote histograms, computed inside the JVM with
higher-order array functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _running_totals(votes: Column) -> Column:
    # running[i] = votes[0] + ... + votes[i]
    return F.transform(votes, lambda _, i: F.aggregate(F.slice(votes, 1, i + 1), F.lit(0).cast("bigint"),
                                                       lambda acc, x: acc + x))


def _first_slot_over_half(votes: Column) -> Column:
    """Zero-based index of the first slot whose running total is strictly above
    half of all votes; NULL when there are no votes."""
    total = F.aggregate(votes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    flags = F.transform(_running_totals(votes), lambda r: r * 2 > total)
    position = F.array_position(flags, True)
    return F.when(position > 0, (position - 1).cast("int"))


def median_slot(votes) -> Column:
    """Zero-based median slot: slot i stands for score i+1, an even split gives
    the upper slot, and a histogram without votes gives 0."""
    votes = F.col(votes) if isinstance(votes, str) else votes
    return F.coalesce(_first_slot_over_half(votes), F.lit(0))


def true_median(votes) -> Column:
    """Median score on the 1-10 scale (upper median on an even split); NULL
    without votes."""
    votes = F.col(votes) if isinstance(votes, str) else votes
    return _first_slot_over_half(votes) + 1


def vote_total(votes) -> Column:
    """Sum of a histogram's slots."""
    votes = F.col(votes) if isinstance(votes, str) else votes
    return F.aggregate(votes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
