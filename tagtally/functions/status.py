"""Normalisation of watch-list statuses and user scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five list statuses, written as the feed's canonical form.
STATUSES = ("Watching", "Completed", "On-Hold", "Dropped", "Plan to Watch")


def _status_key(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, "_-", "  "))


def normalize_status(c) -> Column:
    """Map free-form status text to one of ``STATUSES``.

    Surrounding white space is removed; case is ignored; '_', '-' and blank are
    treated alike. Anything else, or NULL, gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    key = _status_key(c)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for status in STATUSES:
        expr = expr.when(key == status.lower().replace("-", " "), F.lit(status))
    return expr


def is_canonical_status(c) -> Column:
    """True when the text is written exactly as one of ``STATUSES``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*STATUSES)


def clean_score(c) -> Column:
    """A user score 1-10; anything else (0 included) is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.between(1, 10), c)
