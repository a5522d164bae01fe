"""Column expressions shared by the operators: text parsing, status names,
vote-histogram medians and episode buckets."""

from tagtally.functions.parse import (parse_count, parse_episodes, parse_id, parse_score,
                                      split_tags, display_text, utc_date, utc_month)
from tagtally.functions.status import STATUSES, normalize_status
from tagtally.functions.histogram import median_slot, true_median
from tagtally.functions.buckets import BUCKET_EDGES, episode_bucket

__all__ = [
    "parse_count", "parse_episodes", "parse_id", "parse_score", "split_tags", "display_text",
    "utc_date", "utc_month", "STATUSES", "normalize_status", "median_slot", "true_median",
    "BUCKET_EDGES", "episode_bucket",
]
