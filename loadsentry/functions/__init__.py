"""Column expressions shared by the operators."""

from loadsentry.functions.text import batch_seq, exact_failed, exact_success, failed_filter, metric_key
from loadsentry.functions.times import (
    micro_batch_of, seconds_between, utc_day, utc_floor, utc_text, wire_time,
)

__all__ = [
    "batch_seq", "exact_failed", "exact_success", "failed_filter", "metric_key",
    "micro_batch_of", "seconds_between", "utc_day", "utc_floor", "utc_text", "wire_time",
]
