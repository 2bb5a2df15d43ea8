"""Expressions over the text fields of load events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the start-time suffix (yyyyMMddHHmmss) that ends every batch_id.
BATCH_ID_TIME_SUFFIX = 14


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_seq(c="batch_id") -> Column:
    """The producer counter at the front of a batch_id, as a bigint.

    batch_id is the unpadded counter followed by the 14-character start time.
    Null when the id is null, has no counter, the counter is not all ASCII
    digits or does not fit a bigint. Sorting by it restores producer order,
    which sorting batch_id as text does not (10... sorts before 9...).
    """
    bid = _col(c)
    prefix = bid.substr(F.lit(1), F.length(bid) - F.lit(BATCH_ID_TIME_SUFFIX))
    return F.when((F.length(bid) > BATCH_ID_TIME_SUFFIX) & prefix.rlike(r"\A[0-9]+\z"),
                  prefix.try_cast("bigint"))


def exact_failed(c="process_status") -> Column:
    """True only for the exact status text ``failed`` (case and spaces matter); null never matches."""
    return F.coalesce(_col(c) == F.lit("failed"), F.lit(False))


def failed_filter(c="process_status") -> Column:
    """Row filter for exact ``failed`` status, in a form the Parquet reader can push down."""
    return _col(c) == F.lit("failed")


def exact_success(c="process_status") -> Column:
    """True only for the exact status text ``success``."""
    return F.coalesce(_col(c) == F.lit("success"), F.lit(False))


def metric_key(c="metric_name") -> Column:
    """Metric names compared without case or edge spaces."""
    return F.lower(F.trim(_col(c)))
