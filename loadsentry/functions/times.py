"""UTC time arithmetic that does not depend on the session time zone.

Timestamps are instants; the helpers below work on their microseconds since
the epoch, so a day, an hour or a monitor batch is the same whatever the
session's ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of load times: UTC wall clock, e.g. 2026-03-04-10:22:01.
WIRE_TIME_PATTERN = "yyyy-MM-dd-HH:mm:ss"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(moment: datetime) -> int:
    """Microseconds since the epoch of a Python datetime (naive means UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def wire_time(c) -> Column:
    """Parse a wire-format time string as a UTC instant.

    Strict: null for null, empty, ISO text such as ``2026-03-04T10:22:01Z``,
    padding, missing leading zeros and impossible calendar times. The explicit
    ``Z`` makes the result independent of the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(WIRE_TIME_PATTERN + "X"))


def event_time(c) -> Column:
    """Parse a time in wire format or as ISO text such as ``2026-03-04T10:22:01Z``; null if neither fits."""
    iso = F.when(_col(c).rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), _col(c))
    return F.coalesce(wire_time(c), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_floor(c, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    unit = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(unit)) * F.lit(unit))


def utc_day(c) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def micro_batch_of(c, origin: datetime, seconds: int = 30) -> Column:
    """Number of the ``seconds``-long slot since ``origin`` holding the instant."""
    offset = F.unix_micros(_col(c)) - F.lit(epoch_micros(origin))
    return F.floor(offset / F.lit(seconds * MICROS_PER_SECOND)).cast("bigint")


def utc_text(c, seconds: bool = False, micros: bool = False) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm[:ss[.SSSSSS]]`` in UTC."""
    us = F.unix_micros(_col(c))
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    hour = F.floor(in_day / F.lit(3_600 * MICROS_PER_SECOND))
    minute = F.floor(F.pmod(in_day, F.lit(3_600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND))
    sec = F.floor(F.pmod(in_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND))
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    day = F.date_format(utc_day(_col(c)), "yyyy-MM-dd")
    if micros:
        return F.format_string("%s %02d:%02d:%02d.%06d", day, hour, minute, sec, frac)
    if seconds:
        return F.format_string("%s %02d:%02d:%02d", day, hour, minute, sec)
    return F.format_string("%s %02d:%02d", day, hour, minute)
