"""Point-in-time lookups and sessions, split by time so that no key has to fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.operators.common import join_on_keys
from loadsentry.operators.windows import CHUNK, HALO, chunk_seconds, running_totals, time_chunk, trailing_frame


def latest_values(times: DataFrame, readings: DataFrame, time: str, values: list[str]) -> DataFrame:
    """For each distinct ``time`` in ``times``, the latest non-null reading of each of ``values`` up to then.

    ``readings`` has one row for each time, null where a value was not read. A
    reading at the very time counts, one after it never does, and age does not
    matter. Both sides meet in periods of a length that suits the number of
    readings; the last values of earlier periods are carried into the next.
    """
    asked = times.where(F.col(time).isNotNull()).select(time).distinct().withColumn("_asked", F.lit(True))
    line = readings.select(time, *values).unionByName(asked, allowMissingColumns=True).withColumn(
        CHUNK, time_chunk(time, chunk_seconds(readings, time)))
    ends = line.groupBy(CHUNK).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time))).alias(v) for v in values])
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)  # one row for each period
    carried = ends.select(CHUNK, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    # Nulls first: at equal times, what was read comes before what is asked.
    so_far = Window.partitionBy(CHUNK).orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    latest = line.select(time, "_asked", CHUNK, *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    return latest.where("_asked").join(carried, CHUNK).select(
        time, *[F.coalesce(v, f"_carried_{v}").alias(v) for v in values])


def with_sessions(rows: DataFrame, keys: list[str], time: str, max_gap_seconds: float) -> DataFrame:
    """Number each key's sessions: runs of rows in which none comes more than ``max_gap_seconds`` after the one before.

    Adds ``session``, counted from 1 along ``time``. Rows with a null time are left out.
    Sessions are found on distinct times, so rows of the same time cost nothing
    extra, and go on over the edges of the periods into which keys are split.
    """
    times = rows.where(F.col(time).isNotNull()).select(*keys, time).distinct()
    period = time_chunk(time, chunk_seconds(rows, time))
    frame, along = trailing_frame(times, keys, [time], 1, [], period)
    gap = F.unix_micros(time) - F.unix_micros(F.lag(time).over(along))
    starts = frame.withColumn("_starts", (gap.isNull() | (gap > int(max_gap_seconds * 1_000_000))).cast("int")).where(
        ~F.col(HALO)).select(*keys, time, "_starts")
    numbered = running_totals(starts, keys, [time], {"session": F.col("_starts")}, period, inclusive=True)
    return join_on_keys(rows, numbered.select(*keys, time, "session"), [*keys, time])
