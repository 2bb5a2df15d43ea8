"""Inputs shared by the jobs: tables, derived columns and the monitor's calendar."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.functions.text import batch_seq
from loadsentry.functions.times import epoch_micros, micro_batch_of
from loadsentry.sources.tables import read_table

# Origin of the monitor's batch numbers: 30-second slots counted from here.
MONITOR_ORIGIN = datetime(2026, 3, 1, tzinfo=timezone.utc)
MONITOR_BATCH_SECONDS = 30
# Start of the current period; earlier rows are the baseline of drift reports.
BASELINE_END = datetime(2026, 3, 16, tzinfo=timezone.utc)

# DuckDB spellings of the same derived columns, for the SQL statements of the results.
SQL_MICRO_BATCH = ("CAST(floor((epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00'))"
                   " / 30000000.0) AS BIGINT)")
SQL_SEQ = ("CASE WHEN length(batch_id) > 14 AND regexp_full_match(left(batch_id, length(batch_id) - 14), '[0-9]+')"
           " THEN TRY_CAST(left(batch_id, length(batch_id) - 14) AS BIGINT) END")
SQL_BASELINE = "ingested_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'"


def sql_wire_time(column: str) -> str:
    """DuckDB: a wire-format time column as a UTC instant, null unless exactly in shape."""
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}-\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({column} || '+0000', '%Y-%m-%d-%H:%M:%S%z') END")


def sql_iso_time(column: str) -> str:
    """DuckDB: an ISO time column such as ``2026-03-04T10:22:01Z`` as a UTC instant, else null."""
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
            f"THEN try_strptime(left({column}, 19) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END")


def sql_percentile(values: str, p: float) -> str:
    """DuckDB: linear-interpolation percentile ``p`` of the sorted list expression ``values``.

    ``lo + (pos - floor(pos)) * (hi - lo)`` with ``pos = p * (n - 1)``, exactly
    as the jobs compute it.
    """
    pos = f"((len({values}) - 1) * {p!r})"
    lo = f"{values}[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"{values}[CAST(ceil({pos}) AS BIGINT) + 1]"
    return f"({lo} + ({pos} - floor({pos})) * ({hi} - {lo}))"


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_batches")


def with_micro_batch(df: DataFrame, time: str = "ingested_at") -> DataFrame:
    """Add the monitor batch number of each row's commit time."""
    return df.withColumn("micro_batch", micro_batch_of(time, MONITOR_ORIGIN, MONITOR_BATCH_SECONDS))


def with_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("seq", batch_seq("batch_id"))


def is_baseline(time: str = "ingested_at"):
    """True for rows of the baseline period (before :data:`BASELINE_END`)."""
    return F.unix_micros(F.col(time)) < F.lit(epoch_micros(BASELINE_END))
