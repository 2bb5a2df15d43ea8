"""System-metric jobs and the per-minute load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.operators import detectors, metrics
from loadsentry.operators.windows import time_chunk
from loadsentry.plans.common import load_batches, sql_wire_time
from loadsentry.session import new_work_dir
from loadsentry.sources.sinks import record_metrics
from loadsentry.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean, minimum and maximum per metric and five-minute window."""
    return metrics.rollup(_points(spark, data_dir), 300)


METRIC_ROLLUP_SQL = """
SELECT lower(trim(metric_name)) AS metric, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       count(*) AS readings, avg(metric_value) AS avg_value, min(metric_value) AS min_value, max(metric_value) AS max_value
FROM metric_points WHERE metric_value IS NOT NULL AND NOT isnan(metric_value) GROUP BY ALL
"""


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly 50th, 95th and 99th percentiles of each metric."""
    return metrics.percentiles_approx(_points(spark, data_dir), 3600)


def metric_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than five minutes in which a metric received no readings."""
    pts = _points(spark, data_dir).select(F.lower(F.trim("metric_name")).alias("metric"), "timestamp")
    return detectors.gaps(pts, ["metric"], "timestamp", max_gap_seconds=300)


METRIC_SILENCE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT lower(trim(metric_name)) AS metric, timestamp FROM metric_points),
g AS (SELECT metric, lag(timestamp) OVER (PARTITION BY metric ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT metric, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""


def metric_rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 2.5 deviations from the mean of themselves and the nine readings before."""
    pts = metrics.readings(_points(spark, data_dir)).select("metric", "timestamp", "metric_value")
    found = detectors.rolling_zscore(pts, "metric_value", ["timestamp", "metric_value"], ["metric"], n=10,
                                     threshold=2.5, chunk=time_chunk("timestamp", 86_400))
    return found.select("metric", "timestamp", "metric_value", "zscore")


METRIC_ROLLING_ZSCORE_SQL = """
WITH w AS (
  SELECT lower(trim(metric_name)) AS metric, timestamp, metric_value,
         avg(metric_value) OVER win AS m, stddev_pop(metric_value) OVER win AS sd
  FROM metric_points WHERE metric_value IS NOT NULL AND NOT isnan(metric_value)
  WINDOW win AS (PARTITION BY lower(trim(metric_name)) ORDER BY timestamp, metric_value
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
z AS (SELECT *, (metric_value - m) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS zscore FROM w)
SELECT metric, timestamp, metric_value, zscore FROM z WHERE abs(zscore) >= 2.5
"""


def collect_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of ingestion: mean load latency and throughput, appended to the metrics table in one write."""
    rows = metrics.load_metrics(load_batches(spark, data_dir), 60)
    path = new_work_dir(spark, "metrics")
    record_metrics(rows, path)
    return spark.read.parquet(path)


COLLECT_LOAD_METRICS_SQL = f"""
WITH t AS (
  SELECT date_trunc('minute', ingested_at) AS ts,
         (epoch_us(ingested_at) - epoch_us({sql_wire_time('batch_end_timestamp')})) / 1e6 AS lat,
         source_record_count AS c
  FROM load_batches)
SELECT 'batch_latency_s' AS metric_name, avg(lat) AS metric_value, ts AS timestamp FROM t GROUP BY ts HAVING count(lat) > 0
UNION ALL
SELECT 'throughput_rps', coalesce(sum(c) FILTER (WHERE c >= 0), 0) / 60.0, ts FROM t GROUP BY ts
"""
