"""Detection jobs over the batches table and the anomaly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.functions.times import wire_time
from loadsentry.operators import detectors
from loadsentry.plans.common import (
    SQL_MICRO_BATCH, SQL_SEQ, load_batches, sql_percentile, sql_wire_time, with_micro_batch, with_seq,
)
from loadsentry.sources.tables import read_table

COUNT = "source_record_count"
# Order of loads within a table: producer counter, then commit time, then count.
LOAD_ORDER = ["seq", "ingested_at", COUNT]


def failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load whose status is exactly ``failed``, labelled as a ``failed`` anomaly."""
    return detectors.failed_loads(load_batches(spark, data_dir))


FAILED_LOADS_SQL = """
SELECT batch_id, process_status, CAST(source_record_count AS BIGINT) AS source_record_count,
       table_name, load_timestamp, 'failed' AS anomaly_type, CAST(NULL AS DOUBLE) AS zscore
FROM load_batches WHERE process_status = 'failed'
"""


def latest_count_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-second monitor batch, z-test the latest load's count against the batch's last ten."""
    batches = with_micro_batch(load_batches(spark, data_dir))
    latest = detectors.latest_zscore(batches, COUNT, "batch_id", "micro_batch", n=10, threshold=2.5)
    return latest.select("micro_batch", "batch_id", F.col(COUNT).cast("bigint").alias(COUNT),
                         "window_rows", "mean", "std", "zscore", "flagged")


_LATEST_WINDOW_SQL = f"""
b AS (SELECT *, {SQL_MICRO_BATCH} AS micro_batch FROM load_batches),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY micro_batch ORDER BY batch_id DESC NULLS LAST,
         source_record_count DESC, process_status DESC NULLS LAST, table_name DESC NULLS LAST,
         load_timestamp DESC NULLS LAST) AS rn
  FROM b WHERE source_record_count IS NOT NULL),
win AS (
  SELECT micro_batch, count(*) AS window_rows, avg(source_record_count) AS mean,
         CASE WHEN stddev_pop(source_record_count) = 0 THEN 1.0 ELSE stddev_pop(source_record_count) END AS std
  FROM ranked WHERE rn <= 10 GROUP BY micro_batch),
latest AS (
  SELECT r.*, w.window_rows, w.mean, w.std, (r.source_record_count - w.mean) / w.std AS zscore
  FROM ranked r JOIN win w USING (micro_batch) WHERE r.rn = 1)
"""

LATEST_COUNT_ZSCORE_SQL = f"""
WITH {_LATEST_WINDOW_SQL}
SELECT micro_batch, batch_id, CAST(source_record_count AS BIGINT) AS source_record_count,
       CAST(window_rows AS INTEGER) AS window_rows, mean, std, zscore, abs(zscore) >= 2.5 AS flagged
FROM latest
"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the monitor's rules: latest-load z-score per monitor batch plus failed loads."""
    batches = with_micro_batch(load_batches(spark, data_dir))
    out = detectors.detect_anomalies(batches, group_by="micro_batch")
    return out.select(*detectors.ANOMALY_COLUMNS, "anomaly_type", "zscore", "micro_batch")


DETECT_ANOMALIES_SQL = f"""
WITH {_LATEST_WINDOW_SQL}
SELECT batch_id, process_status, CAST(source_record_count AS BIGINT) AS source_record_count, table_name,
       load_timestamp, 'zscore' AS anomaly_type, zscore, micro_batch
FROM latest WHERE abs(zscore) >= 2.5
UNION ALL
SELECT batch_id, process_status, CAST(source_record_count AS BIGINT), table_name, load_timestamp,
       'failed', CAST(NULL AS DOUBLE), micro_batch
FROM b WHERE process_status = 'failed'
"""


def monitor_rows(batches: DataFrame) -> DataFrame:
    """The monitor's output for rows that already carry ``micro_batch``: rules, normalised."""
    found = detectors.detect_anomalies(batches, group_by="micro_batch")
    normal = detectors.normalize_anomalies(found)
    return normal.select(*detectors.ANOMALY_COLUMNS, "anomaly_type", "zscore",
                         F.col("iso_pred").cast("int"), "micro_batch")


MONITOR_LOAD_ANOMALIES_SQL = f"""
WITH {_LATEST_WINDOW_SQL},
found AS (
  SELECT batch_id, process_status, source_record_count, table_name, load_timestamp,
         'zscore' AS anomaly_type, zscore, micro_batch FROM latest WHERE abs(zscore) >= 2.5
  UNION ALL
  SELECT batch_id, process_status, source_record_count, table_name, load_timestamp,
         'failed', -9999.0, micro_batch FROM b WHERE process_status = 'failed')
SELECT batch_id, coalesce(process_status, 'unknown') AS process_status,
       CAST(source_record_count AS BIGINT) AS source_record_count,
       coalesce(table_name, 'unknown') AS table_name, coalesce(load_timestamp, '') AS load_timestamp,
       anomaly_type, zscore, CAST(NULL AS INTEGER) AS iso_pred, micro_batch
FROM found
"""


def counted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that have a record count and a place in their producer's order (``seq``)."""
    return with_seq(load_batches(spark, data_dir)).where(F.col(COUNT).isNotNull() & F.col("seq").isNotNull())


def rolling_count_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-test every load's count against the trailing ten loads of its table, across batches."""
    rows = counted_loads(spark, data_dir)
    found = detectors.rolling_zscore(rows, COUNT, LOAD_ORDER, ["table_name"], n=10, threshold=2.5)
    return found.select("table_name", "batch_id", "seq", F.col(COUNT).cast("bigint").alias(COUNT), "zscore")


ROLLING_COUNT_ZSCORE_SQL = f"""
WITH k AS (SELECT *, {SQL_SEQ} AS seq FROM load_batches),
w AS (
  SELECT table_name, batch_id, seq, source_record_count,
         avg(source_record_count) OVER win AS m, stddev_pop(source_record_count) OVER win AS sd
  FROM k WHERE source_record_count IS NOT NULL AND seq IS NOT NULL
  WINDOW win AS (PARTITION BY table_name ORDER BY seq, ingested_at, source_record_count
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
z AS (SELECT *, (source_record_count - m) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS zscore FROM w)
SELECT table_name, batch_id, seq, CAST(source_record_count AS BIGINT) AS source_record_count, zscore
FROM z WHERE abs(zscore) >= 2.5
"""


def count_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history z-score outliers (``abs(z) > 2.5``) of counts within each table."""
    found = detectors.zscore_outliers(load_batches(spark, data_dir), COUNT, ["table_name"], threshold=2.5)
    return found.select("table_name", "batch_id", F.col(COUNT).cast("bigint").alias(COUNT),
                        "mean", "std", "zscore")


COUNT_ZSCORE_OUTLIERS_SQL = """
WITH s AS (
  SELECT table_name, avg(source_record_count) AS mean, stddev_pop(source_record_count) AS std
  FROM load_batches WHERE source_record_count IS NOT NULL GROUP BY table_name)
SELECT b.table_name, b.batch_id, CAST(b.source_record_count AS BIGINT) AS source_record_count, s.mean, s.std,
       (b.source_record_count - s.mean) / s.std AS zscore
FROM load_batches b JOIN s ON b.table_name IS NOT DISTINCT FROM s.table_name
WHERE b.source_record_count IS NOT NULL AND s.std > 0 AND abs((b.source_record_count - s.mean) / s.std) > 2.5
"""


def count_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts outside the 1.5-IQR fences of their table, with exact interpolated quartiles."""
    found = detectors.iqr_outliers(load_batches(spark, data_dir), COUNT, ["table_name"], k=1.5)
    return found.select("table_name", "batch_id", F.col(COUNT).cast("bigint").alias(COUNT),
                        "q1", "q3", "lower", "upper")


COUNT_IQR_OUTLIERS_SQL = f"""
WITH l AS (
  SELECT table_name, list_sort(list(source_record_count::DOUBLE)) AS vs
  FROM load_batches WHERE source_record_count IS NOT NULL GROUP BY table_name),
q AS (SELECT table_name, {sql_percentile('vs', 0.25)} AS q1, {sql_percentile('vs', 0.75)} AS q3 FROM l),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.table_name, b.batch_id, CAST(b.source_record_count AS BIGINT) AS source_record_count,
       f.q1, f.q3, f.lower, f.upper
FROM load_batches b JOIN f ON b.table_name IS NOT DISTINCT FROM f.table_name
WHERE b.source_record_count IS NOT NULL AND (b.source_record_count < f.lower OR b.source_record_count > f.upper)
"""


def count_iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers of counts per table from approximate quartiles (rank error 1e-4 of the group).

    Memory per group stays bounded whatever the group size; the fences and
    the outlier test use the reported quartiles exactly.
    """
    found = detectors.iqr_outliers(load_batches(spark, data_dir), COUNT, ["table_name"], k=1.5,
                                   approx=True, accuracy=10_000)
    return found.select("table_name", "batch_id", F.col(COUNT).cast("bigint").alias(COUNT),
                        "q1", "q3", "lower", "upper")


def moving_average_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose count deviates from the mean of the table's previous ten loads by over 200%."""
    rows = counted_loads(spark, data_dir)
    found = detectors.moving_average_deviation(rows, COUNT, LOAD_ORDER, ["table_name"], n=10, tolerance=2.0)
    return found.select("table_name", "batch_id", "seq", F.col(COUNT).cast("bigint").alias(COUNT),
                        "moving_avg", "deviation")


MOVING_AVERAGE_DEVIATION_SQL = f"""
WITH k AS (SELECT *, {SQL_SEQ} AS seq FROM load_batches),
w AS (
  SELECT table_name, batch_id, seq, source_record_count,
         avg(source_record_count) OVER (PARTITION BY table_name ORDER BY seq, ingested_at, source_record_count
                                       ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS moving_avg
  FROM k WHERE source_record_count IS NOT NULL AND seq IS NOT NULL),
d AS (SELECT *, CASE WHEN moving_avg <> 0 THEN (source_record_count - moving_avg) / abs(moving_avg) END AS deviation FROM w)
SELECT table_name, batch_id, seq, CAST(source_record_count AS BIGINT) AS source_record_count, moving_avg, deviation
FROM d WHERE abs(deviation) > 2.0
"""


def missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than six hours between consecutive load starts of each table."""
    rows = (load_batches(spark, data_dir)
            .select("table_name", wire_time("table_timestamp").alias("start"))
            .where(F.col("table_name").isNotNull() & F.col("start").isNotNull()))
    found = detectors.gaps(rows, ["table_name"], "start", max_gap_seconds=6 * 3600)
    return found.select("table_name", "gap_start", "gap_end", F.col("gap_seconds").cast("bigint").alias("gap_seconds"))


MISSING_LOADS_SQL = f"""
WITH s AS (
  SELECT DISTINCT table_name, {sql_wire_time('table_timestamp')} AS start FROM load_batches),
g AS (
  SELECT table_name, lag(start) OVER (PARTITION BY table_name ORDER BY start) AS gap_start, start AS gap_end
  FROM s WHERE table_name IS NOT NULL AND start IS NOT NULL)
SELECT table_name, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 21600
"""


def load_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose start-to-end duration lies outside the 1.5-IQR fences of their table."""
    rows = (load_batches(spark, data_dir)
            .withColumn("duration_s", F.unix_seconds(wire_time("batch_end_timestamp"))
                        - F.unix_seconds(wire_time("table_timestamp")))
            .where(F.col("duration_s").isNotNull()))
    found = detectors.iqr_outliers(rows, "duration_s", ["table_name"], k=1.5)
    return found.select("table_name", "batch_id", F.col("duration_s").cast("bigint").alias("duration_s"),
                        "q1", "q3", "lower", "upper")


LOAD_DURATION_OUTLIERS_SQL = f"""
WITH d AS (
  SELECT table_name, batch_id,
         CAST(epoch({sql_wire_time('batch_end_timestamp')}) - epoch({sql_wire_time('table_timestamp')}) AS BIGINT) AS duration_s
  FROM load_batches),
k AS (SELECT * FROM d WHERE duration_s IS NOT NULL),
l AS (SELECT table_name, list_sort(list(duration_s::DOUBLE)) AS vs FROM k GROUP BY table_name),
q AS (SELECT table_name, {sql_percentile('vs', 0.25)} AS q1, {sql_percentile('vs', 0.75)} AS q3 FROM l),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT k.table_name, k.batch_id, k.duration_s, f.q1, f.q3, f.lower, f.upper
FROM k JOIN f ON k.table_name IS NOT DISTINCT FROM f.table_name
WHERE k.duration_s < f.lower OR k.duration_s > f.upper
"""


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly rows per monitor batch and detector type, replayed copies included."""
    return detectors.anomaly_counts(read_table(spark, data_dir, "anomaly_log"))


ANOMALY_COUNTS_SQL = """
SELECT micro_batch, anomaly_type, count(*) AS anomalies FROM anomaly_log GROUP BY micro_batch, anomaly_type
"""


def normalize_anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the anomaly table's text defaults ('None', 'nan', null) and the missing-z sentinel."""
    log = read_table(spark, data_dir, "anomaly_log")
    return detectors.normalize_anomalies(log, repair_text=True).select(*log.columns)


NORMALIZE_ANOMALY_LOG_SQL = """
SELECT batch_id,
       CASE WHEN process_status IS NULL OR process_status IN ('None', 'nan') THEN 'unknown' ELSE process_status END AS process_status,
       source_record_count,
       CASE WHEN table_name IS NULL OR table_name IN ('None', 'nan') THEN 'unknown' ELSE table_name END AS table_name,
       CASE WHEN load_timestamp IS NULL OR load_timestamp IN ('None', 'nan') THEN '' ELSE load_timestamp END AS load_timestamp,
       CASE WHEN anomaly_type IS NULL OR anomaly_type IN ('None', 'nan') THEN 'unknown' ELSE anomaly_type END AS anomaly_type,
       CASE WHEN zscore IS NULL OR isnan(zscore) THEN -9999.0 ELSE zscore END AS zscore,
       iso_pred, micro_batch, detected_at
FROM anomaly_log
"""
