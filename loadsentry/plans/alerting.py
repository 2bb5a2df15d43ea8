"""Alerting jobs over the anomaly table: digests, the hourly throttle and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.operators import alerts
from loadsentry.schemas import REPORT_SCHEMA
from loadsentry.session import new_work_dir
from loadsentry.sources.sinks import export_csv, read_if_written, read_written
from loadsentry.sources.tables import read_table
from loadsentry.streaming.stateful import throttle_batch


def _anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomaly_log")


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per monitor batch with anomalies (exact copies counted once), without throttling."""
    return alerts.alert_digest(_anomalies(spark, data_dir))


_BODY_SQL = ("'\U0001F6A8 Anomalies detected in table batch ingestion.' || chr(10) || 'Total anomalies: ' "
             "|| CAST({total} AS VARCHAR) || chr(10) || 'See attached CSV for details.'")

ALERT_DIGEST_SQL = f"""
SELECT micro_batch, max(detected_at) AS alert_time, '\U0001F6A8 Table Batch Anomalies Detected' AS subject,
       {_BODY_SQL.format(total='count(*)')} AS body, count(*) AS total_anomalies
FROM (SELECT DISTINCT * FROM anomaly_log) GROUP BY micro_batch
"""


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly throttle decisions for every monitor-batch alert candidate."""
    candidates = _anomalies(spark, data_dir).groupBy("micro_batch").agg(F.max("detected_at").alias("alert_time"))
    out = alerts.throttle(candidates)
    return out.select("micro_batch", "alert_time", "passed", "last_passed_time")


_THROTTLE_SQL = """
c AS (
  SELECT micro_batch, alert_time, total_anomalies, row_number() OVER (ORDER BY alert_time, micro_batch) AS rn
  FROM candidates),
r AS (
  SELECT rn, micro_batch, alert_time, total_anomalies, true AS passed,
         CAST(NULL AS TIMESTAMPTZ) AS last_passed_time, alert_time AS clock
  FROM c WHERE rn = 1
  UNION ALL
  SELECT c.rn, c.micro_batch, c.alert_time, c.total_anomalies,
         epoch_us(c.alert_time) - epoch_us(r.clock) >= 3600000000 AS passed, r.clock AS last_passed_time,
         CASE WHEN epoch_us(c.alert_time) - epoch_us(r.clock) >= 3600000000 THEN c.alert_time ELSE r.clock END
  FROM r JOIN c ON c.rn = r.rn + 1)
"""

THROTTLE_ALERTS_SQL = f"""
WITH RECURSIVE candidates AS (SELECT micro_batch, max(detected_at) AS alert_time, 0 AS total_anomalies
                    FROM anomaly_log GROUP BY micro_batch),
{_THROTTLE_SQL}
SELECT micro_batch, alert_time, passed, last_passed_time FROM r
"""


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies by UTC day, type and severity: counts, first and last detection, tables touched."""
    return alerts.severity_summary(_anomalies(spark, data_dir))


SEVERITY_SUMMARY_SQL = """
SELECT CAST(detected_at AS DATE) AS day, anomaly_type,
       CASE WHEN anomaly_type = 'failed' THEN 'critical' WHEN anomaly_type = 'zscore' THEN 'high' ELSE 'medium' END
         AS severity,
       count(*) AS anomalies, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
       count(DISTINCT table_name) FILTER (WHERE table_name <> 'None') AS tables
FROM anomaly_log GROUP BY ALL
"""


def hourly_anomaly_report(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The alerting job: throttled hourly digests, written to an alerts table with one CSV per alert.

    Called again with the same ``work``, it takes up monitor batches that it has not decided on yet and
    remembers when the last alert passed. The alerts table of all runs is returned.
    """
    work = work or new_work_dir(spark, "hourly-report")
    anomalies, run = _anomalies(spark, data_dir), 0
    decided = read_if_written(spark, f"{work}/decisions")
    if decided is not None:
        run = decided.agg(F.max("epoch")).first()[0] + 1
        anomalies = anomalies.join(decided.select("micro_batch"), "micro_batch", "left_anti").select(anomalies.columns)

    def attach(passed: DataFrame) -> None:
        rows = anomalies.dropDuplicates().join(passed, "micro_batch", "left_semi").select(anomalies.columns)
        # All rows of an alert in one task, hence in one file.
        export_csv(rows.withColumn("alert", F.col("micro_batch")).repartition("alert"), f"{work}/attachments/{run}", "alert")

    if not anomalies.isEmpty():
        throttle_batch(anomalies, run, work, deliver=attach)
    return read_written(spark, f"{work}/alerts", REPORT_SCHEMA).select(*REPORT_SCHEMA.names)


HOURLY_ANOMALY_REPORT_SQL = f"""
WITH RECURSIVE candidates AS (SELECT micro_batch, max(detected_at) AS alert_time, count(*) AS total_anomalies
                    FROM (SELECT DISTINCT * FROM anomaly_log) GROUP BY micro_batch),
{_THROTTLE_SQL},
s AS (SELECT last_passed_time, count(*) AS suppressed FROM r WHERE NOT passed GROUP BY 1)
SELECT r.micro_batch, r.alert_time,
       '\U0001F6A8 Hourly Anomaly Report (' || strftime(r.alert_time, '%Y-%m-%d %H:%M') || ' UTC)' AS subject,
       {_BODY_SQL.format(total='r.total_anomalies')} AS body, r.total_anomalies,
       coalesce(s.suppressed, 0) AS suppressed
FROM r LEFT JOIN s ON r.last_passed_time IS NOT DISTINCT FROM s.last_passed_time
WHERE r.passed
"""
