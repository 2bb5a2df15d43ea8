"""Storage jobs over the anomaly table: CSV report, as-of reads, idempotent appends."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.functions.times import epoch_micros
from loadsentry.operators.alerts import severity
from loadsentry.schemas import ANOMALY_LOG_SCHEMA, RATED_ANOMALY_SCHEMA
from loadsentry.session import new_work_dir
from loadsentry.sources.sinks import export_csv, read_csv_text, read_written, write_partitions
from loadsentry.sources.tables import read_table

# Audits read the table as it stood before the second half of March by default.
AUDIT_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)


def export_anomalies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly report as CSV (header, no index) and return the file read back as text."""
    log = read_table(spark, data_dir, "anomaly_log")
    path = new_work_dir(spark, "anomalies-csv")
    export_csv(log, path)
    return read_csv_text(spark, path, log.columns)


EXPORT_ANOMALIES_CSV_SQL = """
SELECT coalesce(batch_id, '') AS batch_id, coalesce(process_status, '') AS process_status,
       coalesce(CAST(source_record_count AS VARCHAR), '') AS source_record_count,
       coalesce(table_name, '') AS table_name, coalesce(load_timestamp, '') AS load_timestamp,
       coalesce(anomaly_type, '') AS anomaly_type, coalesce(CAST(zscore AS VARCHAR), '') AS zscore,
       coalesce(CAST(iso_pred AS VARCHAR), '') AS iso_pred, coalesce(CAST(micro_batch AS VARCHAR), '') AS micro_batch,
       coalesce(strftime(detected_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS detected_at
FROM anomaly_log
"""


def _store(spark: SparkSession, log: DataFrame, job: str) -> str:
    path = new_work_dir(spark, job)
    write_partitions(log, path, "micro_batch")
    return path


def _as_stored(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ANOMALY_LOG_SCHEMA.fields])


def anomalies_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The anomaly table as it stood after monitor batch ``version``.

    By default the last batch detected before the audit cutoff. The filter
    reaches the scan, so parts of the log with later batches only are skipped.
    """
    log = read_table(spark, data_dir, "anomaly_log")
    if version is None:
        cutoff = F.unix_micros("detected_at") < F.lit(epoch_micros(AUDIT_CUTOFF))
        version = log.where(cutoff).agg(F.max("micro_batch")).first()[0]
        version = -1 if version is None else int(version)
    return _as_stored(log.where(F.col("micro_batch") <= version))


ANOMALIES_AS_OF_SQL = """
SELECT * FROM anomaly_log
WHERE micro_batch <= (SELECT max(micro_batch) FROM anomaly_log WHERE detected_at < TIMESTAMPTZ '2026-03-16 00:00:00+00')
"""


def idempotent_anomaly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every monitor batch, replay every third one, and show that nothing is duplicated.

    Each write replaces only the partitions of the batches it carries, so the
    replay leaves the table equal to the input.
    """
    log = read_table(spark, data_dir, "anomaly_log")
    path = _store(spark, log, "idempotent")
    write_partitions(log.where(F.pmod("micro_batch", F.lit(3)) == 0), path, "micro_batch")
    return _as_stored(read_written(spark, path, log.schema))


IDEMPOTENT_ANOMALY_APPEND_SQL = "SELECT * FROM anomaly_log"


def widen_anomaly_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Append anomalies with a new column, severity, to a table that was written without it.

    No stored file is touched: readers declare the wider schema, and rows from
    before have a null severity.
    """
    path = f"{work or new_work_dir(spark, 'widened')}/anomalies"
    log = read_table(spark, data_dir, "anomaly_log")
    earlier = F.coalesce(F.unix_micros("detected_at") < F.lit(epoch_micros(AUDIT_CUTOFF)), F.lit(False))
    log.where(earlier).write.mode("append").parquet(path)
    log.where(~earlier).withColumn("severity", severity()).write.mode("append").parquet(path)
    return spark.read.schema(RATED_ANOMALY_SCHEMA).parquet(path)


WIDEN_ANOMALY_TABLE_SQL = """
SELECT *, CASE WHEN detected_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN NULL WHEN anomaly_type = 'failed' THEN 'critical'
               WHEN anomaly_type = 'zscore' THEN 'high' ELSE 'medium' END AS severity
FROM anomaly_log
"""
