"""Streaming jobs run to completion over the current tables (``availableNow``).

Each job streams a table, writes through a checkpoint into the folder ``work``
and returns the sink table as it stands when the stream has caught up. Given
the same folder again it goes on where it stopped; without one it starts anew
in a fresh folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsentry.operators import detectors, metrics, repair
from loadsentry.plans.common import MONITOR_BATCH_SECONDS, MONITOR_ORIGIN, load_batches
from loadsentry.schemas import ALERT_SCHEMA, ANOMALY_LOG_SCHEMA, METRIC_SCHEMA, ZSCORE_SCHEMA
from loadsentry.session import new_work_dir
from loadsentry.sources.sinks import merge_by_key, read_if_written, read_written, write_partitions, write_table_stream
from loadsentry.sources.tables import read_table, read_table_stream, stream_path
from loadsentry.streaming import stateful
from loadsentry.streaming.monitor import Slots, read_monitored, stream_monitor

# New files taken up at once by jobs for which it does not matter how rows are grouped.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, stream_path(data_dir, name), name, max_files_per_trigger=max_files)


def _run(query) -> None:
    query.awaitTermination()


def _run_each(stream: DataFrame, handle, work: str) -> None:
    """Call ``handle(batch, epoch_id, work)`` for every micro-batch until the stream has caught up."""
    _run(stream.writeStream.foreachBatch(lambda batch, epoch_id: handle(batch, epoch_id, work))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def _latest_version(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == last).drop("version")


def _versioned_writer(path: str, shape=None):
    """foreachBatch writer that stores each batch's complete result as version <batch id>."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = shape(batch) if shape else batch
        write_partitions(out.withColumn("version", F.lit(epoch_id)), path, "version")
    return write


def monitor_load_anomalies(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The monitor job: 30-second batches of the batches table -> normalised anomaly rows and alerts."""
    work = work or new_work_dir(spark, "monitor")
    slots = Slots(lambda session: load_batches(session, data_dir), MONITOR_ORIGIN, MONITOR_BATCH_SECONDS)
    _run(stream_monitor(_stream(spark, data_dir, "load_batches", FILES_PER_TRIGGER), work, f"{work}/checkpoint",
                        available_now=True, slots=slots))
    stored = read_monitored(spark, work, "anomalies", ANOMALY_LOG_SCHEMA)
    return stored.select(*detectors.ANOMALY_COLUMNS, "anomaly_type", "zscore", "iso_pred",
                         F.col("micro_batch").cast("bigint"))


def stream_failed_loads(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Continuously append failed loads (exact status) to the anomaly table."""
    work = work or new_work_dir(spark, "failed")
    rows = detectors.failed_loads(_stream(spark, data_dir, "load_batches", FILES_PER_TRIGGER),
                                  keep=(F.col("ingested_at").alias("detected_at"),))
    _run(write_table_stream(rows, f"{work}/anomalies", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/anomalies")


def stream_anomaly_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running anomaly counts per table and detector type, kept in the stream's state."""
    work = work or new_work_dir(spark, "anomaly-counts")
    counts = (_stream(spark, data_dir, "anomaly_log").groupBy("table_name", "anomaly_type")
              .agg(F.count(F.lit(1)).alias("anomalies"), F.max("detected_at").alias("last_detected_at")))
    query = (counts.writeStream.outputMode("complete").foreachBatch(_versioned_writer(f"{work}/counts"))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return _latest_version(spark, f"{work}/counts")


def stream_dedupe_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Drop producer retries from the topic stream: one record per distinct message body."""
    work = work or new_work_dir(spark, "dedupe")
    unique = stateful.dedupe_messages(_stream(spark, data_dir, "load_messages", FILES_PER_TRIGGER))
    _run(write_table_stream(unique, f"{work}/messages", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/messages")


def stream_load_metrics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-minute load latency and throughput, updated as commits arrive (late rows included).

    Each trigger writes the minutes that changed, and nothing else; the last
    figures of a minute are the ones that count.
    """
    work = work or new_work_dir(spark, "load-metrics")
    changed = metrics.load_metrics(_stream(spark, data_dir, "load_batches"), 60).writeStream.outputMode("update")

    def write(batch: DataFrame, epoch_id: int) -> None:
        epoch = F.lit(epoch_id).cast("bigint")
        write_partitions(batch.withColumn("epoch", epoch), f"{work}/metrics", "epoch")

    _run(changed.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    stored = read_written(spark, f"{work}/metrics", T.StructType([*METRIC_SCHEMA, T.StructField("epoch", T.LongType())]))
    return stored.groupBy("metric_name", "timestamp").agg(F.max_by("metric_value", "epoch").alias("metric_value")).select(
        "metric_name", "metric_value", "timestamp")


def stream_rolling_zscore(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Rolling z-score per table across micro-batches, the trailing counts kept as state."""
    work = work or new_work_dir(spark, "rolling")
    _run_each(_stream(spark, data_dir, "load_batches"), stateful.rolling_zscore_batch, work)
    return read_written(spark, f"{work}/zscores", ZSCORE_SCHEMA).select(*ZSCORE_SCHEMA.names)


def merge_new_rows(spark: SparkSession, data_dir: str, name: str, work: str, summarize, combine) -> DataFrame:
    """Merge the rows that table ``name`` gained since the last call into the keyed table below ``work``; return that.

    ``summarize`` turns rows into one per key, ``combine`` several of those into one.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark, summarize(batch), f"{work}/merged", combine, version=epoch_id)

    _run(_stream(spark, data_dir, name, FILES_PER_TRIGGER).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    if read_if_written(spark, f"{work}/merged") is None:
        return summarize(read_table(spark, data_dir, name).limit(0))
    return _latest_version(spark, f"{work}/merged")


def stream_table_last_status(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Merge each micro-batch's per-table status into the status board."""
    work = work or new_work_dir(spark, "status-stream")
    return merge_new_rows(spark, data_dir, "load_batches", work, repair.status_board, repair.merge_status).select(
        *repair.STATUS_COLUMNS)


def stream_throttle_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The hourly throttle as a stream over the anomaly table; passed alerts go to the alerts table."""
    work = work or new_work_dir(spark, "throttle-stream")
    _run_each(_stream(spark, data_dir, "anomaly_log"), stateful.throttle_batch, work)
    return read_written(spark, f"{work}/alerts", ALERT_SCHEMA).select("micro_batch", "alert_time", "total_anomalies")
