"""The monitor: per micro-batch of the batches table, detect, append anomalies and raise alerts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadsentry.functions.times import MICROS_PER_SECOND, micro_batch_of
from loadsentry.operators import alerts, detectors
from loadsentry.sources.sinks import read_if_written, read_written, write_partitions


@dataclass(frozen=True)
class Slots:
    """Periods of ``seconds`` since ``origin`` whose rows are judged together, however they arrive.

    ``table`` reads the streamed table as it stands, so that a slot of which
    rows arrive in several triggers is judged whole each time. ``time`` must
    not be null.
    """

    table: Callable[[SparkSession], DataFrame]
    origin: datetime
    seconds: int = 30
    time: str = "ingested_at"

    def rows(self, batch: DataFrame) -> DataFrame:
        """All rows of the table in the slots of ``batch``, with their ``micro_batch``."""
        number = micro_batch_of(self.time, self.origin, self.seconds).alias("micro_batch")
        at = F.unix_micros(self.time)
        first, last = batch.agg(F.min(at), F.max(at)).first()
        # Limits on the time itself let the scan skip what lies far from the new rows.
        slot = self.seconds * MICROS_PER_SECOND
        near = self.table(batch.sparkSession).where(F.col(self.time).between(
            F.timestamp_micros(F.lit(first - slot)), F.timestamp_micros(F.lit(last + slot))))
        return near.select(*detectors.ANOMALY_COLUMNS, number).join(
            batch.select(number).distinct(), "micro_batch", "left_semi")


def monitor_batch(batch: DataFrame, epoch_id: int, folder: str, slots: Slots | None = None, forest: bool = False,
                  forest_options: dict | None = None) -> None:
    """Process one micro-batch of load rows.

    Empty batches write nothing and raise no alert. A monitor batch is a slot
    of ``slots`` or, by default, the stream's batch. Below ``folder``,
    ``anomalies``, ``alerts`` (one per monitor batch with anomalies) and
    ``judged`` (the monitor batches looked at) get a partition for the
    stream's batch id (``epoch``), which a replay of that batch replaces.
    :func:`read_monitored` reads the last judgement of each monitor batch.
    Errors propagate and fail the batch, so the checkpoint does not advance
    past it.
    """
    if batch.isEmpty():
        return
    epoch = F.lit(epoch_id).cast("bigint")
    rows = slots.rows(batch) if slots else batch.select(*detectors.ANOMALY_COLUMNS, epoch.alias("micro_batch"))
    rows = rows.persist()
    try:
        found = detectors.detect_anomalies(rows, group_by="micro_batch", forest=forest, forest_options=forest_options)
        normal = detectors.normalize_anomalies(found).select(
            *detectors.ANOMALY_COLUMNS, "anomaly_type", "zscore", F.col("iso_pred").cast("int"),
            F.col("micro_batch").cast("bigint"), F.current_timestamp().alias("detected_at")).persist()
        try:
            for name, table in (("anomalies", normal), ("alerts", alerts.alert_digest(normal)),
                                ("judged", rows.select("micro_batch").distinct())):
                write_partitions(table.withColumn("epoch", epoch), f"{folder}/{name}", "epoch")
        finally:
            normal.unpersist()
    finally:
        rows.unpersist()


def read_monitored(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """``anomalies`` or ``alerts`` below ``folder``, of each monitor batch those of its last judgement.

    No rows of ``schema`` if nothing was found yet.
    """
    judged = read_if_written(spark, f"{folder}/judged")
    stored = read_written(spark, f"{folder}/{name}", schema)
    if judged is None or "epoch" not in stored.columns:
        return stored
    last = judged.groupBy("micro_batch").agg(F.max("epoch").alias("epoch"))
    return stored.join(last, ["micro_batch", "epoch"], "left_semi").drop("epoch")


def stream_monitor(source: DataFrame, folder: str, checkpoint: str, trigger: str = "30 seconds",
                   available_now: bool = False, slots: Slots | None = None, forest: bool = False,
                   forest_options: dict | None = None) -> StreamingQuery:
    """Run :func:`monitor_batch` on every micro-batch of a stream of load rows."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        monitor_batch(batch, epoch_id, folder, slots, forest, forest_options)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
