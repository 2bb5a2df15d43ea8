"""Streaming operators that remember: the alert throttle, rolling z-scores and dedupe.

The throttle and the z-scores run the batch operators on each micro-batch and
keep what the next one needs in a small table beside their output. Every table
has a partition for each stream batch id (``epoch``): a replayed batch starts
from what earlier ones left and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.functions.text import batch_seq
from loadsentry.operators import alerts
from loadsentry.operators.detectors import rolling_zscore
from loadsentry.operators.windows import time_chunk
from loadsentry.sources.sinks import read_if_written, write_partitions


def throttle_batch(anomalies: DataFrame, epoch_id: int, folder: str, gap_seconds: int = 3600,
                   deliver: Callable[[DataFrame], None] | None = None) -> None:
    """Decide which alerts of ``anomalies`` pass, going on from the last one that passed before.

    Monitor batches must arrive whole. ``alerts`` below ``folder`` gets the
    passed alerts and ``decisions`` every candidate. ``deliver`` is called with the
    passed alerts. Decisions are written last: what fails before that is decided again.
    """
    stored = read_if_written(anomalies.sparkSession, f"{folder}/decisions")
    last, waiting = None, 0
    if stored is not None:
        earlier = stored.where(F.col("epoch") < epoch_id)
        last = earlier.where("passed").agg(F.max(F.unix_micros("alert_time"))).first()[0]
        waiting = earlier.where(~F.col("passed") & (F.unix_micros("last_passed_time") == F.lit(last))).count()
    decided = alerts.throttle(alerts.batch_candidates(anomalies), gap_seconds=gap_seconds, after=last).persist()
    try:
        epoch = F.lit(epoch_id).cast("bigint")
        write_partitions(alerts.passed_reports(decided, last, waiting).withColumn("epoch", epoch),
                         f"{folder}/alerts", "epoch")
        if deliver:
            deliver(decided.where("passed"))
        write_partitions(decided.select("micro_batch", "alert_time", "total_anomalies", "passed", "last_passed_time",
                                        epoch.alias("epoch")), f"{folder}/decisions", "epoch")
    finally:
        decided.unpersist()


def rolling_zscore_batch(batches: DataFrame, epoch_id: int, folder: str, n: int = 10, threshold: float = 2.5) -> None:
    """Z-test each record count against the up to ``n - 1`` counts of its table processed before it.

    Rows of a micro-batch are taken by commit time, counter and count; a late
    row is scored where it arrives. ``zscores`` below ``folder`` gets the rows
    beyond ``threshold``, ``trailing`` each table's last ``n - 1`` counts.
    """
    new = batches.withColumn("seq", batch_seq("batch_id")).where(
        F.col("source_record_count").isNotNull() & F.col("seq").isNotNull()).select(
        F.lit(0).alias("place"), "table_name", "batch_id", "seq",
        F.col("source_record_count").cast("bigint").alias("source_record_count"), "ingested_at")
    stored = read_if_written(batches.sparkSession, f"{folder}/trailing")
    rows = new
    if stored is not None:
        before = stored.where(F.col("epoch") < epoch_id)
        last = before.agg(F.max("epoch")).first()[0]
        rows = new.unionByName(before.where(F.col("epoch") == F.lit(last)).drop("epoch"))
    order = ["place", "ingested_at", "seq", "source_record_count"]
    # Rows of earlier micro-batches come first, whatever their commit time.
    chunk = F.when(F.col("place") < 0, F.lit(-(1 << 40))).otherwise(time_chunk("ingested_at"))
    scored = rolling_zscore(rows, "source_record_count", order, ["table_name"], n, threshold, chunk)
    newest = Window.partitionBy("table_name").orderBy(*[F.col(c).desc() for c in order])
    trailing = rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") < n)
    epoch = F.lit(epoch_id).cast("bigint")
    write_partitions(scored.where("place = 0").drop("place").withColumn("epoch", epoch), f"{folder}/zscores", "epoch")
    write_partitions(trailing.withColumn("place", -F.col("_n")).drop("_n").withColumn("epoch", epoch),
                     f"{folder}/trailing", "epoch")


def dedupe_messages(records: DataFrame) -> DataFrame:
    """Keep one record per distinct message body (byte-identical value).

    The state remembers a SHA-256 digest of every body seen, not the body
    itself, so it stays small for multi-kilobyte messages; it survives
    restarts in the checkpoint.
    """
    keyed = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).withColumn(
        "_digest", F.sha2(F.col("value"), 256))
    return keyed.dropDuplicates(["_digest"]).select("value", "partition", "offset", "timestamp")
