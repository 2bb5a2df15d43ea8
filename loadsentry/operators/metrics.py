"""System metrics: rollups, percentiles, silences and per-minute load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.functions.text import metric_key
from loadsentry.functions.times import seconds_between, utc_floor, wire_time


def readings(points: DataFrame) -> DataFrame:
    """Metric readings with a usable value: normalised name, NaN and null skipped."""
    v = F.col("metric_value")
    return points.where(v.isNotNull() & ~F.isnan(v)).withColumn("metric", metric_key("metric_name"))


def rollup(points: DataFrame, seconds: int = 300) -> DataFrame:
    """Readings, mean, minimum and maximum per metric and ``seconds``-long UTC window."""
    return (readings(points).groupBy("metric", utc_floor("timestamp", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("metric_value").alias("avg_value"),
                 F.min("metric_value").alias("min_value"), F.max("metric_value").alias("max_value")))


def percentiles_approx(points: DataFrame, seconds: int = 3600, probs=(0.5, 0.95, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per metric and UTC period; rank error at most 1/accuracy."""
    q = F.percentile_approx("metric_value", list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    out = (readings(points).groupBy("metric", utc_floor("timestamp", seconds).alias("hour"))
           .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")))
    return out.select("metric", "hour", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def load_metrics(batches: DataFrame, seconds: int = 60) -> DataFrame:
    """Per ``seconds`` of commit time: mean load latency and throughput, in long metric format.

    ``batch_latency_s`` is the mean time from the load's end to its commit
    (rows whose end time parses); ``throughput_rps`` is the sum of valid
    (non-negative) record counts divided by the period length.
    """
    v = F.col("source_record_count")
    per = (batches.groupBy(utc_floor("ingested_at", seconds).alias("timestamp"))
           .agg(F.avg(seconds_between(wire_time("batch_end_timestamp"), "ingested_at")).alias("batch_latency_s"),
                (F.coalesce(F.sum(F.when(v >= 0, v.cast("bigint"))), F.lit(0)) / F.lit(float(seconds)))
                .alias("throughput_rps")))
    long = per.select("timestamp", F.explode(F.array(
        F.struct(F.lit("batch_latency_s").alias("metric_name"), F.col("batch_latency_s").alias("metric_value")),
        F.struct(F.lit("throughput_rps").alias("metric_name"), F.col("throughput_rps").cast("double").alias("metric_value")),
    )).alias("_m"))
    return (long.select("_m.metric_name", "_m.metric_value", "timestamp")
                .where(F.col("metric_value").isNotNull()))
