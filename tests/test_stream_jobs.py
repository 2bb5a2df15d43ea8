"""Streaming jobs equal their batch counterparts, and restarts neither lose nor repeat rows."""

import pytest
from pyspark.sql import functions as F

from loadsentry.plans import alerting, detection, metrics, repair, storage, streams
from tests.oracle import assert_same_rows, check_against_sql, spark_rows


def _same(spark, a, b, folder):
    assert_same_rows(spark_rows(a(spark, folder)), spark_rows(b(spark, folder)), a.__name__)


def test_monitor_equals_batch_sql(spark, tiny_dir):
    check_against_sql(spark, streams.monitor_load_anomalies, detection.MONITOR_LOAD_ANOMALIES_SQL, tiny_dir)


def test_stream_failed_loads(spark, odd_dir):
    got = spark_rows(streams.stream_failed_loads(spark, odd_dir).drop("detected_at"))
    assert_same_rows(got, spark_rows(detection.failed_loads(spark, odd_dir)), "stream_failed_loads")


def test_stream_load_metrics_equals_batch(spark, odd_dir):
    _same(spark, streams.stream_load_metrics, metrics.collect_load_metrics, odd_dir)


def test_stream_status_board_equals_batch(spark, odd_dir):
    _same(spark, streams.stream_table_last_status, repair.table_last_status, odd_dir)


def test_stream_throttle_equals_batch(spark, odd_dir):
    got = spark_rows(streams.stream_throttle_alerts(spark, odd_dir))
    want = spark_rows(alerting.hourly_anomaly_report(spark, odd_dir).select("micro_batch", "alert_time", "total_anomalies"))
    assert_same_rows(got, want, "stream_throttle_alerts")


def test_stream_anomaly_counts(spark, odd_dir):
    got = spark_rows(streams.stream_anomaly_counts(spark, odd_dir))
    log = spark.read.parquet(f"{odd_dir}/anomaly_log.parquet")
    want = spark_rows(log.groupBy("table_name", "anomaly_type").agg(F.count("*"), F.max("detected_at")))
    assert_same_rows(got, want, "stream_anomaly_counts")


def test_stream_dedupe_messages(spark, odd_dir):
    got = streams.stream_dedupe_messages(spark, odd_dir)
    log = spark.read.parquet(f"{odd_dir}/load_messages.parquet").where("value is not null and length(value) > 0")
    assert got.count() == log.select("value").distinct().count() == got.select("value").distinct().count()


def test_stream_rolling_zscore_matches_commit_order(spark, odd_dir):
    # With one micro-batch the stream scores rows in (ingested_at, seq, count) order, which the
    # batch operator reproduces when given that order.
    from loadsentry.functions.text import batch_seq
    from loadsentry.operators.detectors import rolling_zscore
    from loadsentry.operators.windows import time_chunk

    got = spark_rows(streams.stream_rolling_zscore(spark, odd_dir).select(
        "table_name", "batch_id", "seq", "source_record_count", "zscore"))
    b = spark.read.parquet(f"{odd_dir}/load_batches.parquet").withColumn("seq", batch_seq("batch_id"))
    b = b.where("source_record_count is not null and seq is not null")
    want = rolling_zscore(b, "source_record_count", ["ingested_at", "seq", "source_record_count"], ["table_name"],
                          chunk=time_chunk("ingested_at", 86_400))
    want = want.select("table_name", "batch_id", "seq", F.col("source_record_count").cast("bigint"), "zscore")
    assert_same_rows(got, spark_rows(want), "stream_rolling_zscore")


@pytest.mark.parametrize("job,sql", [
    (storage.export_anomalies_csv, storage.EXPORT_ANOMALIES_CSV_SQL),
    (storage.anomalies_as_of, storage.ANOMALIES_AS_OF_SQL),
    (storage.idempotent_anomaly_append, storage.IDEMPOTENT_ANOMALY_APPEND_SQL),
], ids=["export_anomalies_csv", "anomalies_as_of", "idempotent_anomaly_append"])
def test_storage_jobs(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir)

