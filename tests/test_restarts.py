"""Stop, add input, resume: nothing is lost or written twice, and the throttle remembers."""

import glob
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from loadsentry.operators import alerts
from loadsentry.plans import alerting, repair, streams
from loadsentry.schemas import ALERT_SCHEMA, TOPIC_SCHEMA
from loadsentry.sources.sinks import CSV_OPTIONS
from loadsentry.streaming.monitor import read_monitored
from tests.oracle import assert_same_rows, spark_rows


def _write_parts(df, folder, key, parts):
    """Write ``df`` as ``parts`` files ordered by ``key``; return their paths."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _in_steps(spark, table, name, key, job):
    """Results of ``job`` on ``table`` whole, and of calling it again after each third of the rows was added."""
    root = tempfile.mkdtemp(prefix="steps-")
    table.write.parquet(f"{root}/whole/{name}.parquet")
    for path in _write_parts(table.withColumn("_k", key), f"{root}/staged", "_k", 3):
        spark.read.parquet(path).drop("_k").coalesce(1).write.mode("append").parquet(f"{root}/grown/{name}.parquet")
        got = job(spark, f"{root}/grown", f"{root}/work")
    return got, job(spark, f"{root}/whole"), f"{root}/work"


def test_throttle_goes_on_after_a_stop(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/anomaly_log.parquet")
    got, whole, work = _in_steps(spark, log, "anomaly_log", F.col("micro_batch"), streams.stream_throttle_alerts)
    assert_same_rows(spark_rows(got), spark_rows(whole), "throttle across restarts")
    want = alerts.hourly_reports(alerts.batch_candidates(log))
    assert_same_rows(spark_rows(spark.read.parquet(f"{work}/alerts").select(*want.columns)), spark_rows(want), "reports")


def test_report_goes_on_after_a_stop_with_one_whole_file_per_alert(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/anomaly_log.parquet")
    got, whole, work = _in_steps(spark, log, "anomaly_log", F.col("micro_batch"), alerting.hourly_anomaly_report)
    assert_same_rows(spark_rows(got), spark_rows(whole), "reports across restarts")
    files = {}
    for path in glob.glob(f"{work}/attachments/*/alert=*/*.csv"):
        files.setdefault(int(re.search("alert=([0-9]+)", path)[1]), []).append(path)
    assert {a: len(f) for a, f in files.items()} == {r.micro_batch: 1 for r in got.collect()}
    alert = max(got.collect(), key=lambda r: r.total_anomalies)
    attached = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(files[alert.micro_batch][0])
    assert attached.columns == log.columns and attached.count() == alert.total_anomalies
    assert {r.micro_batch for r in attached.select("micro_batch").distinct().collect()} == {str(alert.micro_batch)}


def test_keyed_tables_merge_only_what_is_new(spark, odd_dir):
    for job, name, time in ((repair.latest_verdicts, "load_verdicts", "reviewed_at"), (repair.table_last_status, "load_batches", "ingested_at")):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        got, whole, _ = _in_steps(spark, table, name, F.unix_micros(time), job)
        assert_same_rows(spark_rows(got), spark_rows(whole), name)
        empty = tempfile.mkdtemp(prefix="empty-")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
        assert job(spark, empty).collect() == []


def test_load_metrics_write_only_changed_minutes(spark, odd_dir):
    loads = spark.read.parquet(f"{odd_dir}/load_batches.parquet")
    got, whole, work = _in_steps(spark, loads, "load_batches", F.unix_micros("ingested_at"), streams.stream_load_metrics)
    assert_same_rows(spark_rows(got), spark_rows(whole), "load metrics across restarts")
    written = spark.read.parquet(f"{work}/metrics")
    assert written.select("epoch").distinct().count() == 3 and written.count() <= got.count() + 4  # two minutes lie on an edge


def test_monitor_judges_slots_whole_however_they_arrive(spark, odd_dir):
    loads = spark.read.parquet(f"{odd_dir}/load_batches.parquet")
    # Rows of the same slot land in different steps.
    got, whole, work = _in_steps(spark, loads, "load_batches", F.pmod(F.xxhash64("batch_id", "source_record_count"), F.lit(1000)),
                                 streams.monitor_load_anomalies)
    assert_same_rows(spark_rows(got), spark_rows(whole), "monitor across restarts")
    raised = read_monitored(spark, work, "alerts", ALERT_SCHEMA)
    assert raised.count() == raised.select("micro_batch").distinct().count() == got.select("micro_batch").distinct().count()


def test_rolling_zscore_goes_on_after_a_stop(spark, odd_dir):
    loads = spark.read.parquet(f"{odd_dir}/load_batches.parquet")
    got, whole, _ = _in_steps(spark, loads, "load_batches", F.unix_micros("ingested_at"), streams.stream_rolling_zscore)
    assert whole.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(whole), "rolling z-score across restarts")
