"""Jobs about incidents and the load history, against their DuckDB SQL and on rows made up for single rules."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from loadsentry.operators.timelines import latest_values, with_sessions
from loadsentry.operators import timelines
from loadsentry.plans import repair, storage
MIDNIGHT = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.mark.parametrize("period", [1, 3000, 86_400])
def test_sessions_end_after_more_than_the_gap(spark, monkeypatch, period):
    monkeypatch.setattr(timelines, "chunk_seconds", lambda *_: period)
    # One run over midnight with a gap of exactly an hour, then a second more than that; b has its own.
    times = [("a", -5000), ("a", -1400), ("a", 2200), ("a", 2200), ("a", 5801), ("b", 2300), (None, 2300), (None, 5900), ("c", None)]
    rows = spark.createDataFrame([(k, None if t is None else at(t), t) for k, t in times], "k string, t timestamp, s long")
    found = {(r.k, r.s): r.session for r in with_sessions(rows, ["k"], "t", 3600).collect()}
    assert found == {("a", -5000): 1, ("a", -1400): 1, ("a", 2200): 1, ("a", 5801): 2, ("b", 2300): 1, (None, 2300): 1, (None, 5900): 1}


@pytest.mark.parametrize("period", [1, 100, 86_400])
def test_latest_values_at_or_before(spark, monkeypatch, period):
    monkeypatch.setattr(timelines, "chunk_seconds", lambda *_: period)
    readings = spark.createDataFrame([(at(-90_000), 1.0, None), (at(0), None, 5.0), (at(500), 2.0, None)],
                                     "t timestamp, x double, y double")
    times = spark.createDataFrame([(at(s),) for s in (-90_001, -90_000, -1, 0, 499, 500, 9_000_000, 500)] + [(None,)], "t timestamp")
    found = {(r.t.astimezone(timezone.utc) - MIDNIGHT).total_seconds(): (r.x, r.y) for r in latest_values(
        times, readings, "t", ["x", "y"]).collect()}
    assert found == {-90_001: (None, None), -90_000: (1, None), -1: (1, None), 0: (1, 5), 499: (1, 5), 500: (2, 5), 9_000_000: (2, 5)}


def test_every_load_row_is_in_history_or_quarantine(spark, odd_dir, tmp_path):
    history = repair.curate_load_history(spark, odd_dir, str(tmp_path))
    quarantined = repair.checked_part(spark, str(tmp_path), usable=False)
    assert quarantined.where("size(reasons) = 0").count() == 0 and quarantined.count() > 0
    total = spark.read.parquet(f"{odd_dir}/load_batches.parquet").count()
    assert history.agg(F.sum("copies")).first()[0] + quarantined.count() == total


def test_widening_keeps_stored_files(spark, odd_dir, tmp_path):
    stored = {}
    for part in ("earlier", "all", "none"):  # either part may be empty
        rows = spark.read.parquet(f"{odd_dir}/anomaly_log.parquet")
        kept = rows.where({"earlier": "detected_at < '2026-03-16'", "all": "true", "none": "false"}[part])
        kept.write.parquet(f"{tmp_path}/{part}/anomaly_log.parquet")
        table = storage.widen_anomaly_table(spark, f"{tmp_path}/{part}", f"{tmp_path}/work-{part}")
        assert len(table.columns) == 11 and table.count() == kept.count()
    folder = f"{tmp_path}/work-all/anomalies"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            columns = spark.read.parquet(f"{folder}/{name}").columns
            stored[len(columns)] = stored.get(len(columns), 0) + spark.read.parquet(f"{folder}/{name}").count()
    assert stored[10] == spark.read.parquet(f"{tmp_path}/earlier/anomaly_log.parquet").count() and stored[11] > 0
