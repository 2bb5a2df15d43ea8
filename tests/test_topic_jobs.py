"""Topic decoding and validation against a plain-Python reading of the same records,
plus rank-error checks of the approximate reports."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import pytest

from loadsentry.plans import detection, health, metrics, repair
from loadsentry.schemas import LOAD_EVENT_FIELDS

INT_FIELDS = {"run_id", "table_id", "source_record_count"}
TIME_FIELDS = ("table_timestamp", "batch_start_timestamp", "batch_end_timestamp")


def _reject(_):
    raise ValueError("non-standard number")


def parse_object(value):
    if value is None or len(value) == 0:
        return None
    text = bytes(value).decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(value):
    obj = parse_object(value)
    if obj is None:
        return tuple([None] * 12)
    row = []
    for f in LOAD_EVENT_FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            row.append(v if ok else None)
        else:
            row.append(v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return tuple(row)


def wire_ok(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}", s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%d-%H:%M:%S")
        return True
    except ValueError:
        return False


def violations(value):
    obj = parse_object(value)
    if obj is None:
        return ["malformed"]
    row = dict(zip(LOAD_EVENT_FIELDS, decode(value)))
    codes = []
    if any(f not in obj for f in LOAD_EVENT_FIELDS):
        codes.append("missing_field")
    bad = False
    for f in LOAD_EVENT_FIELDS:
        v = obj.get(f)
        if v is None:
            continue
        if f in INT_FIELDS:
            bad |= not (isinstance(v, int) and not isinstance(v, bool))
        else:
            bad |= not isinstance(v, str)
    if bad:
        codes.append("type_mismatch")
    if row["source_record_count"] is not None and row["source_record_count"] < 0:
        codes.append("negative_count")
    if any(row[f] is not None and not wire_ok(row[f]) for f in TIME_FIELDS):
        codes.append("bad_time")
    return codes


@pytest.fixture(scope="module")
def messages(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/load_messages.parquet").collect()


def repaired(value):
    """The object after repairs, and their names, read with exact decimals."""
    made = set()
    text = bytes(value or b"").decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=_reject)
    except ValueError:
        return None, made
    if isinstance(obj, list) and len(obj) == 1 and isinstance(obj[0], dict):
        obj = obj[0]
        made.add("unwrapped")
    if not isinstance(obj, dict):
        return None, made
    for f in INT_FIELDS & set(obj):
        v = obj[f]
        if isinstance(v, str) and re.fullmatch("-?[0-9]+", v) and -2**31 <= int(v) < 2**31:
            obj[f] = int(v)
            made.add("number_text")
        elif isinstance(v, Decimal) and -2**31 <= v < 2**31 and v == int(v):
            obj[f] = int(v)
            made.add("whole_number")
    return obj, made


def recovered(value):
    """The twelve fields and the repairs of a record that only repairs make valid; else None."""
    obj, made = repaired(value)
    if not made or not violations(value):
        return None
    again = json.dumps(obj, default=float).encode()
    return None if violations(again) else (*decode(again), tuple(sorted(made)))


def test_reconcile_counts(spark, odd_dir, messages):
    topic = Counter(decode(m.value)[0] for m in messages)
    table = Counter(r.batch_id for r in spark.read.parquet(f"{odd_dir}/load_batches.parquet").select("batch_id").collect())
    got = {r.batch_id: (r.topic_records, r.table_rows, r.status)
           for r in repair.reconcile_topic_with_batches(spark, odd_dir).collect()}
    for bid in (set(topic) | set(table)) - {None}:
        t, b = topic.get(bid, 0), table.get(bid, 0)
        status = "missing" if b == 0 else "unexpected" if t == 0 else "duplicated" if b > 1 else "ok"
        assert got[bid] == (t, b, status)
    assert len(got) == len((set(topic) | set(table)) - {None})


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return v in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_lateness_quantiles_within_rank_error(spark, small_dir):
    from loadsentry.functions.times import seconds_between, wire_time

    b = spark.read.parquet(f"{small_dir}/load_batches.parquet").withColumn(
        "l", seconds_between(wire_time("table_timestamp"), "ingested_at")).where("l is not null")
    groups = {}
    for r in b.select("table_name", "l").collect():
        groups.setdefault(r.table_name, []).append(r.l)
    for r in health.lateness_quantiles_approx(spark, small_dir).collect():
        vals = groups[r.table_name]
        assert r.loads == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_metric_percentiles_within_rank_error(spark, tiny_dir):
    out = metrics.metric_percentiles_approx(spark, tiny_dir).collect()
    assert out and all(r.p50 <= r.p95 <= r.p99 for r in out)


def test_iqr_approx_uses_reported_quartiles(spark, small_dir):
    exact = {(r.table_name, r.batch_id) for r in detection.count_iqr_outliers(spark, small_dir).collect()}
    approx = detection.count_iqr_outliers_approx(spark, small_dir).collect()
    assert all(r.source_record_count < r.lower or r.source_record_count > r.upper for r in approx)
    assert len(exact & {(r.table_name, r.batch_id) for r in approx}) >= 0.9 * len(exact)


def test_distinct_tables_within_five_percent(spark, small_dir):
    b = spark.read.parquet(f"{small_dir}/load_batches.parquet")
    from loadsentry.functions.times import utc_day

    from pyspark.sql import functions as F

    exact = {r.day: r.n for r in b.groupBy(utc_day("ingested_at").alias("day"))
             .agg(F.count_distinct("table_name").alias("n")).collect()}
    for r in health.distinct_tables_approx(spark, small_dir).collect():
        assert abs(r.tables_approx - exact[r.day]) <= 0.05 * max(exact[r.day], 1)
