"""Percentiles, sinks and ids on the values where they are easiest to get wrong."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadsentry.functions.text import batch_seq
from loadsentry.operators.detectors import iqr_outliers
from loadsentry.operators.windows import magnitude_chunk
from loadsentry.session import shared_dir
from loadsentry.sources.sinks import export_csv, merge_by_key, read_as_of, read_csv_text, read_written, write_partitions


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/exactness-{uuid.uuid4().hex[:8]}"


def test_value_chunks_follow_the_order_of_values(spark):
    values = sorted([-5e6, -2.0, -1.5, -1e-9, 0.0, 1e-9, 0.25, 0.2501, 0.9, 1.0, 7.0, 1e12, float("inf")]) + [float("nan")]
    chunks = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(magnitude_chunk("v")).collect()]
    assert chunks == sorted(chunks) and len(set(chunks)) >= 12


def test_merge_keeps_earlier_totals_over_versions_and_replays(spark, folder):
    def merge(rows, version):
        add = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
        merged = merge_by_key(spark, spark.createDataFrame(rows, "k string, n bigint"), folder, add, version)
        return {r.k: r.n for r in merged.collect()}

    assert merge([("a", 1), ("b", 2)], 0) == {"a": 1, "b": 2}
    assert merge([("a", 10)], 1) == {"a": 11, "b": 2}
    assert merge([("c", 5)], 2) == merge([("c", 5)], 2) == {"a": 11, "b": 2, "c": 5}
    other = spark.createDataFrame([("a", 1, 1)], "k string, n bigint, extra int")
    with pytest.raises(Exception, match="(?i)columns|resolve"):
        merge_by_key(spark, other, folder, lambda df: df, 3)


def test_csv_keeps_spaces_and_writes_plain_numbers(spark, folder):
    rows = [(" x ", 1e-4), ("y", 12345678.5), ("z", 1e7), ("", None), ("w", -2.5)]
    export_csv(spark.createDataFrame(rows, "t string, v double"), folder)
    got = {r.t: r.v for r in read_csv_text(spark, folder, ["t", "v"]).collect()}
    assert got == {" x ": "0.0001", "y": "12345678.5", "z": "10000000.0", "": "", "w": "-2.5"}


def test_a_counter_with_a_line_feed_is_no_counter(spark):
    ids = spark.createDataFrame([("1220260301000000",), ("12\n20260301000000",)], "batch_id string")
    assert [r[0] for r in ids.select(batch_seq()).collect()] == [12, None]


def test_a_column_added_later_is_null_in_earlier_rows(spark, folder):
    write_partitions(spark.createDataFrame([(1, 1)], "v int, micro_batch int"), folder)
    write_partitions(spark.createDataFrame([(2, "new", 2)], "v int, note string, micro_batch int"), folder)
    schema = spark.createDataFrame([], "v int").schema
    assert {(r.v, r.note) for r in read_written(spark, folder, schema).collect()} == {(1, None), (2, "new")}
    assert [r.v for r in read_as_of(spark, folder, 1).collect()] == [1]
    assert read_written(spark, folder + "-none", schema).count() == 0
