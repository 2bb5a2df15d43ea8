"""Readers of the monitor's tables.

Tables are Parquet by default and are read with explicit schemas where the
jobs depend on column types, so that a drifted file fails loudly instead of
silently widening a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsentry import schemas

# Table name -> fixed schema used when the table is read as a stream.
STREAM_SCHEMAS = {
    "load_batches": schemas.LOAD_BATCHES_SCHEMA,
    "load_messages": schemas.TOPIC_SCHEMA,
    "anomaly_log": schemas.ANOMALY_LOG_SCHEMA,
    "metric_points": schemas.METRIC_SCHEMA,
    "load_verdicts": schemas.VERDICT_SCHEMA,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table as a batch DataFrame."""
    return spark.read.format(fmt).load(table_path(data_dir, name, fmt))


def stream_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path that streams table ``name``: its folder, or a one-file glob when it is a single file.

    The file source only watches folders or glob patterns; ``{name}``
    braces make a pattern that matches exactly that table.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.{fmt}}}"


def read_table_stream(spark: SparkSession, path: str, name: str | None = None,
                      fmt: str = "parquet", schema=None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows appended to a table (new files) with a fixed schema.

    ``max_files_per_trigger`` bounds each micro-batch, which in turn bounds the
    work any single task does in the stateful operators downstream.
    """
    schema = schema or STREAM_SCHEMAS[name]
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
