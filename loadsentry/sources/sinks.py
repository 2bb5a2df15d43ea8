"""Sinks: checkpointed stream appends, idempotent anomaly partitions, metrics,
CSV reports, JSON publishing and keyed upserts.

Output paths are always arguments; nothing here invents a location.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadsentry.functions.times import utc_text


def write_table_stream(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "15 seconds",
                       fmt: str = "parquet", available_now: bool = False,
                       partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a table, checkpointed so a restart resumes exactly where it stopped.

    The file sink commits each micro-batch atomically through its metadata log,
    so a replayed batch after a failure is never written twice.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def write_partitions(df: DataFrame, path: str, partition_by: str = "micro_batch",
                     fmt: str = "parquet") -> None:
    """Write rows so that each ``partition_by`` value replaces its own partition only.

    Writing a monitor batch again (a replay after a failure) replaces that
    batch's rows instead of appending a second copy; other batches stay.
    """
    # Rebalance by the partition column: few files per partition, and adaptive
    # execution splits a partition that holds a large share of the rows.
    (df.hint("rebalance", partition_by).write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).save(path))


def read_as_of(spark: SparkSession, path: str, version: int, partition_by: str = "micro_batch",
               fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table written by :func:`write_partitions` as it stood after batch ``version``.

    The filter is on the partition column, so later batches are pruned
    without being listed or read.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).where(F.col(partition_by) <= F.lit(version))


def record_metrics(metrics: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append long-format metric rows (metric_name, metric_value, timestamp) in one write."""
    metrics.select("metric_name", "metric_value", "timestamp").write.format(fmt).mode("append").save(path)


def plain_number(c) -> Column:
    """A float as decimal text without an exponent; beyond 18 places or 20 digits it stays as Spark writes it."""
    text = c.cast("string")
    exact = c.try_cast("decimal(38,18)")
    digits = F.regexp_replace(F.regexp_replace(exact.cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E") & (exact != 0), digits).otherwise(text)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Render every column as the text a CSV report shows.

    Timestamps become ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, numbers plain
    decimal text, and nulls stay null (written as empty fields).
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(utc_text(F.col(field.name), micros=True).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "emptyValue": "", "nullValue": "", "encoding": "UTF-8", "lineSep": "\n"}


def export_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a report as CSV with a header and no index column.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled (no backslash escapes); null and empty text are both an empty
    field. With ``partition_by`` each value gets its own folder of CSV files
    (one attachment per alert).
    """
    writer = csv_text_columns(df).write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV report back, every column a string and empty fields as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def publish_json(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                 path: str | None = None) -> None:
    """Send each row's ``value`` as one unkeyed message.

    With ``fmt="kafka"`` the options carry the brokers and ``topic``; with
    ``fmt="text"`` the values become JSON lines under ``path``.
    """
    writer = messages.select("value").write.format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def read_if_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any other error is raised."""
    try:
        return spark.read.option("mergeSchema", "true").format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, whose older files may lack newer columns; no rows of ``schema`` if nothing was written."""
    stored = read_if_written(spark, path, fmt)
    return spark.createDataFrame([], schema) if stored is None else stored


def merge_by_key(spark: SparkSession, updates: DataFrame, base: str, combine, version: int,
                 fmt: str = "parquet") -> DataFrame:
    """Upsert ``updates`` into the keyed table under ``base`` and return the merged table.

    ``combine`` turns the union of the stored rows and ``updates`` into one
    row per key (for example "newest wins" plus summed counters). The merged
    table is written as partition ``version=<version>`` beside the earlier
    versions; the current table is the highest version. Writing the same
    ``version`` again (a replayed micro-batch) merges against the same
    predecessor and replaces that version, so a replay changes nothing. Raises
    when the stored columns differ from those of ``updates``.
    """
    combined = updates
    stored = read_if_written(spark, base, fmt)
    if stored is not None:
        previous = stored.where(F.col("version") < version).agg(F.max("version")).first()[0]
        if previous is not None:
            combined = stored.where(F.col("version") == previous).drop("version").unionByName(updates)
    merged = combine(combined).select(*updates.columns).withColumn("version", F.lit(version))
    write_partitions(merged, base, "version", fmt)
    return read_written(spark, base, merged.schema, fmt).where(F.col("version") == version).drop("version")
