"""Health and failure reports per monitored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.functions.text import exact_failed, failed_filter
from loadsentry.functions.times import seconds_between, utc_day, utc_floor, wire_time
from loadsentry.operators import health
from loadsentry.plans.common import SQL_SEQ, load_batches, sql_wire_time, with_seq

COUNT = "source_record_count"


def table_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health card per table: loads, failures and rate, corrupt, spike and null counts, median, last commit."""
    card = health.health_card(load_batches(spark, data_dir), ["table_name"])
    return card.select("table_name", "loads", "failed", "failure_rate", "corrupt", "spikes", "null_counts",
                       "median_count", "last_ingested_at")


TABLE_LOAD_HEALTH_SQL = """
SELECT table_name, count(*) AS loads, count(*) FILTER (WHERE process_status = 'failed') AS failed,
       (count(*) FILTER (WHERE process_status = 'failed')) / count(*) AS failure_rate,
       count(*) FILTER (WHERE source_record_count < 0) AS corrupt,
       count(*) FILTER (WHERE source_record_count >= 1000000) AS spikes,
       count(*) FILTER (WHERE source_record_count IS NULL) AS null_counts,
       median(source_record_count::DOUBLE) FILTER (WHERE source_record_count BETWEEN 0 AND 999999) AS median_count,
       max(ingested_at) AS last_ingested_at
FROM load_batches GROUP BY table_name
"""


def hourly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of each table per UTC hour of load start."""
    rows = (load_batches(spark, data_dir)
            .withColumn("start", wire_time("table_timestamp"))
            .where(F.col("start").isNotNull())
            .withColumn("hour", utc_floor("start", 3600)))
    return (rows.groupBy("table_name", "hour")
                .agg(F.count(F.lit(1)).alias("loads"),
                     F.sum(exact_failed().cast("long")).alias("failed"))
                .withColumn("failure_rate", F.col("failed") / F.col("loads")))


HOURLY_FAILURE_RATE_SQL = f"""
WITH s AS (SELECT *, {sql_wire_time('table_timestamp')} AS start FROM load_batches)
SELECT table_name, time_bucket(INTERVAL 1 HOUR, start) AS hour, count(*) AS loads,
       count(*) FILTER (WHERE process_status = 'failed') AS failed,
       (count(*) FILTER (WHERE process_status = 'failed')) / count(*) AS failure_rate
FROM s WHERE start IS NOT NULL GROUP BY ALL
"""


def top_failing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tables with the most failed loads on each UTC day."""
    failed = (load_batches(spark, data_dir)
              .where(failed_filter() & F.col("table_name").isNotNull())
              .groupBy(utc_day("ingested_at").alias("day"), "table_name")
              .agg(F.count(F.lit(1)).alias("failed")))
    top = health.top_per_group(failed, ["day"], [F.col("failed").desc(), F.col("table_name").asc()], 5)
    return top.select("day", F.col("rank").cast("int"), "table_name", "failed")


TOP_FAILING_TABLES_SQL = """
WITH f AS (
  SELECT CAST(ingested_at AS DATE) AS day, table_name, count(*) AS failed
  FROM load_batches WHERE process_status = 'failed' AND table_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY failed DESC, table_name) AS rank FROM f)
SELECT day, CAST(rank AS INTEGER) AS rank, table_name, failed FROM r WHERE rank <= 5
"""


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads committed more than an hour after they started."""
    rows = (load_batches(spark, data_dir)
            .withColumn("start_time", wire_time("table_timestamp"))
            .where(F.col("start_time").isNotNull())
            .withColumn("delay_s", seconds_between("start_time", "ingested_at")))
    return rows.where(F.col("delay_s") > 3600).select("batch_id", "table_name", "start_time", "ingested_at", "delay_s")


LATE_LOADS_SQL = f"""
WITH s AS (SELECT *, {sql_wire_time('table_timestamp')} AS start_time FROM load_batches),
d AS (SELECT *, (epoch_us(ingested_at) - epoch_us(start_time)) / 1e6 AS delay_s FROM s WHERE start_time IS NOT NULL)
SELECT batch_id, table_name, start_time, ingested_at, delay_s FROM d WHERE delay_s > 3600
"""


def error_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed loads per normalised error message, tables affected, first and last occurrence."""
    rows = load_batches(spark, data_dir).where(failed_filter())
    return (rows.groupBy(health.normalized_message("error_message").alias("message"))
                .agg(F.count(F.lit(1)).alias("failures"),
                     F.count_distinct("table_name").alias("tables"),
                     F.min("ingested_at").alias("first_seen"),
                     F.max("ingested_at").alias("last_seen")))


_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
ERROR_MESSAGE_COUNTS_SQL = f"""
WITH m AS (
  SELECT *, lower(regexp_replace(error_message, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS msg
  FROM load_batches WHERE process_status = 'failed')
SELECT CASE WHEN msg IS NULL OR msg = '' THEN '(none)' ELSE msg END AS message, count(*) AS failures,
       count(DISTINCT table_name) AS tables, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM m GROUP BY 1
"""


def distinct_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct tables loaded per UTC day (HyperLogLog++, 1% rsd)."""
    return (load_batches(spark, data_dir)
            .groupBy(utc_day("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.approx_count_distinct("table_name", rsd=0.01).cast("double").alias("tables_approx")))


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest lateness per table."""
    rows = (load_batches(spark, data_dir)
            .withColumn("lateness_s", seconds_between(wire_time("table_timestamp"), "ingested_at"))
            .where(F.col("lateness_s").isNotNull()))
    q = F.percentile_approx("lateness_s", [0.5, 0.95, 0.99], 10_000)
    return (rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("loads"), q.alias("_q"))
                .select("table_name", "loads", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                        F.col("_q")[2].alias("p99")))


def load_latency_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and UTC hour of commit: loads, rows loaded, mean load duration and ingest latency."""
    b = load_batches(spark, data_dir)
    start, end = wire_time("table_timestamp"), wire_time("batch_end_timestamp")
    v = F.col(COUNT)
    return (b.groupBy("table_name", utc_floor("ingested_at", 3600).alias("hour"))
             .agg(F.count(F.lit(1)).alias("loads"),
                  F.coalesce(F.sum(F.when(v >= 0, v.cast("bigint"))), F.lit(0).cast("bigint")).alias("rows_loaded"),
                  F.avg(seconds_between(start, end)).alias("avg_duration_s"),
                  F.avg(seconds_between(end, "ingested_at")).alias("avg_latency_s")))


LOAD_LATENCY_THROUGHPUT_SQL = f"""
WITH t AS (SELECT *, {sql_wire_time('table_timestamp')} AS s, {sql_wire_time('batch_end_timestamp')} AS e FROM load_batches)
SELECT table_name, date_trunc('hour', ingested_at) AS hour, count(*) AS loads,
       coalesce(sum(source_record_count) FILTER (WHERE source_record_count >= 0), 0)::BIGINT AS rows_loaded,
       avg((epoch_us(e) - epoch_us(s)) / 1e6) AS avg_duration_s,
       avg((epoch_us(ingested_at) - epoch_us(e)) / 1e6) AS avg_latency_s
FROM t GROUP BY ALL
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failed loads per table, their length and when the table recovered."""
    b = with_seq(load_batches(spark, data_dir)).where(F.col("table_name").isNotNull() & F.col("seq").isNotNull())
    order = ["seq", "ingested_at", "batch_id"] + [c for c in b.columns if c not in ("seq", "ingested_at", "batch_id")]
    return health.failure_streaks(b, ["table_name"], order)


FAILURE_STREAKS_SQL = f"""
WITH k AS (SELECT *, {SQL_SEQ} AS seq FROM load_batches),
o AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY seq, ingested_at, batch_id, run_id, table_id,
           table_timestamp, load_timestamp, process_stage, process_status, error_message, source_record_count,
           batch_start_timestamp, batch_end_timestamp) AS pos,
         coalesce(process_status = 'failed', false) AS f
  FROM k WHERE table_name IS NOT NULL AND seq IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN f THEN 0 ELSE 1 END) OVER (PARTITION BY table_name ORDER BY pos) AS grp FROM o),
s AS (
  SELECT table_name, grp, arg_min(batch_id, pos) AS first_batch_id, arg_max(batch_id, pos) AS last_batch_id,
         count(*) AS streak_rows, arg_min(ingested_at, pos) AS started_at, arg_max(ingested_at, pos) AS ended_at,
         max(pos) AS last_pos
  FROM g WHERE f GROUP BY table_name, grp)
SELECT s.table_name, first_batch_id, last_batch_id, streak_rows, started_at, ended_at,
       (SELECT arg_min(o.ingested_at, o.pos) FROM o WHERE o.table_name = s.table_name AND o.pos > s.last_pos
          AND o.process_status = 'success') AS recovered_at
FROM s
"""
