"""Repair and bookkeeping jobs: dedupe, typed view, verdicts, status board, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.operators import repair
from loadsentry.plans.common import SQL_SEQ, load_batches, sql_iso_time, sql_wire_time
from loadsentry.plans.streams import merge_new_rows, stream_table_last_status
from loadsentry.session import new_work_dir
from loadsentry.sources.tables import read_table
from loadsentry.sources.topic import parse_events


def dedupe_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load (batch_id): the first committed, undoing replays and redeliveries."""
    return repair.first_committed(load_batches(spark, data_dir))


DEDUPE_LOAD_BATCHES_SQL = """
SELECT DISTINCT ON (batch_id) *
FROM load_batches WHERE batch_id IS NOT NULL
ORDER BY batch_id, ingested_at, run_id NULLS FIRST, table_id NULLS FIRST, table_name NULLS FIRST,
         table_timestamp NULLS FIRST, load_timestamp NULLS FIRST, process_stage NULLS FIRST,
         process_status NULLS FIRST, error_message NULLS FIRST, source_record_count NULLS FIRST,
         batch_start_timestamp NULLS FIRST, batch_end_timestamp NULLS FIRST
"""


def curate_load_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A history table with one cleaned, typed row per load, and a quarantine table with the reasons for all other rows.

    The unusable rows are the quarantine table, the usable ones feed the history. Each part is
    written on its own, as rows written in one go would first be sorted by part.
    """
    work = work or new_work_dir(spark, "history")
    batches = load_batches(spark, data_dir)
    checked = repair.checked_loads(batches)
    for usable in (True, False):
        checked.where((F.size("reasons") == 0) == usable).write.mode("overwrite").parquet(
            f"{work}/checked/usable={str(usable).lower()}")
    repair.load_history(checked_part(spark, work, usable=True), batches.columns).write.mode("overwrite").parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def checked_part(spark: SparkSession, work: str, usable: bool) -> DataFrame:
    """The usable or the quarantined rows of :func:`curate_load_history`."""
    return spark.read.parquet(f"{work}/checked").where(F.col("usable") == usable).drop("usable")


CURATE_LOAD_HISTORY_SQL = f"""
WITH c AS (
  SELECT *, lower(trim(table_name, ' ')) AS tn, lower(trim(process_status, ' ')) AS ps,
         coalesce({sql_wire_time('table_timestamp')}, {sql_iso_time('table_timestamp')}) AS st,
         coalesce({sql_wire_time('batch_end_timestamp')}, {sql_iso_time('batch_end_timestamp')}) AS et
  FROM load_batches),
u AS (SELECT *, count(*) OVER (PARTITION BY batch_id) AS copies FROM c
      WHERE batch_id IS NOT NULL AND tn <> '' AND ps IN ('success', 'failed') AND st IS NOT NULL)
SELECT DISTINCT ON (batch_id) batch_id, run_id, table_id, tn AS table_name, process_stage, ps AS process_status, error_message,
       CASE WHEN source_record_count >= 0 THEN source_record_count END AS record_count, st AS start_time, et AS end_time,
       ingested_at, copies
FROM u
ORDER BY batch_id, ingested_at, run_id NULLS FIRST, table_id NULLS FIRST, table_name NULLS FIRST,
         table_timestamp NULLS FIRST, load_timestamp NULLS FIRST, process_stage NULLS FIRST,
         process_status NULLS FIRST, error_message NULLS FIRST, source_record_count NULLS FIRST,
         batch_start_timestamp NULLS FIRST, batch_end_timestamp NULLS FIRST
"""


def typed_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches table with the producer counter and typed start, end and load times."""
    return repair.typed_loads(load_batches(spark, data_dir))


TYPED_LOAD_BATCHES_SQL = f"""
SELECT *, {SQL_SEQ} AS seq, {sql_wire_time('table_timestamp')} AS start_time,
       {sql_wire_time('batch_end_timestamp')} AS end_time, {sql_wire_time('load_timestamp')} AS load_time
FROM load_batches
"""


def latest_verdicts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upsert reviewers' labels into the current verdict per load (newest review wins).

    Called again with the same ``work``, only reviews added since then are read and merged.
    """
    return merge_new_rows(spark, data_dir, "load_verdicts", work or new_work_dir(spark, "verdicts"),
                          repair.current_verdicts, repair.current_verdicts)


LATEST_VERDICTS_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY reviewed_at DESC, is_incident IS NULL,
                               is_incident DESC, reviewer, comment NULLS FIRST) AS k,
         count(*) OVER (PARTITION BY batch_id) AS reviews
  FROM load_verdicts)
SELECT batch_id, is_incident, reviewed_at, reviewer, comment, reviews FROM k WHERE k = 1
"""


def table_last_status(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upsert the status board: per table, its latest load and its last successful commit.

    Called again with the same ``work``, only loads added since then are read and merged.
    """
    return stream_table_last_status(spark, data_dir, work or new_work_dir(spark, "status"))


TABLE_LAST_STATUS_SQL = f"""
WITH k AS (SELECT *, {SQL_SEQ} AS seq FROM load_batches),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY seq DESC, ingested_at DESC, batch_id DESC) AS rn
      FROM k WHERE table_name IS NOT NULL AND seq IS NOT NULL),
a AS (SELECT table_name, max(ingested_at) FILTER (WHERE process_status = 'success') AS last_success_at,
             count(*) AS loads FROM r GROUP BY table_name)
SELECT r.table_name, r.batch_id AS last_batch_id, r.process_status AS last_status,
       CAST(r.source_record_count AS BIGINT) AS last_count, r.ingested_at AS last_ingested_at,
       a.last_success_at, a.loads
FROM r JOIN a USING (table_name) WHERE r.rn = 1
"""


def reconcile_topic_with_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once audit: how often each load appears in the topic and in the batches table."""
    topic = parse_events(read_table(spark, data_dir, "load_messages")).select("batch_id")
    return repair.reconcile(topic, load_batches(spark, data_dir).select("batch_id"))

