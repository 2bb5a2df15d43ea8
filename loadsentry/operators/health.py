"""Per-table load health: failure runs and summary cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsentry.functions.text import exact_failed, exact_success
from loadsentry.operators.common import join_on_keys
from loadsentry.operators.windows import running_totals, value_chunk

# Unicode white space (what a text editor treats as blank), for trimming messages.
UNICODE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normalized_message(c: str = "error_message") -> Column:
    """Error text without edge white space, lower-cased; null or empty becomes ``(none)``."""
    trimmed = F.regexp_replace(F.col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    low = F.lower(trimmed)
    return F.when(low.isNull() | (low == ""), F.lit("(none)")).otherwise(low)


def failure_streaks(df: DataFrame, keys: list[str], order: list[str], time: str = "ingested_at",
                    first: str = "batch_id", chunk: Column | None = None,
                    chunk_width: int = 1 << 16) -> DataFrame:
    """Maximal runs of consecutive failed loads per key, and when the key recovered.

    A row's run is identified by the number of non-failed rows before it in
    its key; the recovery is the first exact ``success`` row after the run,
    found by numbering success rows. Both counts are exact running totals over
    chunks of the leading order column, so no key has to fit in one task.
    Output: keys, ``first_batch_id``, ``last_batch_id``, ``streak_rows``,
    ``started_at``, ``ended_at``, ``recovered_at``.
    """
    chunk = chunk if chunk is not None else value_chunk(order[0], chunk_width)
    counted = running_totals(
        df.withColumn("_failed", exact_failed("process_status"))
          .withColumn("_success", exact_success("process_status")),
        keys, order,
        {"_ok_before": (~F.col("_failed")).cast("long"), "_succ_before": F.col("_success").cast("long")},
        chunk)
    pos = F.struct(*[F.col(c) for c in order])
    streaks = (counted.where("_failed")
               .groupBy(*keys, "_ok_before")
               .agg(F.min_by(first, pos).alias("first_batch_id"),
                    F.max_by(first, pos).alias("last_batch_id"),
                    F.count(F.lit(1)).alias("streak_rows"),
                    F.min_by(time, pos).alias("started_at"),
                    F.max_by(time, pos).alias("ended_at"),
                    F.max_by("_succ_before", pos).alias("_succ_seen")))
    recoveries = (counted.where("_success")
                  .select(*keys, (F.col("_succ_before") + 1).alias("_succ_rank"), F.col(time).alias("recovered_at")))
    out = join_on_keys(streaks.withColumn("_succ_rank", F.col("_succ_seen") + 1), recoveries,
                       keys + ["_succ_rank"], "left")
    return out.select(*keys, "first_batch_id", "last_batch_id", "streak_rows", "started_at", "ended_at",
                      "recovered_at")


def health_card(df: DataFrame, keys: list[str], value: str = "source_record_count",
                time: str = "ingested_at", spike: int = 1_000_000) -> DataFrame:
    """Loads, failures, failure rate, corrupt/spike/null counts, typical count and last commit per key.

    ``median_count`` is the exact median of counts between 0 and
    ``spike - 1``; it keeps one counter per distinct count of the group.
    """
    v = F.col(value)
    failed = exact_failed("process_status").cast("long")
    normal = F.when((v >= 0) & (v < spike), v.cast("double"))
    return (df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum(failed).alias("failed"),
        F.sum(F.when(v < 0, 1).otherwise(0)).cast("bigint").alias("corrupt"),
        F.sum(F.when(v >= spike, 1).otherwise(0)).cast("bigint").alias("spikes"),
        F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("bigint").alias("null_counts"),
        F.median(normal).alias("median_count"),
        F.max(time).alias("last_ingested_at"))
        .withColumn("failure_rate", F.col("failed") / F.col("loads")))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k (ties broken by ``order``)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
