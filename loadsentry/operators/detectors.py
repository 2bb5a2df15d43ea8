"""Anomaly detectors over load events.

Rule detectors (failed loads, z-scores), distribution detectors (whole-group
z-score, interquartile range), sequence detectors (moving-average deviation,
gaps between loads) and the concatenation the monitor writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.functions.text import failed_filter
from loadsentry.operators.common import join_on_keys
from loadsentry.operators.windows import HALO, trailing_frame, value_chunk

# Columns of a load that an anomaly row carries.
ANOMALY_COLUMNS = ["batch_id", "process_status", "source_record_count", "table_name", "load_timestamp"]

# Sentinel the anomaly table uses for "no z-score".
NO_ZSCORE = -9999.0


def _anomaly_cols(df: DataFrame) -> list[Column]:
    return [F.col(c).cast("bigint").alias(c) if c == "source_record_count" else F.col(c)
            for c in ANOMALY_COLUMNS]


def failed_loads(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every load whose status is exactly ``failed``, as anomaly rows with a null z-score.

    ``FAILED``, `` failed`` and null do not match. Repeated rows stay repeated.
    """
    return df.where(failed_filter("process_status")).select(
        *_anomaly_cols(df), F.lit("failed").alias("anomaly_type"),
        F.lit(None).cast("double").alias("zscore"), *keep)


def latest_zscore(df: DataFrame, value: str = "source_record_count", order_by: str = "batch_id",
                  group_by: str = "micro_batch", n: int = 10, threshold: float = 2.5) -> DataFrame:
    """Z-test the latest row of each group against the group's last ``n`` values.

    Rows with a null value are skipped. Rows sort by ``order_by`` (nulls
    first) then by value; the last ``n`` form the window and the last one is
    tested, itself included in the mean and the population deviation (a zero
    deviation counts as 1.0), so ``abs(z) <= sqrt(n - 1)``. One row per
    group: the tested row's columns plus ``window_rows``, ``mean``, ``std``,
    ``zscore`` and ``flagged`` (``abs(z) >= threshold``).

    The row_number filter is planned as a window group limit, so only ``n``
    rows per group and input partition cross the shuffle, however large a
    group is.
    """
    extra = [c for c in ANOMALY_COLUMNS if c not in (value, order_by)]
    newest = Window.partitionBy(group_by).orderBy(
        F.col(order_by).desc_nulls_last(), F.col(value).desc(), *[F.col(c).desc_nulls_last() for c in extra])
    ranked = (df.where(F.col(value).isNotNull())
                .withColumn("_rn", F.row_number().over(newest))
                .where(F.col("_rn") <= n))
    row_cols = list(dict.fromkeys(ANOMALY_COLUMNS + [order_by, value]))
    stats = ranked.groupBy(group_by).agg(
        F.count(F.lit(1)).cast("int").alias("window_rows"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.stddev_pop(F.col(value).cast("double")).alias("_std"),
        F.min_by(F.struct(*[F.col(c) for c in row_cols]), F.col("_rn")).alias("_last"))
    std = F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
    z = (F.col(f"_last.{value}").cast("double") - F.col("mean")) / F.col("std")
    return (stats.withColumn("std", std)
                 .withColumn("zscore", z)
                 .withColumn("flagged", F.abs(F.col("zscore")) >= F.lit(threshold))
                 .select(group_by, *[F.col(f"_last.{c}").alias(c) for c in row_cols],
                         "window_rows", "mean", "std", "zscore", "flagged"))


def zscore_anomalies(latest: DataFrame, group_by: str = "micro_batch") -> DataFrame:
    """Anomaly rows (type ``zscore``) for the flagged groups of :func:`latest_zscore`."""
    return latest.where("flagged").select(
        *_anomaly_cols(latest), F.lit("zscore").alias("anomaly_type"),
        F.col("zscore"), F.col(group_by))


def detect_anomalies(df: DataFrame, group_by: str = "micro_batch", rules: bool = True,
                     forest: bool = False, n: int = 10, threshold: float = 2.5,
                     order_by: str = "batch_id", forest_options: dict | None = None) -> DataFrame:
    """Concatenate the enabled detectors per monitor batch, without deduplication.

    Rules: the latest-row z-score of each batch and every failed load. The
    forest (off by default) adds rows an isolation forest fitted on each batch
    predicts as outliers, with ``iso_pred = -1``. A failed spike appears once
    per detector that fires.
    """
    parts = []
    if rules:
        parts.append(zscore_anomalies(latest_zscore(df, order_by=order_by, group_by=group_by,
                                                    n=n, threshold=threshold), group_by))
        parts.append(failed_loads(df, keep=(group_by,)))
    if forest:
        from loadsentry.operators.forest import forest_anomalies
        parts.append(forest_anomalies(df, group_by=group_by, **(forest_options or {})))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    if "iso_pred" not in out.columns:
        out = out.withColumn("iso_pred", F.lit(None).cast("int"))
    return out


def normalize_anomalies(df: DataFrame, repair_text: bool = False) -> DataFrame:
    """Give every anomaly column its intended default.

    zscore null (or NaN) becomes -9999.0; process_status, table_name and
    anomaly_type null become ``unknown``; load_timestamp null becomes the empty
    string. With ``repair_text`` the texts ``None`` and ``nan`` (what a
    string conversion of a missing value leaves behind) count as missing too.
    """
    def missing(c: str) -> Column:
        m = F.col(c).isNull()
        if repair_text:
            m = m | F.col(c).isin("None", "nan")
        return m

    out = df
    for c in ("process_status", "table_name", "anomaly_type"):
        if c in df.columns:
            out = out.withColumn(c, F.when(missing(c), F.lit("unknown")).otherwise(F.col(c)))
    if "load_timestamp" in df.columns:
        out = out.withColumn("load_timestamp",
                             F.when(missing("load_timestamp"), F.lit("")).otherwise(F.col("load_timestamp")))
    if "zscore" in df.columns:
        out = out.withColumn("zscore", F.when(F.col("zscore").isNull() | F.isnan("zscore"),
                                              F.lit(NO_ZSCORE)).otherwise(F.col("zscore")))
    return out


def anomaly_counts(df: DataFrame, group_by: tuple = ("micro_batch", "anomaly_type")) -> DataFrame:
    """Number of anomaly rows per group (by default per monitor batch and detector)."""
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("anomalies"))


def rolling_zscore(df: DataFrame, value: str, order: list[str], keys: list[str], n: int = 10,
                   threshold: float = 2.5, chunk: Column | None = None,
                   chunk_width: int = 1 << 16) -> DataFrame:
    """Z-test every row against itself and the up-to ``n - 1`` rows before it in its key.

    Batch boundaries play no part. Adds ``zscore`` and keeps rows with
    ``abs(zscore) >= threshold``. Rows with a null value or order column
    should be removed by the caller. Hot keys are split into chunks of the
    leading order column (``chunk_width``) with halo rows at the edges.
    """
    chunk = chunk if chunk is not None else value_chunk(order[0], chunk_width)
    frame, w = trailing_frame(df, keys, order, n - 1, [value], chunk)
    trailing = w.rowsBetween(-(n - 1), 0)
    v = F.col(value).cast("double")
    std = F.stddev_pop(v).over(trailing)
    return (frame.withColumn("_mean", F.avg(v).over(trailing))
                 .withColumn("_std", F.when(std == 0, F.lit(1.0)).otherwise(std))
                 .where(~F.col(HALO))
                 .withColumn("zscore", (v - F.col("_mean")) / F.col("_std"))
                 .where(F.abs(F.col("zscore")) >= F.lit(threshold))
                 .drop("_mean", "_std", HALO, "_chunk"))


def rolling_zscores(df: DataFrame, value: str, order: list[str], keys: list[str], windows: tuple,
                    chunk_width: int = 1 << 16) -> DataFrame:
    """Every row with its z-score in several trailing windows: ``zscore_<n>`` for each ``n`` in ``windows``.

    The scores are those of :func:`rolling_zscore`. All windows share one
    shuffle and the edge rows of the longest.
    """
    frame, w = trailing_frame(df, keys, order, max(windows) - 1, [value], value_chunk(order[0], chunk_width))
    v = F.col(value).cast("double")
    for n in windows:
        trailing = w.rowsBetween(1 - n, 0)
        std = F.stddev_pop(v).over(trailing)
        frame = frame.withColumn(f"zscore_{n}", (v - F.avg(v).over(trailing)) / F.when(std == 0, F.lit(1.0)).otherwise(std))
    return frame.where(~F.col(HALO)).drop(HALO, "_chunk")


def moving_average_deviation(df: DataFrame, value: str, order: list[str], keys: list[str],
                             n: int = 10, tolerance: float = 2.0, chunk: Column | None = None,
                             chunk_width: int = 1 << 16) -> DataFrame:
    """Relative deviation of each value from the mean of the ``n`` rows before it.

    ``deviation = (x - m) / abs(m)`` where ``m`` excludes the row itself; null
    without an earlier row or when ``m`` is 0. Keeps rows whose absolute
    deviation exceeds ``tolerance``; adds ``moving_avg`` and ``deviation``.
    """
    chunk = chunk if chunk is not None else value_chunk(order[0], chunk_width)
    frame, w = trailing_frame(df, keys, order, n, [value], chunk)
    m = F.avg(F.col(value).cast("double")).over(w.rowsBetween(-n, -1))
    return (frame.withColumn("moving_avg", m)
                 .where(~F.col(HALO))
                 .withColumn("deviation", F.try_divide(F.col(value).cast("double") - F.col("moving_avg"),
                                                       F.abs(F.col("moving_avg"))))
                 .where(F.abs(F.col("deviation")) > F.lit(tolerance))
                 .drop(HALO, "_chunk"))


def zscore_outliers(df: DataFrame, value: str, keys: list[str], threshold: float = 2.5) -> DataFrame:
    """Rows whose value lies more than ``threshold`` population deviations from its group mean.

    Strict ``>``; a group with deviation 0 has no outliers. Adds ``mean``,
    ``std`` and ``zscore``. The per-group statistics are a partial aggregate
    joined back on the keys.
    """
    rows = df.where(F.col(value).isNotNull())
    stats = rows.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("mean"),
                                    F.stddev_pop(F.col(value).cast("double")).alias("std"))
    z = F.try_divide(F.col(value).cast("double") - F.col("mean"), F.col("std"))
    return (join_on_keys(rows, stats.where(F.col("std") > 0), keys)
            .withColumn("zscore", z)
            .where(F.abs(F.col("zscore")) > F.lit(threshold)))


def iqr_bounds(df: DataFrame, value: str, keys: list[str], k: float = 1.5,
               approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per group: ``q1``, ``q3`` and the fences ``q1 - k*IQR`` and ``q3 + k*IQR``.

    Exact quartiles interpolate linearly between order statistics and are
    computed by rank lookups that stay parallel within a group. ``approx`` uses
    ``percentile_approx`` whose rank error is at most ``1/accuracy`` of the
    group size and whose memory does not grow with the group.
    """
    v = F.col(value).cast("double")
    if approx:
        q = F.percentile_approx(v, [0.25, 0.75], accuracy)
        stats = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
        stats = stats.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    else:
        from loadsentry.operators.quantiles import exact_percentiles
        stats = exact_percentiles(df, value, keys, [0.25, 0.75]).select(
            *keys, F.col("p0").alias("q1"), F.col("p1").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return (stats.withColumn("lower", F.col("q1") - F.lit(k) * iqr)
                 .withColumn("upper", F.col("q3") + F.lit(k) * iqr))


def iqr_outliers(df: DataFrame, value: str, keys: list[str], k: float = 1.5,
                 approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Rows whose value lies strictly outside ``[q1 - k*IQR, q3 + k*IQR]`` of its group."""
    rows = df.where(F.col(value).isNotNull())
    bounds = iqr_bounds(rows, value, keys, k, approx, accuracy)
    v = F.col(value).cast("double")
    return join_on_keys(rows, bounds, keys).where((v < F.col("lower")) | (v > F.col("upper")))


def gaps(df: DataFrame, keys: list[str], time: str, max_gap_seconds: float,
         chunk_seconds: int = 86_400) -> DataFrame:
    """Gaps between consecutive distinct times of each key longer than ``max_gap_seconds``.

    Output: keys, ``gap_start``, ``gap_end`` and ``gap_seconds`` (double).
    Gaps before the first or after the last time are not reported. Times are
    deduplicated by a partial aggregate, then split into daily chunks; the
    previous chunk's last time is carried over the edge.
    """
    from loadsentry.operators.windows import time_chunk

    distinct = df.where(F.col(time).isNotNull()).select(*keys, time).distinct()
    frame, w = trailing_frame(distinct, keys, [time], 1, [], time_chunk(time, chunk_seconds))
    prev = F.lag(time).over(w)
    secs = (F.unix_micros(F.col(time)) - F.unix_micros(F.col("gap_start"))) / F.lit(1e6)
    return (frame.withColumn("gap_start", prev)
                 .where(~F.col(HALO) & F.col("gap_start").isNotNull())
                 .withColumn("gap_seconds", secs)
                 .where(F.col("gap_seconds") > F.lit(float(max_gap_seconds)))
                 .select(*keys, "gap_start", F.col(time).alias("gap_end"), "gap_seconds"))
