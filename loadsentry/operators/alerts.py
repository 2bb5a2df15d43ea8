"""Alerts: digests per monitor batch, the hourly throttle and severity summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsentry.functions.times import utc_day, utc_text

# Texts of the alert message, as the mail digest shows them.
BATCH_SUBJECT = "\U0001F6A8 Table Batch Anomalies Detected"
HOURLY_SUBJECT_PREFIX = "\U0001F6A8 Hourly Anomaly Report ("
HOURLY_SUBJECT_SUFFIX = " UTC)"
BODY_HEAD = "\U0001F6A8 Anomalies detected in table batch ingestion.\nTotal anomalies: "
BODY_TAIL = "\nSee attached CSV for details."

# Key of the alert from which a throttle goes on; it sorts before all others.
BEFORE_ALL = -(1 << 62)

# Severity of each detector type; any other type is medium.
SEVERITY = {"failed": "critical", "zscore": "high"}


def alert_body(total) -> F.Column:
    return F.concat(F.lit(BODY_HEAD), F.col(total).cast("string") if isinstance(total, str) else total.cast("string"),
                    F.lit(BODY_TAIL))


def batch_candidates(anomalies: DataFrame, group: str = "micro_batch", time: str = "detected_at") -> DataFrame:
    """One alert candidate per non-empty batch: its latest detection time and distinct rows."""
    distinct = anomalies.dropDuplicates()
    return distinct.groupBy(group).agg(F.max(time).alias("alert_time"),
                                       F.count(F.lit(1)).alias("total_anomalies"))


def alert_digest(anomalies: DataFrame, group: str = "micro_batch", time: str = "detected_at") -> DataFrame:
    """One alert per batch with anomalies: subject, body and total, without throttling."""
    c = batch_candidates(anomalies, group, time)
    return c.select(group, "alert_time", F.lit(BATCH_SUBJECT).alias("subject"),
                    alert_body("total_anomalies").alias("body"), "total_anomalies")


def _chunk_options(gap_us: int, chunk_us: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "_id"], kind="mergesort").reset_index(drop=True)
        t = pdf["_t"].to_numpy(np.int64)
        n = len(t)
        nxt = np.searchsorted(t, t + gap_us, side="left")
        end = t.copy()
        for i in range(n - 1, -1, -1):
            if nxt[i] < n:
                end[i] = end[nxt[i]]
        start = int(pdf["_chunk"].iloc[0]) * chunk_us
        first_free = int(np.searchsorted(t, start + gap_us, side="left"))
        idx = np.arange(min(first_free + 1, n))
        return pd.DataFrame({"_chunk": pdf["_chunk"].iloc[idx].to_numpy(np.int64),
                             "_t": t[idx], "_end": end[idx]})
    return fn


def _stitch(gap_us: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_chunk", "_t"], kind="mergesort")
        out_chunk, out_entry, out_start = [], [], []
        last = None
        for chunk, opts in pdf.groupby("_chunk", sort=True):
            t = opts["_t"].to_numpy(np.int64)
            e = opts["_end"].to_numpy(np.int64)
            k = 0 if last is None else int(np.searchsorted(t, last + gap_us, side="left"))
            out_chunk.append(chunk)
            out_entry.append(last)
            if k < len(t):
                out_start.append(int(t[k]))
                last = int(e[k])
            else:
                out_start.append(None)
        return pd.DataFrame({"_chunk": pd.Series(out_chunk, dtype="int64"),
                             "_entry": pd.Series(out_entry, dtype="Int64"),
                             "_start": pd.Series(out_start, dtype="Int64")})
    return fn


def _mark(gap_us: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "_id"], kind="mergesort").reset_index(drop=True)
        t = pdf["_t"].to_numpy(np.int64)
        n = len(t)
        passed = np.zeros(n, dtype=bool)
        last_passed = np.full(n, -1, dtype=np.int64)
        has_last = np.zeros(n, dtype=bool)
        entry = pdf["_entry"].iloc[0]
        start = pdf["_start"].iloc[0]
        last = None if pd.isna(entry) else int(entry)
        nxt_ok = None if pd.isna(start) else int(np.searchsorted(t, int(start), side="left"))
        for i in range(n):
            if last is not None:
                last_passed[i] = last
                has_last[i] = True
            if nxt_ok is not None and i == nxt_ok:
                passed[i] = True
                last = int(t[i])
                j = int(np.searchsorted(t, t[i] + gap_us, side="left"))
                nxt_ok = j if j < n else None
        return pd.DataFrame({"_id": pdf["_id"].to_numpy(np.int64), "passed": passed,
                             "_last_us": pd.Series(np.where(has_last, last_passed, 0), dtype="Int64").where(has_last)})
    return fn


def throttle(candidates: DataFrame, time: str = "alert_time", key: str = "micro_batch",
             gap_seconds: int = 3600, chunk_seconds: int = 86_400, after: int | None = None) -> DataFrame:
    """Hourly throttle: a candidate passes when ``gap_seconds`` have gone by since the last one that passed.

    Candidates are taken in (time, key) order; the first passes; dropped
    candidates never reset the clock. Adds ``passed`` and
    ``last_passed_time`` (the last passed time before the candidate).

    The rule is a sequential fold, computed exactly in parallel: within a
    day only candidates of the day's first ``gap_seconds`` can be the first
    to pass, so each day computes (with a reverse "next pass" recurrence)
    where its chain ends for each such start. A small table of those options
    (at most one row per candidate of a day's first hour) is folded in order,
    and each day then marks its passes given the chosen start.

    ``after`` is when an alert passed before all these candidates, in
    microseconds since 1970; one that is older counts as raised then.
    """
    if after is not None:
        start = F.timestamp_micros(F.lit(after))
        earlier = candidates.sparkSession.range(1).select(F.lit(BEFORE_ALL).alias(key), start.alias("_time"))
        decided = throttle(candidates.select(F.col(key).cast("bigint"), F.greatest(time, start).alias("_time")).unionByName(
            earlier), "_time", key, gap_seconds, chunk_seconds)
        return candidates.join(decided.select(key, "passed", "last_passed_time"), key)
    gap_us, chunk_us = gap_seconds * 1_000_000, chunk_seconds * 1_000_000
    base = (candidates.select(F.col(key).alias("_id"), F.unix_micros(time).alias("_t"))
                      .withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us)).cast("bigint")))
    options = base.groupBy("_chunk").applyInPandas(_chunk_options(gap_us, chunk_us),
                                                    "_chunk long, _t long, _end long")
    # The option table has at most one row per candidate of each day's first hour: fold it in one group.
    plan = (options.withColumn("_all", F.lit(0)).groupBy("_all")
                   .applyInPandas(_stitch(gap_us), "_chunk long, _entry long, _start long"))
    marked = (base.join(plan, "_chunk")
                  .groupBy("_chunk").applyInPandas(_mark(gap_us), "_id long, passed boolean, _last_us long"))
    out = candidates.join(marked, candidates[key] == marked["_id"])
    return out.withColumn("last_passed_time", F.timestamp_micros("_last_us")).drop("_id", "_last_us")


def hourly_reports(candidates: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Passed alerts of the hourly throttle with subject, body and the number suppressed before each."""
    return passed_reports(throttle(candidates, gap_seconds=gap_seconds))


def passed_reports(decided: DataFrame, after: int | None = None, waiting: int = 0) -> DataFrame:
    """The passed alerts among the candidates that :func:`throttle` decided.

    ``waiting`` candidates were suppressed earlier, since the alert that passed at ``after``.
    """
    dropped = (decided.where(~F.col("passed")).groupBy("last_passed_time")
                      .agg(F.count(F.lit(1)).alias("suppressed")))
    passed = decided.where("passed")
    joined = passed.join(dropped, passed["last_passed_time"].eqNullSafe(dropped["last_passed_time"]), "left")
    earlier = F.when(F.unix_micros(passed["last_passed_time"]) == F.lit(after), F.lit(waiting)).otherwise(F.lit(0))
    subject = F.concat(F.lit(HOURLY_SUBJECT_PREFIX), utc_text(passed["alert_time"]), F.lit(HOURLY_SUBJECT_SUFFIX))
    return joined.select("micro_batch", passed["alert_time"], subject.alias("subject"),
                         alert_body(passed["total_anomalies"]).alias("body"), passed["total_anomalies"],
                         (F.coalesce(F.col("suppressed"), F.lit(0)) + earlier).alias("suppressed"))


def severity(anomaly_type: str = "anomaly_type") -> Column:
    """How bad an anomaly is, by the detector that found it."""
    sev = F.lit("medium")
    for kind, level in reversed(list(SEVERITY.items())):
        sev = F.when(F.col(anomaly_type) == kind, F.lit(level)).otherwise(sev)
    return sev


def severity_summary(anomalies: DataFrame, time: str = "detected_at") -> DataFrame:
    """Anomalies per UTC day, type and severity, with first/last detection and distinct tables."""
    table = F.when(F.col("table_name") != "None", F.col("table_name"))
    return (anomalies.groupBy(utc_day(time).alias("day"), "anomaly_type", severity().alias("severity"))
            .agg(F.count(F.lit(1)).alias("anomalies"), F.min(time).alias("first_seen"),
                 F.max(time).alias("last_seen"), F.count_distinct(table).alias("tables")))
