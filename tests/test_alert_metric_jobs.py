"""Alerting and metric jobs against their DuckDB SQL, and the throttle's laws."""

import datetime as dt

import pytest

from loadsentry.operators import alerts
from loadsentry.plans import alerting as a
from loadsentry.plans import metrics as m
from tests.oracle import check_against_sql

CASES = [
    (a.alert_digest, a.ALERT_DIGEST_SQL),
    (a.throttle_alerts, a.THROTTLE_ALERTS_SQL),
    (a.severity_summary, a.SEVERITY_SUMMARY_SQL),
    (a.hourly_anomaly_report, a.HOURLY_ANOMALY_REPORT_SQL),
    (m.metric_rollup, m.METRIC_ROLLUP_SQL),
    (m.metric_silence_gaps, m.METRIC_SILENCE_GAPS_SQL),
    (m.metric_rolling_zscore, m.METRIC_ROLLING_ZSCORE_SQL),
    (m.collect_load_metrics, m.COLLECT_LOAD_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    check_against_sql(spark, job, sql, request.getfixturevalue(folder))


def _candidates(spark, minutes):
    base = dt.datetime(2026, 3, 1, 23, 0)
    rows = [(i, base + dt.timedelta(minutes=x)) for i, x in enumerate(minutes)]
    return spark.createDataFrame(rows, "micro_batch long, alert_time timestamp")


def test_throttle_hand_case(spark):
    out = alerts.throttle(_candidates(spark, [30, 70, 90, 149, 150])).orderBy("alert_time").collect()
    assert [r.passed for r in out] == [True, False, True, False, True]


def test_throttle_laws_across_day_edges(spark):
    # Candidates every 7 minutes for three days, with a burst around midnight.
    minutes = list(range(0, 3 * 1440, 7)) + [59, 60, 61, 1439, 1441]
    out = alerts.throttle(_candidates(spark, minutes)).orderBy("alert_time", "micro_batch").collect()
    passed = [r.alert_time for r in out if r.passed]
    assert all((b - a) >= dt.timedelta(hours=1) for a, b in zip(passed, passed[1:]))
    last = None
    for r in out:
        assert r.last_passed_time == last
        if r.passed:
            last = r.alert_time
        else:
            assert r.alert_time - last < dt.timedelta(hours=1)
