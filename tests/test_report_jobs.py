"""Health, report and repair jobs against their DuckDB SQL."""

import pytest

from loadsentry.plans import health as h
from loadsentry.plans import repair as r
from tests.oracle import check_against_sql

CASES = [
    (h.table_load_health, h.TABLE_LOAD_HEALTH_SQL),
    (h.hourly_failure_rate, h.HOURLY_FAILURE_RATE_SQL),
    (h.top_failing_tables, h.TOP_FAILING_TABLES_SQL),
    (h.late_loads, h.LATE_LOADS_SQL),
    (h.error_message_counts, h.ERROR_MESSAGE_COUNTS_SQL),
    (h.load_latency_throughput, h.LOAD_LATENCY_THROUGHPUT_SQL),
    (h.failure_streaks, h.FAILURE_STREAKS_SQL),
    (r.dedupe_load_batches, r.DEDUPE_LOAD_BATCHES_SQL),
    (r.typed_load_batches, r.TYPED_LOAD_BATCHES_SQL),
    (r.latest_verdicts, r.LATEST_VERDICTS_SQL),
    (r.table_last_status, r.TABLE_LAST_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    check_against_sql(spark, job, sql, request.getfixturevalue(folder))
