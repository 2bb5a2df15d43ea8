"""Detection jobs against their DuckDB SQL, on the tiny and the odd tables."""

import pytest

from loadsentry.plans import detection as d
from tests.oracle import check_against_sql

CASES = [
    (d.failed_loads, d.FAILED_LOADS_SQL),
    (d.latest_count_zscore, d.LATEST_COUNT_ZSCORE_SQL),
    (d.detect_anomalies, d.DETECT_ANOMALIES_SQL),
    (d.rolling_count_zscore, d.ROLLING_COUNT_ZSCORE_SQL),
    (d.count_zscore_outliers, d.COUNT_ZSCORE_OUTLIERS_SQL),
    (d.count_iqr_outliers, d.COUNT_IQR_OUTLIERS_SQL),
    (d.moving_average_deviation, d.MOVING_AVERAGE_DEVIATION_SQL),
    (d.missing_loads, d.MISSING_LOADS_SQL),
    (d.load_duration_outliers, d.LOAD_DURATION_OUTLIERS_SQL),
    (d.anomaly_counts, d.ANOMALY_COUNTS_SQL),
    (d.normalize_anomaly_log, d.NORMALIZE_ANOMALY_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    check_against_sql(spark, job, sql, request.getfixturevalue(folder))
