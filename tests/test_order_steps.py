import pytest

from orderlens.plans import late_deliveries as L
from orderlens.plans import order_steps as S
from tests.compare import DuckTables, assert_same_rows

CASES = [
    ("project_orders", S.project_orders, S.PROJECT_ORDERS_SQL),
    ("attach_timezone", S.attach_timezone, S.ATTACH_TIMEZONE_SQL),
    ("filter_status", S.filter_status, S.FILTER_STATUS_SQL),
    ("delay_days", S.delay_days, S.DELAY_DAYS_SQL),
    ("filter_late", S.filter_late, S.FILTER_LATE_SQL),
    ("normalize_to_utc", S.normalize_to_utc, S.NORMALIZE_TO_UTC_SQL),
    ("label_season", S.label_season, S.LABEL_SEASON_SQL),
    ("format_timestamps", S.format_timestamps, S.FORMAT_TIMESTAMPS_SQL),
    ("late_deliveries_local", S.late_deliveries_local, L.LATE_DELIVERIES_LOCAL_SQL),
    ("late_deliveries_utc", S.late_deliveries_utc, L.LATE_DELIVERIES_UTC_SQL),
    ("count_rows", S.count_rows, S.COUNT_ROWS_SQL),
    ("check_threshold", S.check_threshold, S.CHECK_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_step_matches_reference_sql(spark, name, job, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), DuckTables(d), sql)


def test_threshold_check_over_all_delivered_rows_can_fail(spark, mid_dir):
    row = S.check_threshold(spark, mid_dir).first()
    assert row.violations > 0 and not row.passed
