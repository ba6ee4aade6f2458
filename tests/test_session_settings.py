"""Results must not depend on session settings the caller may choose differently."""

import pytest

from orderlens.plans import late_deliveries, lateness, order_quality, text_quality, zones

JOBS = [
    late_deliveries.compare_time_bases,
    late_deliveries.order_times_to_utc,
    lateness.late_rate_by_state,
    lateness.late_rate_rolling_7d,
    order_quality.order_time_quarantine,
    text_quality.audit_review_encoding,
    zones.order_lifecycle_durations,
    zones.delivery_true_dst,
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_with_ansi_off_and_other_shuffle_width(spark, odd_dir, job):
    baseline = _rows(job(spark, odd_dir))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(job(spark, odd_dir)) == baseline
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
