"""Rules that reference SQL would share with the jobs, checked on values worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from orderlens.functions.times import clock_timestamp, year_month
from orderlens.plans import lateness, order_quality, prediction


def test_clock_times_need_a_space_and_a_time_of_day(spark):
    values = ["2017-05-01 10:20:30", " 2017-05-01 10:20:30.5 ", "2017-05-01T10:20:30", "2017-05-01", "2017-05-01 25:00:00", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(clock_timestamp("v")).collect()
    assert [r[0] for r in rows] == [datetime(2017, 5, 1, 10, 20, 30), datetime(2017, 5, 1, 10, 20, 30, 500000), None, None, None, None]


def test_month_of_a_missing_date_is_missing(spark):
    assert spark.range(1).select(year_month(F.lit(None).cast("date"))).first()[0] is None


def test_audit_sample_does_not_depend_on_file_splits(spark, mid_dir):
    key = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(key), []
    try:
        for size in ("64m", "100k"):
            spark.conf.set(key, size)
            samples.append(sorted(map(str, order_quality.stratified_order_sample(spark, mid_dir).collect())))
    finally:
        spark.conf.set(key, before)
    assert samples[0] == samples[1] and samples[0]


def test_features_of_an_order_do_not_use_outcomes_of_others():
    assert not [c for c in prediction.NUMERIC_FEATURES if "late" in c or c == "seller_orders"]


def test_seller_ranks_leave_gaps_after_ties(spark, mid_dir):
    rows = lateness.seller_late_rank_in_state(spark, mid_dir).collect()
    for row in rows:
        ahead = sum(r.state == row.state and r.late_orders > row.late_orders for r in rows)
        assert row["rank"] == ahead + 1
