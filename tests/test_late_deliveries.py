import pytest

from orderlens.operators import deliveries as D
from orderlens.plans import late_deliveries as L
from tests.compare import assert_same_rows

CASES = [
    ("late_report_local", lambda s, d: L.late_report_local(s, d, show=False), L.LATE_REPORT_LOCAL_SQL),
    ("late_report_utc", lambda s, d: L.late_report_utc(s, d, show=False), L.LATE_REPORT_UTC_SQL),
    ("late_count_check", L.late_count_check, L.LATE_COUNT_CHECK_SQL),
    ("compare_time_bases", L.compare_time_bases, L.COMPARE_TIME_BASES_SQL),
    ("late_export_recheck", L.late_export_recheck, L.LATE_EXPORT_RECHECK_SQL),
    ("order_delay_days", L.order_delay_days, L.ORDER_DELAY_DAYS_SQL),
    ("order_times_to_utc", L.order_times_to_utc, L.ORDER_TIMES_TO_UTC_SQL),
    ("delivery_season_label", L.delivery_season_label, L.DELIVERY_SEASON_LABEL_SQL),
    ("late_sql_view", L.late_sql_view, L.LATE_SQL_VIEW_SQL),
    ("late_parquet_export", L.late_parquet_export, L.LATE_DELIVERIES_LOCAL_SQL),
    ("orders_csv_roundtrip", L.orders_csv_roundtrip, L.ORDERS_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, duck_mid, name, job, sql):
    assert_same_rows(job(spark, mid_dir), duck_mid, sql)


def test_local_and_utc_results_match_sql(spark, mid_dir, duck_mid):
    orders = L.orders_log(spark, mid_dir)
    assert_same_rows(L.late_result(orders, "local"), duck_mid, L.LATE_DELIVERIES_LOCAL_SQL)
    assert_same_rows(L.late_result(orders, "utc"), duck_mid, L.LATE_DELIVERIES_UTC_SQL)


def test_count_check_with_expected_sizes(spark, mid_dir):
    rows = {r.basis: r for r in L.late_count_check(spark, mid_dir).collect()}
    n_local, n_utc = rows["local"].n_rows, rows["utc"].n_rows
    checked = {r.basis: r for r in L.late_count_check(spark, mid_dir, expected_local=n_local, expected_utc=n_utc + 1).collect()}
    assert checked["local"].matches_expected is True
    assert checked["utc"].matches_expected is False
    assert rows["local"].matches_expected is None and rows["local"].non_empty


def test_known_delays(spark):
    # Purchase and delivery times of real marketplace orders, with their delays in calendar days.
    known = [
        ("2017-10-02 10:56:33", "2017-10-10 21:25:13", 8),
        ("2018-07-24 20:41:37", "2018-08-07 15:27:45", 14),
        ("2018-08-08 08:38:49", "2018-08-17 18:06:29", 9),
        ("2017-11-18 19:28:06", "2017-12-02 00:28:42", 14),
        ("2018-02-13 21:18:39", "2018-02-16 18:17:02", 3),
        ("2017-07-09 21:57:05", "2017-07-26 10:57:55", 17),
        ("2017-05-16 13:10:30", "2017-05-26 12:55:51", 10),
        ("2017-01-23 18:29:09", "2017-02-02 14:08:10", 10),
        ("2017-07-29 11:55:02", "2017-08-16 17:14:30", 18),
        ("2017-05-16 19:41:10", "2017-05-29 11:18:31", 13),
        ("2017-07-13 19:58:11", "2017-07-19 14:04:48", 6),
        ("2018-06-07 10:06:19", "2018-06-19 12:05:52", 12),
        ("2018-07-25 17:44:10", "2018-07-30 15:52:25", 5),
        ("2018-03-01 14:14:28", "2018-03-12 23:36:26", 11),
        ("2018-06-07 19:03:12", "2018-06-21 15:34:32", 14),
        ("2018-01-02 19:00:43", "2018-01-20 01:38:59", 18),
        ("2017-12-26 23:41:31", "2018-01-08 22:36:36", 13),
        ("2017-11-21 00:03:41", "2017-11-27 18:28:00", 6),
        ("2017-10-26 15:54:26", "2017-11-08 22:22:00", 13),
        ("2017-09-18 14:31:30", "2017-10-09 22:23:46", 21),
    ]
    orders = spark.createDataFrame(known, f"{D.PURCHASE} string, {D.DELIVERY} string, known int")
    assert D.delay_days(orders).where(f"{D.DELAY} IS DISTINCT FROM known").count() == 0


def test_known_conversions_to_utc(spark):
    # One local time in summer time and one outside it.
    known = [
        ("2017-11-18 19:28:06", "2017-11-18 21:28:06", "Summer_time"),
        ("2018-02-20 19:28:06", "2018-02-20 22:28:06", "Winter_time"),
    ]
    times = spark.createDataFrame(known, "at string, known string, label string")
    labelled = D.label_season(D.normalize_to_utc(times, ["at"]), "at")
    found = D.format_timestamps(labelled, ["at"]).collect()
    assert [(r["at"], r[D.SEASON]) for r in found] == [(r["known"], r["label"]) for r in found]
