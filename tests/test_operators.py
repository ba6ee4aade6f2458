"""Unit tests of the row-level operators on made-up orders covering the edge cases."""

import pytest

from orderlens.operators import checks
from orderlens.operators.deliveries import (
    delivered_utc_basis,
    late_deliveries_local,
    late_deliveries_utc,
    project_orders,
)
from orderlens.sources.files import MissingColumnsError

SCHEMA = "order_id string, customer_id string, order_purchase_timestamp string, order_delivered_customer_date string, order_status string"

# (purchase, delivery, local delay, UTC delivery, UTC delay, label) in America/Sao_Paulo.
EDGE_ROWS = [
    ("on_threshold", "2017-05-01 08:00:00", "2017-05-11 20:00:00", 10, "2017-05-11 23:00:00", 10, "Winter_time"),
    ("late_short", "2017-05-01 12:00:00", "2017-05-12 08:00:00", 11, "2017-05-12 11:00:00", 11, "Winter_time"),
    ("utc_only", "2017-05-01 10:00:00", "2017-05-11 22:00:00", 10, "2017-05-12 01:00:00", 11, "Winter_time"),
    ("local_only", "2017-05-01 22:00:00", "2017-05-12 10:00:00", 11, "2017-05-12 13:00:00", 10, "Winter_time"),
    ("skipped_hour", "2017-10-01 12:00:00", "2017-10-15 00:30:00", 14, "2017-10-15 03:30:00", 14, "Summer_time"),
    ("repeated_hour", "2018-02-01 12:00:00", "2018-02-17 23:30:00", 16, "2018-02-18 01:30:00", 17, "Winter_time"),
    ("interval_end", "2017-10-01 12:00:00", "2017-10-14 21:00:00", 13, "2017-10-15 00:00:00", 14, "Winter_time"),
    ("past_interval", "2017-10-01 12:00:00", "2017-10-14 21:00:01", 13, "2017-10-15 00:00:01", 14, "Summer_time"),
    ("outside_calendar", "2019-06-01 12:00:00", "2019-06-20 12:00:00", 19, "2019-06-20 15:00:00", 19, "Summer_time"),
    ("no_delivery", "2017-05-01 12:00:00", None, None, None, None, "Summer_time"),
    ("malformed", "2017-05-01 12:00:00", "junk", None, None, None, "Summer_time"),
    ("before_purchase", "2017-05-20 12:00:00", "2017-05-01 12:00:00", -19, "2017-05-01 15:00:00", -19, "Winter_time"),
    ("padded", "  2017-05-01 12:00:00", "2017-05-20T12:00:00", 19, "2017-05-20 15:00:00", 19, "Winter_time"),
    ("hour_25", "2017-05-01 12:00:00", "2017-05-20 25:00:00", 19, None, None, "Summer_time"),
]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(name, "c1", p, d, "delivered") for name, p, d, *_ in EDGE_ROWS]
    rows += [
        ("wrong_case", "c1", "2017-05-01 12:00:00", "2017-05-30 12:00:00", "Delivered"),
        ("trailing_space", "c1", "2017-05-01 12:00:00", "2017-05-30 12:00:00", "delivered "),
        ("null_status", "c1", "2017-05-01 12:00:00", "2017-05-30 12:00:00", None),
        ("late_short", "c1", "2017-05-01 12:00:00", "2017-05-12 08:00:00", "delivered"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_edge_rows_in_several_session_zones(spark, orders, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        utc = {r.order_id: r for r in delivered_utc_basis(orders).collect()}
        local = sorted(r.order_id for r in late_deliveries_local(orders).collect())
        utc_late = sorted(r.order_id for r in late_deliveries_utc(orders).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for name, _, _, _, delivered_utc, utc_delay, label in EDGE_ROWS:
        assert utc[name].order_delivered_customer_date == delivered_utc, name
        assert utc[name].delivery_delay_in_days == utc_delay, name
        assert utc[name].daylight_saving_time == label, name
    expected_local = sorted([n for n, _, _, d, *_ in EDGE_ROWS if d is not None and d > 10] + ["late_short"])
    expected_utc = sorted([n for n, *_, u, _ in EDGE_ROWS if u is not None and u > 10] + ["late_short"])
    assert local == expected_local
    assert utc_late == expected_utc


def test_raising_threshold_never_adds_rows(spark, orders):
    counts = [late_deliveries_local(orders, t).count() for t in range(-20, 25)]
    assert counts == sorted(counts, reverse=True)


def test_missing_and_extra_columns(spark, orders):
    extra = orders.withColumn("note", orders.order_id)
    assert project_orders(extra.select("note", *reversed(orders.columns))).columns == orders.columns
    with pytest.raises(MissingColumnsError, match="order_status"):
        project_orders(orders.drop("order_status"))


def test_checks(spark, orders):
    late = late_deliveries_local(orders)
    assert checks.count_rows(late).first().n_rows == late.count()
    assert checks.check_threshold(late).first().passed
    all_rows = late_deliveries_local(orders, threshold=-100)
    bad = checks.check_threshold(all_rows).first()
    assert bad.violations > 0 and not bad.passed
    r = checks.check_row_count(late, expected=late.count()).first()
    assert r.non_empty and r.matches_expected
    assert checks.check_row_count(late).first().matches_expected is None
    assert checks.preview_rows(orders, 3, order_by=["order_id"]).count() == 3


def test_inventory_operators_compose_the_utc_pipeline(spark, orders):
    from orderlens.operators.deliveries import (
        attach_timezone,
        delay_days,
        filter_late,
        filter_status,
        format_timestamps,
        label_season,
        normalize_to_utc,
    )

    cols = ["order_purchase_timestamp", "order_delivered_customer_date"]
    staged = normalize_to_utc(attach_timezone(filter_status(orders)), cols, zone="America/Sao_Paulo")
    staged = label_season(staged, "order_delivered_customer_date")
    staged = delay_days(staged)
    composed = format_timestamps(filter_late(staged), cols).drop("timezone")
    expected = late_deliveries_utc(orders)
    got = sorted(composed.select(*expected.columns).collect(), key=repr)
    assert got == sorted(expected.collect(), key=repr)
    local = delay_days(orders).where("delivery_delay_in_days > 10 and order_status = 'delivered'")
    assert local.count() == late_deliveries_local(orders).count()


def test_report_operators_return_preview_and_summary(spark, orders):
    preview, summary = checks.late_report_local(orders)
    assert preview.count() <= 20
    row = summary.first()
    assert row.late_orders == late_deliveries_local(orders).count() and row.passed
    preview_utc, summary_utc = checks.late_report_utc(orders)
    assert preview_utc.columns[:4] == ["order_id", "customer_id", "order_status", "daylight_saving_time"]
    s = summary_utc.first()
    assert s.winter_late + s.summer_late == s.late_orders
    both = checks.compare_time_bases(orders).first()
    assert both.late_local - both.late_local_only == both.late_both == both.late_utc - both.late_utc_only


def test_cipher_audit_operator_in_both_modes(spark):
    from orderlens.operators.protection import audit_cipher_roundtrip

    # Made-up review texts: mojibake, correct accents, ASCII and a null.
    df = spark.createDataFrame([(1, "caf\xc3\xa9"), (1, "caf\xe9"), (2, "plain"), (2, None)], "g int, m string")
    for iv in ("fedcba9876543210", None):
        rows = {r.g: r for r in audit_cipher_roundtrip(df, "m", "0123456789abcdef", iv, by=("g",)).collect()}
        assert (rows[1].values, rows[1].charset_changed, rows[1].cipher_mismatch) == (2, 2, 0)
        assert (rows[2].values, rows[2].charset_changed, rows[2].cipher_mismatch) == (1, 0, 0)
