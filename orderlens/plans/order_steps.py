"""Single steps of the late-delivery pipelines, each applied to the whole orders log.

Every job here runs one operator of :mod:`orderlens.operators.deliveries` or
:mod:`orderlens.operators.checks` over the Parquet orders table, so each step
can be run, inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import DEFAULT_ZONE
from orderlens.operators import checks
from orderlens.operators import deliveries as ops
from orderlens.plans import duck
from orderlens.sources.tables import read_table

UTC_COLUMNS = (ops.PURCHASE, ops.DELIVERY)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_orders(read_table(spark, data_dir, "purchase_orders"))


def project_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five order columns, selected by name, in output order."""
    return _orders(spark, data_dir)


def attach_timezone(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The five order columns and the zone the local times are written in."""
    return ops.attach_timezone(_orders(spark, data_dir), zone)


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose status is exactly 'delivered'."""
    return ops.filter_status(_orders(spark, data_dir))


def delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its local calendar-day delay."""
    return ops.delay_days(_orders(spark, data_dir))


def filter_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows whose local delay is above the threshold."""
    return ops.filter_late(ops.delay_days(ops.filter_status(_orders(spark, data_dir))))


def normalize_to_utc(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The five order columns with purchase and delivery converted to UTC ``timestamp_ntz``."""
    return ops.normalize_to_utc(_orders(spark, data_dir), UTC_COLUMNS, zone)


def label_season(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """UTC times with the season label of the delivery time."""
    return ops.label_season(ops.normalize_to_utc(_orders(spark, data_dir), UTC_COLUMNS, zone), ops.DELIVERY)


def format_timestamps(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """UTC times written as ``yyyy-MM-dd HH:mm:ss`` text."""
    utc = ops.normalize_to_utc(_orders(spark, data_dir), UTC_COLUMNS, zone)
    return ops.format_timestamps(utc, UTC_COLUMNS)


def late_deliveries_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries on the local basis, straight from the Parquet table."""
    return ops.late_deliveries_local(read_table(spark, data_dir, "purchase_orders"))


def late_deliveries_utc(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Late deliveries on the UTC basis with season labels, straight from the Parquet table."""
    return ops.late_deliveries_utc(read_table(spark, data_dir, "purchase_orders"), zone)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of local-basis late deliveries."""
    return checks.count_rows(late_deliveries_local(spark, data_dir))


def check_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold check over all delivered rows, late or not, so that it reports real violations."""
    return checks.check_threshold(ops.delay_days(ops.filter_status(_orders(spark, data_dir))))


# -- reference SQL (DuckDB) ---------------------------------------------------

_FIVE = "order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date, order_status"
_P = duck.to_utc(duck.ts_of("order_purchase_timestamp"))
_D = duck.to_utc(duck.ts_of("order_delivered_customer_date"))

PROJECT_ORDERS_SQL = f"SELECT {_FIVE} FROM purchase_orders"
ATTACH_TIMEZONE_SQL = f"SELECT {_FIVE}, 'America/Sao_Paulo' AS timezone FROM purchase_orders"
FILTER_STATUS_SQL = f"SELECT {_FIVE} FROM purchase_orders WHERE order_status = 'delivered'"
DELAY_DAYS_SQL = f"SELECT {_FIVE}, {duck.local_delay()} AS delivery_delay_in_days FROM purchase_orders"
FILTER_LATE_SQL = f"""
SELECT * FROM (SELECT {_FIVE}, {duck.local_delay()} AS delivery_delay_in_days
               FROM purchase_orders WHERE order_status = 'delivered') WHERE delivery_delay_in_days > 10
"""
NORMALIZE_TO_UTC_SQL = f"""
SELECT order_id, customer_id, {_P} AS order_purchase_timestamp, {_D} AS order_delivered_customer_date, order_status
FROM purchase_orders
"""
LABEL_SEASON_SQL = f"""
SELECT order_id, customer_id, {_P} AS order_purchase_timestamp, {_D} AS order_delivered_customer_date, order_status,
       {duck.season(_D)} AS daylight_saving_time
FROM purchase_orders
"""
FORMAT_TIMESTAMPS_SQL = f"""
SELECT order_id, customer_id, {duck.fmt_seconds(_P)} AS order_purchase_timestamp,
       {duck.fmt_seconds(_D)} AS order_delivered_customer_date, order_status
FROM purchase_orders
"""
COUNT_ROWS_SQL = f"SELECT count(*) AS n_rows FROM ({FILTER_LATE_SQL})"
CHECK_THRESHOLD_SQL = f"""
SELECT count(*) FILTER (WHERE d <= 10) AS violations, count(*) FILTER (WHERE d <= 10) = 0 AS passed
FROM (SELECT {duck.local_delay()} AS d FROM purchase_orders WHERE order_status = 'delivered')
"""
