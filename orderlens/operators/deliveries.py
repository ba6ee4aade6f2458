"""Late-delivery operators: DataFrame in, DataFrame out, one narrow stage each.

The two bases of lateness:

* **local**: calendar days between the purchase and delivery dates as written
  (time of day ignored, so 9 days and 23 hours can count as 10);
* **UTC**: both times converted from the shop's zone to UTC first, which can
  move either end across midnight; each row also gets the season label.

An order is late when its delay is strictly above the threshold. Rows keep
their multiplicity; null, malformed and negative delays drop at the threshold.
The row-level pipelines never shuffle: they are a scan, projections and
filters that Catalyst fuses into one code-generated stage. Only
:func:`order_facts`, which summarizes each order's rows, shuffles (once, on
order_id).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.seasons import SEASON_CALENDAR, season_label
from orderlens.functions.times import (
    DEFAULT_ZONE,
    day_delay,
    format_seconds,
    local_date,
    local_timestamp,
    local_to_utc,
)
from orderlens.sources.files import select_by_name

DELIVERED = "delivered"
LATE_THRESHOLD_DAYS = 10
DELAY = "delivery_delay_in_days"
SEASON = "daylight_saving_time"

# The five order columns the late-delivery jobs read, in output order.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_status",
)
PURCHASE = "order_purchase_timestamp"
DELIVERY = "order_delivered_customer_date"
STATUS = "order_status"


def project_orders(df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Select the five order columns in a fixed order, by name.

    ``columns`` maps output names to differently named source columns.
    """
    if columns:
        renamed = df.select(*[F.col(f"`{columns.get(c, c)}`").alias(c) for c in ORDER_COLUMNS])
        return renamed
    return select_by_name(df, ORDER_COLUMNS)


def attach_timezone(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return df.withColumn("timezone", F.lit(zone))


def is_delivered(status: str = DELIVERED) -> Column:
    """Exact status match: case and spaces matter, null never matches."""
    return F.col(STATUS) == F.lit(status)


def filter_status(df: DataFrame, status: str = DELIVERED) -> DataFrame:
    return df.where(is_delivered(status))


def local_delay() -> Column:
    """Local calendar-day delay from purchase to delivery, as an int."""
    return day_delay(local_date(PURCHASE), local_date(DELIVERY)).cast("int")


def with_local_delay(df: DataFrame, out: str = DELAY) -> DataFrame:
    return df.withColumn(out, local_delay())


def delay_days(df: DataFrame, start: str = PURCHASE, end: str = DELIVERY, out: str = DELAY) -> DataFrame:
    """Add ``out``: calendar days from the date of ``start`` to the date of ``end``.

    Works on raw strings (by the date rule), dates or ``timestamp_ntz`` values;
    the time of day never matters.
    """
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def as_date(c):
        return local_date(c) if fields.get(c) == "string" else F.to_date(F.col(c))

    return df.withColumn(out, day_delay(as_date(start), as_date(end)).cast("int"))


def normalize_to_utc(df: DataFrame, columns: Sequence[str], zone=DEFAULT_ZONE) -> DataFrame:
    """Replace wall-clock string columns by their UTC ``timestamp_ntz`` (zone name or zone column)."""
    return df.withColumns({c: local_to_utc(local_timestamp(c), zone) for c in columns})


def label_season(
    df: DataFrame, column: str, intervals: Sequence = SEASON_CALENDAR, default: str = "Summer_time", out: str = SEASON
) -> DataFrame:
    """Add ``out``: the label of the first closed interval holding ``column``, else ``default``."""
    return df.withColumn(out, season_label(F.col(column), intervals, default))


def format_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Render ``timestamp_ntz`` columns as ``yyyy-MM-dd HH:mm:ss`` text, dropping fractions."""
    return df.withColumns({c: format_seconds(c) for c in columns})


def filter_late(df: DataFrame, threshold: int = LATE_THRESHOLD_DAYS, column: str = DELAY) -> DataFrame:
    """Keep rows whose delay is strictly above the threshold; null delays drop."""
    return df.where(F.col(column) > F.lit(threshold))


def delivered_with_local_delay(orders: DataFrame) -> DataFrame:
    """Delivered rows with their local delay, late or not (the report's intermediate)."""
    return with_local_delay(filter_status(project_orders(orders)))


def late_deliveries_local(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Delivered orders whose local delay is above ``threshold``; six columns."""
    return filter_late(delivered_with_local_delay(orders), threshold)


def utc_times(zone=DEFAULT_ZONE) -> tuple[Column, Column]:
    """UTC ``timestamp_ntz`` of the purchase and delivery strings."""
    return (
        local_to_utc(local_timestamp(PURCHASE), zone),
        local_to_utc(local_timestamp(DELIVERY), zone),
    )


def delivered_utc_basis(
    orders: DataFrame,
    zone=DEFAULT_ZONE,
    calendar: Sequence = SEASON_CALENDAR,
) -> DataFrame:
    """Delivered rows on the UTC basis: UTC times as text, season label and delay.

    Columns in the report's order: ids, status, label, delay, delivery, purchase.
    """
    purchase_utc, delivery_utc = utc_times(zone)
    staged = filter_status(project_orders(orders)).select(
        "order_id",
        "customer_id",
        STATUS,
        purchase_utc.alias("_purchase_utc"),
        delivery_utc.alias("_delivery_utc"),
    )
    return staged.select(
        "order_id",
        "customer_id",
        STATUS,
        season_label(F.col("_delivery_utc"), calendar).alias(SEASON),
        day_delay(F.to_date("_purchase_utc"), F.to_date("_delivery_utc")).cast("int").alias(DELAY),
        format_seconds("_delivery_utc").alias(DELIVERY),
        format_seconds("_purchase_utc").alias(PURCHASE),
    )


def late_deliveries_utc(
    orders: DataFrame,
    zone=DEFAULT_ZONE,
    threshold: int = LATE_THRESHOLD_DAYS,
    calendar: Sequence = SEASON_CALENDAR,
) -> DataFrame:
    """Delivered orders whose UTC delay is above ``threshold``, with season label; seven columns."""
    late = filter_late(delivered_utc_basis(orders, zone, calendar), threshold)
    return late.select(*ORDER_COLUMNS, SEASON, DELAY)


def late_flags(threshold: int = LATE_THRESHOLD_DAYS) -> tuple[Column, Column]:
    """Per-row flags: delivered status, and delivered with a local delay above the threshold."""
    delivered = F.coalesce(is_delivered(), F.lit(False))
    late = delivered & F.coalesce(local_delay() > F.lit(threshold), F.lit(False))
    return delivered, late


def order_facts(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS, with_customer: bool = False) -> DataFrame:
    """One row per order_id summarizing all its rows (repeats and conflicting versions).

    * ``delivered``: some row has status exactly 'delivered';
    * ``late``: some delivered row has a local delay above the threshold;
    * ``purchase_date``: the smallest purchase date over all versions;
    * ``delay``: the largest local delay over delivered rows;
    * ``customer_id`` (with ``with_customer``): the order's customer, the
      smallest one if versions disagree, so each order counts once.

    One shuffle on order_id, whose values are spread evenly, after a partial
    aggregate per task. Without the customer every buffer is fixed-width and
    Spark aggregates by hashing; the string minimum makes it sort instead.
    """
    delivered, late = late_flags(threshold)
    rows = orders.select(
        "order_id",
        *(["customer_id"] if with_customer else []),
        delivered.alias("_delivered"),
        late.alias("_late"),
        local_date(PURCHASE).alias("_purchase_date"),
        F.when(delivered, local_delay()).alias("_delay"),
    )
    aggregates = [
        F.bool_or("_delivered").alias("delivered"),
        F.bool_or("_late").alias("late"),
        F.min("_purchase_date").alias("purchase_date"),
        F.max("_delay").alias("delay"),
    ]
    if with_customer:
        aggregates.insert(0, F.min("customer_id").alias("customer_id"))
    return rows.groupBy("order_id").agg(*aggregates)


def late_rows(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Delivered rows with a local delay above the threshold: order, customer, delay, purchase date."""
    return late_deliveries_local(orders, threshold).select(
        "order_id",
        "customer_id",
        DELAY,
        local_date(PURCHASE).alias("purchase_date"),
    )
