"""Previews, counts and data checks over late-delivery results.

Each check is a single aggregation (partial per task, final on one row), so it
reads the whole result once and returns a one-row DataFrame instead of pulling
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import DEFAULT_ZONE, day_delay
from orderlens.operators.deliveries import (
    DELAY,
    LATE_THRESHOLD_DAYS,
    SEASON,
    delivered_utc_basis,
    delivered_with_local_delay,
    filter_status,
    local_delay,
    project_orders,
    utc_times,
)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ``order_by`` makes the choice repeatable (a top-k, not a sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def check_threshold(df: DataFrame, threshold: int = LATE_THRESHOLD_DAYS, column: str = DELAY) -> DataFrame:
    """Rows whose delay is at or below the threshold (``violations``) and whether there are none."""
    return df.agg(F.count_if(F.col(column) <= F.lit(threshold)).alias("violations")).withColumn(
        "passed", F.col("violations") == 0
    )


def check_row_count(df: DataFrame, expected: int | None = None) -> DataFrame:
    """Row count, whether it is non-empty and, if ``expected`` is given, whether it matches."""
    n = F.count(F.lit(1))
    matches = F.lit(None).cast("boolean") if expected is None else (n == F.lit(expected))
    return df.agg(
        n.alias("n_rows"),
        (n > 0).alias("non_empty"),
        matches.alias("matches_expected"),
    )


def late_report_local(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """The local-basis report: a preview of delivered rows with their delay (late or not) and a
    one-row summary (delivered_rows, null_delay_rows, late_orders, violations, passed)."""
    delivered = delivered_with_local_delay(orders)
    delay = F.col(DELAY)
    late = delay > F.lit(threshold)
    summary = delivered.agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(delay.isNull()).alias("null_delay_rows"),
        F.count_if(late).alias("late_orders"),
        F.count_if(late & (delay <= F.lit(threshold))).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)
    return preview_rows(delivered, n), summary


def late_report_utc(
    orders: DataFrame, zone=DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS, n: int = 20
) -> tuple[DataFrame, DataFrame]:
    """The UTC-basis report: a preview with season labels and a one-row summary with the late
    count split by label."""
    delivered = delivered_utc_basis(orders, zone)
    delay = F.col(DELAY)
    late = delay > F.lit(threshold)
    summary = delivered.agg(
        F.count_if(late).alias("late_orders"),
        F.count_if(late & (delay <= F.lit(threshold))).alias("violations"),
        F.count_if(late & (F.col(SEASON) == "Winter_time")).alias("winter_late"),
        F.count_if(late & (F.col(SEASON) == "Summer_time")).alias("summer_late"),
        F.count_if(delay.isNull()).alias("null_delay_rows"),
    ).select(
        "late_orders",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        "winter_late",
        "summer_late",
        "null_delay_rows",
    )
    return preview_rows(delivered, n), summary


def compare_time_bases(orders: DataFrame, zone=DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Late counts on both bases and the orders late on only one, from one scan and one aggregation."""
    delivered = filter_status(project_orders(orders))
    purchase_utc, delivery_utc = utc_times(zone)
    local_late = F.coalesce(local_delay() > F.lit(threshold), F.lit(False))
    utc_late = F.coalesce(day_delay(F.to_date(purchase_utc), F.to_date(delivery_utc)) > F.lit(threshold), F.lit(False))
    flagged = delivered.select(local_late.alias("l"), utc_late.alias("u"))
    return flagged.agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if("l").alias("late_local"),
        F.count_if("u").alias("late_utc"),
        F.count_if(F.col("l") & ~F.col("u")).alias("late_local_only"),
        F.count_if(F.col("u") & ~F.col("l")).alias("late_utc_only"),
        F.count_if(F.col("l") & F.col("u")).alias("late_both"),
    )
