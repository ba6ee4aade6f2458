"""Late-delivery jobs: exports, reports, previews and checks on the local and UTC bases.

Each job reads the orders log (every column a string), keeps rows whose status
is exactly 'delivered', and measures the delay from purchase to delivery in
calendar days. Jobs taking ``(spark, data_dir)`` read the Parquet tables of
that folder; the export jobs also accept the orders log as CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.seasons import SEASON_CALENDAR, season_label
from orderlens.functions.times import (
    DEFAULT_ZONE,
    day_delay,
    local_timestamp,
    local_to_utc,
)
from orderlens.operators.checks import compare_time_bases as compare_bases
from orderlens.operators.checks import late_report_local as report_local
from orderlens.operators.checks import late_report_utc as report_utc
from orderlens.operators.checks import preview_rows
from orderlens.operators.deliveries import (
    DELAY,
    DELIVERY,
    LATE_THRESHOLD_DAYS,
    ORDER_COLUMNS,
    SEASON,
    delivered_utc_basis,
    delivered_with_local_delay,
    filter_status,
    late_deliveries_local,
    late_deliveries_utc,
    local_delay,
    project_orders,
    utc_times,
)
from orderlens.plans import duck
from orderlens.session import fresh_dir
from orderlens.sources.files import csv_export, csv_scan, parquet_export, sql_over_view
from orderlens.sources.tables import ORDER_LOG_COLUMNS, ORDER_TIME_COLUMNS, read_table

BASES = ("local", "utc")


def orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_orders")


def late_result(orders: DataFrame, basis: str, zone=DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    if basis == "local":
        return late_deliveries_local(orders, threshold)
    if basis == "utc":
        return late_deliveries_utc(orders, zone, threshold)
    raise ValueError(f"basis is 'local' or 'utc', got {basis!r}")


def export_late_deliveries(late: DataFrame, export_dir: str, mode: str = "errorifexists") -> int:
    """Overwrite ``export_dir`` with the late rows as CSV plus header; return the job's row count.

    Strings are written without trimming. The count is taken from the job's
    own result, independently of the files, so that the re-read check can
    compare the two.
    """
    csv_export(late, export_dir, lossless=True, mode=mode)
    return late.count()


def recheck_export(spark: SparkSession, export_dir: str, rows_expected: int, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Re-read an export and check that every row is late and the row count is the job's own.

    Checking the written files, not the in-memory plan, is what makes the check
    able to fail: on the plan Catalyst proves the condition away.
    """
    back = csv_scan(spark, export_dir, lossless=True)
    delay = F.col(DELAY).try_cast("int")
    return back.agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count_if(delay.isNull() | (delay <= F.lit(threshold))).alias("violations"),
    ).select(
        "rows_written",
        F.lit(rows_expected).cast("bigint").alias("rows_expected"),
        "violations",
        ((F.col("violations") == 0) & (F.col("rows_written") == F.lit(rows_expected))).alias("passed"),
    )


def run_late_export(
    spark: SparkSession,
    orders_csv: str,
    export_dir: str,
    basis: str = "local",
    zone=DEFAULT_ZONE,
    threshold: int = LATE_THRESHOLD_DAYS,
    mode: str = "errorifexists",
) -> DataFrame:
    """The export job: read the orders CSV, find late deliveries, check, and export.

    Reads CSV files with a header as strings (a missing required column is an
    error), keeps late delivered orders on the chosen basis, writes
    ``export_dir`` as CSV plus header (replacing it with ``mode="overwrite"``), re-reads it to verify that no row has a
    delay at or below the threshold, prints the verdict and returns the late rows.
    """
    orders = csv_scan(spark, orders_csv, ORDER_COLUMNS, lossless=True)
    late = late_result(orders, basis, zone, threshold)
    written = export_late_deliveries(late, export_dir, mode)
    verdict = recheck_export(spark, export_dir, written, threshold).first()
    print(f"late export ({basis}): {written} rows written; threshold check passed: {verdict['passed']}")
    return late


# -- reports -----------------------------------------------------------------


def late_report_local(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS, show: bool = True) -> DataFrame:
    """Report on the local basis: a 20-row preview of delivered orders, then counts and the check.

    Returns one row: delivered_rows, null_delay_rows, late_orders, violations, passed.
    All counts come from one aggregation over one scan.
    """
    preview, summary = report_local(orders_log(spark, data_dir), threshold)
    if show:
        preview.show(20, truncate=False)
        return _printed(summary)
    return summary


def late_report_utc(
    spark: SparkSession,
    data_dir: str,
    zone=DEFAULT_ZONE,
    threshold: int = LATE_THRESHOLD_DAYS,
    show: bool = True,
) -> DataFrame:
    """Report on the UTC basis with season labels: preview, late count split by label, check."""
    preview, summary = report_utc(orders_log(spark, data_dir), zone, threshold)
    if show:
        preview.show(20, truncate=False)
        return _printed(summary)
    return summary


def _printed(summary: DataFrame) -> DataFrame:
    """Compute a one-row summary once, print the late count and verdict, and return it.

    The returned frame holds the computed row, so using it does not scan the
    orders again.
    """
    row = summary.first()
    print(f"late orders: {row['late_orders']}; threshold check passed: {row['passed']}")
    return summary.sparkSession.createDataFrame([row], summary.schema)


def late_preview_local(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Up to ``n`` delivered rows with their local delay, late or not (no sort: a limit stops the scan early)."""
    return preview_rows(delivered_with_local_delay(orders_log(spark, data_dir)), n)


def late_preview_utc(spark: SparkSession, data_dir: str, zone=DEFAULT_ZONE, n: int = 20) -> DataFrame:
    """Up to ``n`` delivered rows on the UTC basis, in the report's column order."""
    return preview_rows(delivered_utc_basis(orders_log(spark, data_dir), zone), n)


def late_count_check(
    spark: SparkSession,
    data_dir: str,
    expected_local: int | None = None,
    expected_utc: int | None = None,
    zone=DEFAULT_ZONE,
    threshold: int = LATE_THRESHOLD_DAYS,
) -> DataFrame:
    """Size checks of both late results, one row per basis, from a single scan.

    Both delays are computed side by side so one aggregation counts both
    results; the two counts are then laid out as rows.
    """
    orders = filter_status(project_orders(orders_log(spark, data_dir)))
    purchase_utc, delivery_utc = utc_times(zone)
    counts = orders.agg(
        F.count_if(local_delay() > F.lit(threshold)).alias("local"),
        F.count_if(day_delay(F.to_date(purchase_utc), F.to_date(delivery_utc)) > F.lit(threshold)).alias("utc"),
    )
    expected = {"local": expected_local, "utc": expected_utc}
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("basis"),
                        F.col(b).alias("n_rows"),
                        F.lit(expected[b]).cast("bigint").alias("expected"),
                    )
                    for b in BASES
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "basis",
        "n_rows",
        (F.col("n_rows") > 0).alias("non_empty"),
        F.when(F.col("expected").isNotNull(), F.col("n_rows") == F.col("expected")).alias("matches_expected"),
    )


def compare_time_bases(spark: SparkSession, data_dir: str, zone=DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Late counts on both bases and the orders late on only one, in one scan and one aggregation."""
    return compare_bases(orders_log(spark, data_dir), zone, threshold)


def late_export_recheck(spark: SparkSession, data_dir: str, zone=DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Write both exports to fresh folders, read them back and verify them; one row per basis."""
    orders = orders_log(spark, data_dir)
    checks = []
    for basis in BASES:
        export_dir = fresh_dir(spark, f"late-{basis}-export")
        written = export_late_deliveries(late_result(orders, basis, zone, threshold), export_dir)
        checks.append(recheck_export(spark, export_dir, written, threshold).select(F.lit(basis).alias("basis"), "*"))
    return checks[0].unionByName(checks[1])


# -- row-level derivations ---------------------------------------------------


def order_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local calendar-day delay of every row of the orders log, whatever its status."""
    return orders_log(spark, data_dir).select("order_id", "order_status", local_delay().alias(DELAY))


def order_times_to_utc(spark: SparkSession, data_dir: str, zone=DEFAULT_ZONE) -> DataFrame:
    """Every local time column of the orders log converted to UTC ``timestamp_ntz``."""
    orders = orders_log(spark, data_dir)
    return orders.select(
        "order_id", *[local_to_utc(local_timestamp(c), zone).alias(c) for c in ORDER_TIME_COLUMNS]
    )


def delivery_season_label(spark: SparkSession, data_dir: str, zone=DEFAULT_ZONE, calendar=SEASON_CALENDAR) -> DataFrame:
    """UTC delivery time of every row and its label in the season calendar."""
    delivered_utc = local_to_utc(local_timestamp(DELIVERY), zone)
    staged = orders_log(spark, data_dir).select("order_id", delivered_utc.alias("delivered_utc"))
    return staged.withColumn(SEASON, season_label(F.col("delivered_utc"), calendar))


def late_sql_view(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """A parameterized SQL filter over delivered orders with their delay; ``k`` is bound, not spliced."""
    delivered = delivered_with_local_delay(orders_log(spark, data_dir))
    return sql_over_view(delivered, "SELECT * FROM {t} WHERE delivery_delay_in_days > :k", {"k": k})


# -- exports -----------------------------------------------------------------


def late_parquet_export(spark: SparkSession, data_dir: str, export_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the local-basis late deliveries as gzip Parquet and read them back.

    Without ``export_dir`` the job writes, in overwrite mode, to a fresh folder
    of its own; a given folder is replaced only with ``mode="overwrite"``.
    """
    target, mode = (export_dir, mode) if export_dir else (fresh_dir(spark, "late-parquet"), "overwrite")
    parquet_export(late_deliveries_local(orders_log(spark, data_dir)), target, compression="gzip", mode=mode)
    return spark.read.parquet(target)


def orders_csv_roundtrip(
    spark: SparkSession, data_dir: str, single_file: bool = False, export_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Export the whole orders log as CSV with a header (overwriting) and read it back as strings.

    CSV trims surrounding spaces on write and reads empty values back as null;
    everything else survives.
    """
    target, mode = (export_dir, mode) if export_dir else (fresh_dir(spark, "orders-csv"), "overwrite")
    csv_export(orders_log(spark, data_dir).select(*ORDER_LOG_COLUMNS), target, single_file=single_file, mode=mode)
    back = csv_scan(spark, target, multiline=True)
    return back.select(*ORDER_LOG_COLUMNS)


# -- reference SQL (DuckDB) ---------------------------------------------------

_DELIVERED = "FROM purchase_orders WHERE order_status = 'delivered'"
_P_UTC = duck.to_utc(duck.ts_of("order_purchase_timestamp"))
_D_UTC = duck.to_utc(duck.ts_of("order_delivered_customer_date"))
_UTC_DELAY = f"CAST(date_diff('day', CAST({_P_UTC} AS DATE), CAST({_D_UTC} AS DATE)) AS INTEGER)"

LATE_DELIVERIES_LOCAL_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date, order_status,
         {duck.local_delay()} AS delivery_delay_in_days
  {_DELIVERED}) WHERE delivery_delay_in_days > 10
"""

LATE_DELIVERIES_UTC_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id,
         {duck.fmt_seconds(_P_UTC)} AS order_purchase_timestamp,
         {duck.fmt_seconds(_D_UTC)} AS order_delivered_customer_date,
         order_status,
         {duck.season(_D_UTC)} AS daylight_saving_time,
         {_UTC_DELAY} AS delivery_delay_in_days
  {_DELIVERED}) WHERE delivery_delay_in_days > 10
"""

LATE_REPORT_LOCAL_SQL = f"""
SELECT count(*) AS delivered_rows,
       count(*) FILTER (WHERE d IS NULL) AS null_delay_rows,
       count(*) FILTER (WHERE d > 10) AS late_orders,
       CAST(0 AS BIGINT) AS violations,
       true AS passed
FROM (SELECT {duck.local_delay()} AS d {_DELIVERED})
"""

LATE_REPORT_UTC_SQL = f"""
SELECT count(*) FILTER (WHERE d > 10) AS late_orders,
       CAST(0 AS BIGINT) AS violations,
       true AS passed,
       count(*) FILTER (WHERE d > 10 AND s = 'Winter_time') AS winter_late,
       count(*) FILTER (WHERE d > 10 AND s = 'Summer_time') AS summer_late,
       count(*) FILTER (WHERE d IS NULL) AS null_delay_rows
FROM (SELECT {_UTC_DELAY} AS d, {duck.season(_D_UTC)} AS s {_DELIVERED})
"""

LATE_COUNT_CHECK_SQL = f"""
SELECT 'local' AS basis, count(*) AS n_rows, count(*) > 0 AS non_empty, CAST(NULL AS BOOLEAN) AS matches_expected
FROM ({LATE_DELIVERIES_LOCAL_SQL})
UNION ALL
SELECT 'utc', count(*), count(*) > 0, CAST(NULL AS BOOLEAN) FROM ({LATE_DELIVERIES_UTC_SQL})
"""

COMPARE_TIME_BASES_SQL = f"""
SELECT count(*) AS delivered_rows,
       count(*) FILTER (WHERE l) AS late_local,
       count(*) FILTER (WHERE u) AS late_utc,
       count(*) FILTER (WHERE l AND NOT u) AS late_local_only,
       count(*) FILTER (WHERE u AND NOT l) AS late_utc_only,
       count(*) FILTER (WHERE l AND u) AS late_both
FROM (SELECT coalesce({duck.local_delay()} > 10, false) AS l, coalesce({_UTC_DELAY} > 10, false) AS u {_DELIVERED})
"""

LATE_EXPORT_RECHECK_SQL = f"""
SELECT 'local' AS basis, count(*) AS rows_written, count(*) AS rows_expected, CAST(0 AS BIGINT) AS violations, true AS passed
FROM ({LATE_DELIVERIES_LOCAL_SQL})
UNION ALL
SELECT 'utc', count(*), count(*), CAST(0 AS BIGINT), true FROM ({LATE_DELIVERIES_UTC_SQL})
"""

ORDER_DELAY_DAYS_SQL = f"""
SELECT order_id, order_status, {duck.local_delay()} AS delivery_delay_in_days FROM purchase_orders
"""

ORDER_TIMES_TO_UTC_SQL = "SELECT order_id, " + ", ".join(
    f"{duck.to_utc(duck.ts_of(c))} AS {c}" for c in ORDER_TIME_COLUMNS
) + " FROM purchase_orders"

DELIVERY_SEASON_LABEL_SQL = f"""
SELECT order_id, {_D_UTC} AS delivered_utc, {duck.season(_D_UTC)} AS daylight_saving_time FROM purchase_orders
"""

LATE_SQL_VIEW_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date, order_status,
         {duck.local_delay()} AS delivery_delay_in_days
  {_DELIVERED}) WHERE delivery_delay_in_days > 20
"""

_TRIMMED_LOG = ", ".join(f"NULLIF({duck.trimmed(c)}, '') AS {c}" for c in ORDER_LOG_COLUMNS)
ORDERS_CSV_ROUNDTRIP_SQL = f"SELECT {_TRIMMED_LOG} FROM purchase_orders"
