"""Data quality of the raw orders log: typing, quarantine, duplicates, sampling, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import is_malformed_timestamp, local_timestamp, stripped
from orderlens.plans import duck
from orderlens.session import fresh_dir
from orderlens.sources.tables import ORDER_LOG_COLUMNS, ORDER_TIME_COLUMNS, read_table

DELIVERED = "delivered"


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "purchase_orders").select(*ORDER_LOG_COLUMNS)


def first_bad_column(orders: DataFrame) -> DataFrame:
    """Add ``reason``: the first unusable column in table order, or null for a good row.

    A row is unusable when order_id is null or a non-null time value is not a
    timestamp (an empty string included).
    """
    reason = F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
    for c in ORDER_TIME_COLUMNS:
        reason = reason.when(is_malformed_timestamp(c), F.lit(f"malformed {c}"))
    return orders.withColumn("reason", reason)


def typed_orders(orders: DataFrame) -> DataFrame:
    """The orders log with every time column parsed to a local ``timestamp_ntz``."""
    return orders.select(
        "order_id", "customer_id", "order_status", *[local_timestamp(c).alias(c) for c in ORDER_TIME_COLUMNS]
    )


def ingest_typed(orders: DataFrame, typed_dir: str, quarantine_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write well-formed rows typed and unusable rows, unchanged, with a reason to a quarantine.

    Every input row lands in exactly one of the two outputs. Returns the typed
    table read back from ``typed_dir``.
    """
    classified = first_bad_column(orders)
    typed_orders(classified.where(F.col("reason").isNull())).write.mode(mode).parquet(typed_dir)
    classified.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_dir)
    return orders.sparkSession.read.parquet(typed_dir)


def orders_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "orders-typed")
    return ingest_typed(_orders(spark, data_dir), f"{base}/typed", f"{base}/quarantine")


def time_problems(orders: DataFrame) -> DataFrame:
    """One row per input row and offending column, in the order of the columns: (order_id, column_name, reason, value)."""
    delivery = "order_delivered_customer_date"
    status = F.col("order_status")

    def problem(condition: Column, column: str, reason: str) -> Column:
        return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"), F.col(column).alias("value")))

    problems = [problem((F.lower(stripped("order_status")) == DELIVERED) & (status != DELIVERED), "order_status", "status_variant")]
    for column in ORDER_TIME_COLUMNS:
        problems.append(problem(is_malformed_timestamp(column), column, "malformed"))
        if column == delivery:
            early = local_timestamp(delivery) < local_timestamp("order_purchase_timestamp")
            problems.append(problem((status == DELIVERED) & F.col(delivery).isNull(), delivery, "delivered_without_date"))
            problems.append(problem(early, delivery, "delivered_before_purchase"))
    # explode, then drop the empty slots: unlike a lambda filter, this stays in generated code
    exploded = orders.select("order_id", F.explode(F.array(*problems)).alias("p"))
    return exploded.where(F.col("p").isNotNull()).select("order_id", "p.column_name", "p.reason", "p.value")


def order_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders-log rows whose time values or status cannot be used, with the column and reason."""
    return time_problems(_orders(spark, data_dir))


def orders_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full rows with their number of copies, flagging order_ids that keep several versions.

    Copies are counted with a partial aggregate per task, so a row repeated
    many times moves once per task. What is left of an order_id are its few
    differing versions, which a window counts.
    """
    distinct_rows = _orders(spark, data_dir).groupBy(*ORDER_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return distinct_rows.select(*ORDER_LOG_COLUMNS, "copies", (F.col("order_id").isNotNull() & (versions > 1)).alias("conflicting"))


# Sampling fractions per status: rare statuses are oversampled for review.
SAMPLE_FRACTIONS = {DELIVERED: 0.01}
DEFAULT_SAMPLE_FRACTION = 0.20


def stratified_sample(
    df: DataFrame, column: str, fractions: dict, default: float, seed: int, identity: Sequence[str]
) -> DataFrame:
    """Keep each row independently with its stratum's probability; same seed, same rows.

    A row's draw is a hash of the seed and its ``identity`` columns, so it does
    not depend on how files are split. A narrow filter: no shuffle, and no
    stratum is gathered in one place. Null is a stratum of its own (the default fraction).
    """
    fraction = F.lit(default)
    for value, f in sorted(fractions.items(), reverse=True):
        fraction = F.when(F.col(column) == F.lit(value), F.lit(f)).otherwise(fraction)
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(2**30)) / F.lit(float(2**30))
    return df.where(draw < fraction)


def stratified_order_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible audit sample: 1% of delivered rows, 20% of every other status (null included)."""
    orders = read_table(spark, data_dir, "purchase_orders")
    placed = orders.select(*ORDER_LOG_COLUMNS, "_metadata.file_name", "_metadata.row_index")
    place = ("file_name", "row_index")
    sample = stratified_sample(placed, "order_status", SAMPLE_FRACTIONS, DEFAULT_SAMPLE_FRACTION, seed, place)
    return sample.drop(*place)


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their counts and shares.

    Counts are combined per task before the shuffle, so even a value holding a
    third of all rows moves one partial count per task. The total is a scalar
    subquery over the same aggregate, which Spark computes from the same
    exchange.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total).withColumn(
        "share", F.col("approx_rows") / total
    )


def heavy_hitter_customers_approx(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers placing at least 1% of all order rows, with counts and shares."""
    return heavy_hitters(read_table(spark, data_dir, "purchase_orders").select("customer_id"), "customer_id", min_share)


# -- reference SQL (DuckDB) ---------------------------------------------------

_LOG = ", ".join(ORDER_LOG_COLUMNS)

ORDERS_TYPED_INGEST_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{duck.ts_of(c)} AS {c}" for c in ORDER_TIME_COLUMNS)
    + " FROM purchase_orders WHERE order_id IS NOT NULL AND "
    + " AND ".join(f"NOT ({c} IS NOT NULL AND {duck.ts_of(c)} IS NULL)" for c in ORDER_TIME_COLUMNS)
)

ORDER_TIME_QUARANTINE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT order_id, '{c}' AS column_name, 'malformed' AS reason, {c} AS value FROM purchase_orders "
        f"WHERE {c} IS NOT NULL AND {duck.ts_of(c)} IS NULL"
        for c in ORDER_TIME_COLUMNS
    ]
    + [
        "SELECT order_id, 'order_delivered_customer_date', 'delivered_without_date', order_delivered_customer_date "
        "FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL",
        f"SELECT order_id, 'order_delivered_customer_date', 'delivered_before_purchase', order_delivered_customer_date "
        f"FROM purchase_orders WHERE {duck.ts_of('order_delivered_customer_date')} < {duck.ts_of('order_purchase_timestamp')}",
        f"SELECT order_id, 'order_status', 'status_variant', order_status FROM purchase_orders "
        f"WHERE lower({duck.trimmed('order_status')}) = 'delivered' AND order_status <> 'delivered'",
    ]
)

ORDERS_DEDUP_EXACT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS conflicting
FROM (SELECT {_LOG}, count(*) AS copies FROM purchase_orders GROUP BY {_LOG})
"""

HEAVY_HITTER_CUSTOMERS_APPROX_SQL = """
SELECT customer_id, CAST(n AS DOUBLE) AS approx_rows, n / total AS share
FROM (SELECT customer_id, count(*) AS n, sum(count(*)) OVER () AS total FROM purchase_orders GROUP BY 1)
WHERE n >= 0.01 * total
"""
