"""Service-level views around late deliveries: regions, promises kept, and review answer times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import hours_between, local_date, local_timestamp, year_month
from orderlens.operators.deliveries import filter_status, order_facts
from orderlens.operators.dimensions import UNKNOWN_STATE, broadcast_if_small, with_state
from orderlens.plans import duck
from orderlens.sources.tables import read_table

UNKNOWN_REGION = "unknown"
MAX_ZONE_ROWS = 10_000


def late_rate_by_macro_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, late orders and late rate per macro region of the buyer's state.

    Orders are aggregated per customer before the buyer join, states per
    region after it; the fixed state table is broadcast after a size check.
    """
    facts = order_facts(read_table(spark, data_dir, "purchase_orders"), with_customer=True).where("delivered")
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders")
    )
    per_state = (
        with_state(per_customer, read_table(spark, data_dir, "buyers"))
        .groupBy("state")
        .agg(F.sum("delivered_orders").alias("delivered_orders"), F.sum("late_orders").alias("late_orders"))
    )
    regions = broadcast_if_small(read_table(spark, data_dir, "state_zones").select("state", "macro_region"), MAX_ZONE_ROWS)
    joined = per_state.join(regions, "state", "left").withColumn(
        "macro_region", F.coalesce(F.col("macro_region"), F.lit(UNKNOWN_REGION))
    )
    return (
        joined.groupBy("macro_region")
        .agg(F.sum("delivered_orders").alias("delivered_orders"), F.sum("late_orders").alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
    )


def promise_kept_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: delivered rows with both dates, the share delivered by the promised date,
    and the mean days early (positive) or late (negative) against the promise."""
    delivered = filter_status(read_table(spark, data_dir, "purchase_orders")).select(
        local_date("order_purchase_timestamp").alias("p"),
        F.datediff(local_date("order_estimated_delivery_date"), local_date("order_delivered_customer_date")).alias("margin"),
    )
    usable = delivered.where(F.col("p").isNotNull() & F.col("margin").isNotNull())
    return usable.groupBy(year_month("p").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.avg((F.col("margin") >= 0).cast("double")).alias("kept_rate"),
        F.avg("margin").alias("avg_days_early"),
    )


def review_answer_lag_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review score: distinct reviews, those answered, and mean and longest hours to answer."""
    reviews = read_table(spark, data_dir, "order_reviews").dropDuplicates(["review_id", "order_id"])
    lag = hours_between(local_timestamp("review_creation_date"), local_timestamp("review_answer_timestamp"))
    staged = reviews.select("review_score", lag.alias("lag"))
    return staged.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("lag").alias("answered"),
        F.avg("lag").alias("avg_answer_hours"),
        F.max("lag").alias("max_answer_hours"),
    )


def seller_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per seller: delivered orders with a known delay and the approximate median, 90th and 99th
    percentile of their local delay, to rank sellers by their slowest deliveries.

    Each order counts once per seller (its largest delivered delay). The
    quantile sketch is built per task and merged, so a seller with a large
    share of all lines does not gather its rows in one place.
    """
    facts = order_facts(read_table(spark, data_dir, "purchase_orders")).where(
        F.col("delivered") & F.col("delay").isNotNull()
    )
    pairs = read_table(spark, data_dir, "order_lines").select("order_id", "seller_id").dropDuplicates()
    per_seller = pairs.join(facts.select("order_id", "delay"), "order_id")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return per_seller.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "seller_id",
        "orders",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------

LATE_RATE_BY_MACRO_REGION_SQL = f"""
SELECT coalesce(z.macro_region, 'unknown') AS macro_region, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders, (count(*) FILTER (WHERE late)) / count(*) AS late_rate
FROM ({duck.ORDER_FACTS}) f LEFT JOIN {duck.BUYERS} b USING (customer_id)
     LEFT JOIN state_zones z ON z.state = coalesce(upper(trim(b.customer_state)), '{UNKNOWN_STATE}')
WHERE delivered GROUP BY 1
"""

_MARGIN = f"date_diff('day', {duck.date_of('order_delivered_customer_date')}, {duck.date_of('order_estimated_delivery_date')})"

PROMISE_KEPT_RATE_BY_MONTH_SQL = f"""
SELECT {duck.month_of('p')} AS purchase_month, count(*) AS delivered_rows,
       avg(CASE WHEN m >= 0 THEN 1.0 ELSE 0.0 END) AS kept_rate, avg(m) AS avg_days_early
FROM (SELECT {duck.date_of('order_purchase_timestamp')} AS p, {_MARGIN} AS m
      FROM purchase_orders WHERE order_status = 'delivered')
WHERE p IS NOT NULL AND m IS NOT NULL GROUP BY 1
"""

REVIEW_ANSWER_LAG_BY_SCORE_SQL = f"""
SELECT review_score, count(*) AS reviews, count(lag) AS answered, avg(lag) AS avg_answer_hours, max(lag) AS max_answer_hours
FROM (SELECT review_score,
             date_diff('microsecond', {duck.ts_of('review_creation_date')}, {duck.ts_of('review_answer_timestamp')}) / 3600000000.0 AS lag
      FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews))
GROUP BY 1
"""
