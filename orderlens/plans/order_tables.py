"""Tables built from the raw ones: one row per order, status periods, the daily backlog, and broken links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import local_date
from orderlens.operators.deliveries import DELIVERY, LATE_THRESHOLD_DAYS, PURCHASE, filter_status, order_facts
from orderlens.operators.dimensions import buyer_states
from orderlens.operators.joins import deals_evenly, hot_keys, salted_join
from orderlens.plans import duck
from orderlens.session import fresh_dir
from orderlens.sources.files import parquet_export
from orderlens.sources.tables import read_table

# Pointing table, its column, and the table whose column of that name it points to.
LINKS = (
    ("order_lines", "order_id", "purchase_orders"),
    ("order_reviews", "order_id", "purchase_orders"),
    ("order_status_feed", "order_id", "purchase_orders"),
    ("purchase_orders", "customer_id", "buyers"),
    ("buyer_contacts", "customer_id", "buyers"),
    ("order_lines", "product_id", "products"),
)


def wide_orders(orders: DataFrame, lines: DataFrame, buyers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order of the log with its customer's state, lateness, lines and lowest review score.

    Lines and reviews are summed per order before they are joined; repeated
    rows of any input count once. The buyer join salts customers with many orders,
    told by the rows of the log. Lines are dealt out by order and seller once, for
    removing repeats and for counting sellers; if that would give one task many
    lines, as with one line repeated very often, repeats are removed in each task first.
    """
    facts = order_facts(orders, with_customer=True).withColumnRenamed("delay", "delay_days")
    per_line = lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "product_id")
    if deals_evenly(per_line, "order_id", "seller_id"):
        per_line = per_line.repartition("order_id", "seller_id")
    value = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    basket = per_line.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum(value).alias("order_value")
    )
    scores = reviews.groupBy("order_id").agg(F.min("review_score").alias("review_score"))
    joined = facts.join(basket, "order_id", "left").join(scores, "order_id", "left")
    hot = hot_keys(orders, "customer_id")
    return salted_join(joined, buyer_states(buyers), "customer_id", "left", hot=hot).select(
        "order_id",
        "customer_id",
        "state",
        "purchase_date",
        "delivered",
        "delay_days",
        "late",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("items", "sellers")),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
        "review_score",
    )


def order_fact_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the wide order table to ``target``, replacing the one there, and read it back."""
    names = ("purchase_orders", "order_lines", "buyers", "order_reviews")
    target = target or fresh_dir(spark, "order-facts")
    parquet_export(wide_orders(*(read_table(spark, data_dir, n) for n in names)), target, mode="overwrite")
    return spark.read.parquet(target)


ORDER_FACT_TABLE_SQL = f"""
WITH f AS ({duck.ORDER_FACTS}),
l AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
             sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS order_value
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
r AS (SELECT order_id, min(review_score) AS review_score FROM order_reviews GROUP BY 1)
SELECT order_id, customer_id, upper({duck.trimmed('customer_state')}) AS state, purchase_date, delivered,
       delay AS delay_days, late, coalesce(items, 0) AS items, coalesce(sellers, 0) AS sellers,
       coalesce(order_value, 0) AS order_value, review_score
FROM f LEFT JOIN l USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN {duck.BUYERS} USING (customer_id)
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each order had one status, from the feed in event order; the last one is open."""
    feed = read_table(spark, data_dir, "order_status_feed")
    events = feed.groupBy("order_id", "changed_at").agg(F.max_by("order_status", "update_id").alias("order_status"))
    in_time = Window.partitionBy("order_id").orderBy("changed_at")
    before = F.lag("order_status").over(in_time)
    starts = events.withColumn("starts", ~before.eqNullSafe(F.col("order_status")) | (F.row_number().over(in_time) == 1))
    return starts.where("starts").select(
        "order_id",
        "order_status",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_time).alias("valid_to"),
    )


ORDER_STATUS_HISTORY_SQL = """
WITH e AS (SELECT order_id, changed_at, arg_max(order_status, update_id) AS order_status
           FROM order_status_feed GROUP BY 1, 2),
s AS (SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at) AS before FROM e)
SELECT order_id, order_status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to
FROM s WHERE before IS DISTINCT FROM order_status
"""


def waiting_orders_per_day(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Orders on their way at the end of each day, and those that will take more than ``threshold`` days.

    Each order adds one on the day it starts to wait and takes it away on its
    delivery, so only sums per calendar day are put in order.
    """
    rows = filter_status(read_table(spark, data_dir, "purchase_orders"))
    spans = rows.groupBy("order_id").agg(F.min(local_date(PURCHASE)).alias("start"), F.max(local_date(DELIVERY)).alias("end"))
    overdue = F.date_add("start", threshold)

    def change(day, waiting, late):
        return F.struct(day.alias("day"), F.lit(waiting).alias("waiting"), F.lit(late).alias("overdue"))

    changes = F.array(change(F.col("start"), 1, 0), change(F.col("end"), -1, 0))
    late_changes = F.array(change(overdue, 0, 1), change(F.col("end"), 0, -1))
    steps = spans.where("start < end").select(F.inline(F.when(overdue < F.col("end"), F.concat(changes, late_changes)).otherwise(changes)))
    per_day = steps.groupBy("day").agg(F.sum("waiting").alias("waiting"), F.sum("overdue").alias("overdue"))
    by_day = Window.orderBy("day")
    levels = per_day.select(
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        F.sum("waiting").over(by_day).alias("waiting_orders"),
        F.sum("overdue").over(by_day).alias("overdue_orders"),
    )
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day")
    return levels.where("waiting_orders > 0").select(days, "waiting_orders", "overdue_orders")


WAITING_ORDERS_PER_DAY_SQL = f"""
WITH o AS (SELECT order_id, min({duck.date_of(PURCHASE)}) AS a, max({duck.date_of(DELIVERY)}) AS b
           FROM purchase_orders WHERE order_status = 'delivered' GROUP BY 1),
d AS (SELECT a, CAST(unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM o WHERE a < b)
SELECT day, count(*) AS waiting_orders, count(*) FILTER (day - a >= 10) AS overdue_orders FROM d GROUP BY 1
"""


def table_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link between tables, the rows and distinct keys that point at nothing.

    Rows are counted per key before the join. A null key points at nothing and
    counts as a row, not as a key.
    """

    def audit(table: str, key: str, target: str) -> DataFrame:
        keys = read_table(spark, data_dir, table).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, data_dir, target).select(key).distinct().withColumn("known", F.lit(True))
        missing = F.col("known").isNull()
        return (
            keys.join(known, key, "left")
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("rows_unmatched"),
                F.count(F.when(missing, F.col(key))).alias("keys_unmatched"),
            )
            .select(F.lit(f"{table}.{key}").alias("link"), "*")
        )

    return reduce(DataFrame.unionByName, (audit(*link) for link in LINKS))


TABLE_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{key}' AS link, count(*) AS rows_total, count(*) FILTER (k IS NULL) AS rows_unmatched,
        count(DISTINCT t.{key}) FILTER (k IS NULL) AS keys_unmatched
        FROM {table} t LEFT JOIN (SELECT DISTINCT {key} AS k FROM {target}) ON t.{key} = k"""
    for table, key, target in LINKS
)
