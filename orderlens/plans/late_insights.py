"""What late deliveries lead to and where they come from: repeat purchases, review words, product categories, disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.charsets import repair_mojibake
from orderlens.functions.times import day_delay, instant_to_utc_ntz, local_date, stripped, utc_to_local, year_month
from orderlens.operators.deliveries import (
    DELIVERY,
    LATE_THRESHOLD_DAYS,
    PURCHASE,
    filter_status,
    local_delay,
    order_facts,
)
from orderlens.operators.joins import salted_join
from orderlens.plans import duck
from orderlens.sources.files import LOSSLESS_CSV, csv_export, csv_scan
from orderlens.sources.tables import read_table

UNKNOWN_CATEGORY = "UNKNOWN"
REPEAT_DAYS = 90
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def late_rate_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and late orders per category of the products in them; an order counts once in each of its categories."""
    products = read_table(spark, data_dir, "products").select("product_id", F.lower(stripped("product_category")).alias("category"))
    bought = read_table(spark, data_dir, "order_lines").select("order_id", "product_id").distinct()
    category = F.coalesce(F.nullif("category", F.lit("")), F.lit(UNKNOWN_CATEGORY)).alias("category")
    in_order = salted_join(bought, products, "product_id", "left").select("order_id", category).distinct()
    facts = order_facts(read_table(spark, data_dir, "purchase_orders")).where("delivered").select("order_id", "late")
    counts = (F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    per_category = in_order.join(facts, "order_id").groupBy("category").agg(*counts)
    return per_category.withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


LATE_RATE_BY_PRODUCT_CATEGORY_SQL = f"""
SELECT coalesce(nullif(lower({duck.trimmed('product_category')}), ''), 'UNKNOWN') AS category,
       count(DISTINCT order_id) AS delivered_orders, count(DISTINCT order_id) FILTER (late) AS late_orders,
       count(DISTINCT order_id) FILTER (late) / count(DISTINCT order_id) AS late_rate
FROM order_lines JOIN ({duck.ORDER_FACTS}) USING (order_id) LEFT JOIN products USING (product_id)
WHERE delivered GROUP BY 1
"""


def late_verdict_reconciliation(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Orders delivered by both the log and the status feed that only one of them calls late."""
    log = (
        filter_status(read_table(spark, data_dir, "purchase_orders"))
        .groupBy("order_id")
        .agg(F.max(local_delay()).alias("log_delay_days"), F.min(local_date(PURCHASE)).alias("purchased"))
    )
    events = read_table(spark, data_dir, "order_status_feed").where("order_status = 'delivered'")
    arrived = events.groupBy("order_id").agg(F.min("changed_at").alias("changed_at"))
    feed_date = F.to_date(utc_to_local(instant_to_utc_ntz("changed_at")))
    both = log.join(arrived, "order_id").withColumn("feed_delay_days", day_delay("purchased", feed_date))
    by_log, by_feed = (F.coalesce(F.col(c) > threshold, F.lit(False)) for c in ("log_delay_days", "feed_delay_days"))
    late_by = F.when(by_log, F.lit("log")).otherwise(F.lit("feed")).alias("late_by")
    return both.where(by_log != by_feed).select("order_id", "log_delay_days", "feed_delay_days", late_by)


LATE_VERDICT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, max({duck.local_delay()}) AS log_delay_days, min({duck.date_of(PURCHASE)}) AS p
           FROM purchase_orders WHERE order_status = 'delivered' GROUP BY 1),
f AS (SELECT order_id, CAST(timezone('America/Sao_Paulo', min(changed_at)::TIMESTAMPTZ) AS DATE) AS d
      FROM order_status_feed WHERE order_status = 'delivered' GROUP BY 1),
b AS (SELECT order_id, log_delay_days, CAST(d - p AS INTEGER) AS feed_delay_days,
             coalesce(log_delay_days > 10, false) AS ll, coalesce(d - p > 10, false) AS fl FROM l JOIN f USING (order_id))
SELECT order_id, log_delay_days, feed_delay_days, CASE WHEN ll THEN 'log' ELSE 'feed' END AS late_by FROM b WHERE ll <> fl
"""


def repeat_purchase_after_late(spark: SparkSession, data_dir: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Share of delivered orders whose buyer orders again within ``days`` of the delivery, by month and lateness.

    Orders are counted per customer and day before buyers are joined, and a
    window over each person's days looks ahead, so no orders are paired.
    """
    orders = read_table(spark, data_dir, "purchase_orders")
    timed = filter_status(orders).where(local_delay().isNotNull())
    arrivals = timed.groupBy("order_id").agg(F.max(local_date(DELIVERY)).alias("arrived"))
    facts = order_facts(orders, with_customer=True).join(arrivals, "order_id", "left")

    # Each order is a purchase on its purchase date and, if delivered, a look ahead from its delivery date.
    marks = F.array(
        F.struct(F.col("purchase_date").alias("day"), F.lit(True).alias("purchase")),
        F.struct(F.col("arrived").alias("day"), F.lit(False).alias("purchase")),
    )
    marked = facts.select("customer_id", "purchase_date", "late", F.inline(marks)).where("day IS NOT NULL")
    key = ["day", "purchase", "purchase_date", "late"]
    per_customer = marked.groupBy("customer_id", *key).agg(F.count(F.lit(1)).alias("n"))
    persons = read_table(spark, data_dir, "buyers").groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    person = F.coalesce("customer_unique_id", "customer_id").alias("person")
    per_person = per_customer.join(persons, "customer_id", "left").groupBy(person, *key).agg(F.sum("n").alias("n"))

    ahead = Window.partitionBy("person").orderBy(F.unix_date("day")).rangeBetween(1, days)
    purchases = F.coalesce(F.sum(F.when(F.col("purchase"), F.col("n"))).over(ahead), F.lit(0))
    itself = F.datediff("purchase_date", "day").between(1, days).cast("int")
    looked = per_person.withColumn("again", purchases > itself).where("NOT purchase")
    return (
        looked.groupBy(year_month("purchase_date").alias("purchase_month"), F.col("late").alias("is_late"))
        .agg(F.sum("n").alias("orders"), F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("followed"))
        .withColumn("repeat_rate", F.col("followed") / F.col("orders"))
    )


REPEAT_PURCHASE_AFTER_LATE_SQL = f"""
WITH o AS (SELECT f.*, coalesce(customer_unique_id, customer_id) AS person, arrived
           FROM ({duck.ORDER_FACTS}) f LEFT JOIN {duck.BUYERS} USING (customer_id)
           LEFT JOIN (SELECT order_id, max({duck.date_of(DELIVERY)}) AS arrived FROM purchase_orders
                      WHERE order_status = 'delivered' AND {duck.local_delay()} IS NOT NULL GROUP BY 1) USING (order_id)),
again AS (SELECT DISTINCT a.order_id FROM o a JOIN o b ON a.person = b.person AND a.order_id <> b.order_id
          AND b.purchase_date BETWEEN a.arrived + 1 AND a.arrived + 90)
SELECT {duck.month_of('purchase_date')} AS purchase_month, late AS is_late, count(*) AS orders,
       count(again.order_id) AS followed, count(again.order_id) / count(*) AS repeat_rate
FROM o LEFT JOIN again USING (order_id) WHERE arrived IS NOT NULL GROUP BY 1, 2
"""


def late_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the reviews of late and of other delivered orders that use it, after repairing encoding damage."""
    reviews = read_table(spark, data_dir, "order_reviews").distinct().where("review_comment_message IS NOT NULL")
    found = F.regexp_extract_all(repair_mojibake("review_comment_message"), F.lit(r"(\p{L}+)"), F.lit(1))
    words = F.array_distinct(F.transform(found, F.lower))
    texts = reviews.select("order_id", words.alias("words"))
    facts = order_facts(read_table(spark, data_dir, "purchase_orders")).where("delivered").select("order_id", "late")
    used = texts.join(facts, "order_id").select("late", F.explode("words").alias("word"))
    counts = used.groupBy("word").agg(F.count_if("late").alias("late_reviews"), F.count_if(~F.col("late")).alias("on_time_reviews"))
    return counts.withColumn("late_share", F.col("late_reviews") / (F.col("late_reviews") + F.col("on_time_reviews")))


def export_late_reviews(reviews_csv: str, orders: DataFrame, target: str) -> DataFrame:
    """Export the reviews of late orders from CSV files to CSV in ``target``, replacing what is there, and read it back.

    Values may hold line breaks, commas, quotes and backslashes; every value is
    written in quotes. The returned ones are trimmed, and null where empty.
    """
    spark = orders.sparkSession
    reviews = csv_scan(spark, reviews_csv, REVIEW_COLUMNS, lossless=True, multiline=True)
    late = order_facts(orders).where("late").select("order_id")
    csv_export(reviews.join(late, "order_id", "left_semi").select(*REVIEW_COLUMNS), target, lossless=True, mode="overwrite")
    schema = ", ".join(f"{c} string" for c in REVIEW_COLUMNS)
    written = spark.read.options(**LOSSLESS_CSV, multiLine="true").schema(schema).csv(target)
    return written.select(*(F.nullif(F.trim(F.col(c), F.lit(" \t\r\n")), F.lit("")).alias(c) for c in REVIEW_COLUMNS))
