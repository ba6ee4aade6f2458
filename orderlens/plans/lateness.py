"""Late-delivery analytics: who is late, where, when, and what it costs.

Definitions shared by every job here:

* a **delivered order** is an order_id with a row whose status is exactly
  'delivered';
* a **late order** is an order_id with such a row whose local delay (calendar
  days from purchase date to delivery date) is above 10;
* repeated rows and conflicting versions of an order count once.

Orders are first reduced to one row per order_id (one shuffle on a uniformly
spread key), then aggregated; joins to buyers happen after aggregating per
customer so that a customer holding a large share of orders is never a skewed
join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import clock_timestamp, local_date, local_timestamp, ntz_micros, year_month
from orderlens.operators.deliveries import (
    DELAY,
    LATE_THRESHOLD_DAYS,
    filter_status,
    late_rows,
    local_delay,
    order_facts,
    project_orders,
)
from orderlens.operators.dimensions import with_state
from orderlens.operators.joins import salted_join
from orderlens.plans import duck
from orderlens.sources.tables import read_table

DISCOUNT_RATE = 0.10


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "purchase_orders")


def _facts(spark, data_dir, threshold=LATE_THRESHOLD_DAYS, with_customer: bool = False) -> DataFrame:
    return order_facts(_orders(spark, data_dir), threshold, with_customer)


def order_values(lines: DataFrame) -> DataFrame:
    """order_id and the sum of price plus freight over its distinct lines, nulls as 0."""
    amount = F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("freight_value"), F.lit(0.0))
    return lines.dropDuplicates().groupBy("order_id").agg(F.sum(amount).alias("order_value"))


def late_customers_discount_list(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Customers with late deliveries, how many distinct late orders and the worst delay, with a 10% discount."""
    late = late_rows(_orders(spark, data_dir), threshold)
    return late.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("late_orders"),
        F.max(DELAY).alias("max_delay_days"),
        F.lit(DISCOUNT_RATE).alias("discount_rate"),
    )


def late_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that were late, per purchase month (local basis)."""
    facts = _facts(spark, data_dir).where(F.col("delivered") & F.col("purchase_date").isNotNull())
    return (
        facts.groupBy(year_month("purchase_date").alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
    )


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that were late and the mean delay, per buyer state."""
    facts = _facts(spark, data_dir, with_customer=True).where("delivered")
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
        F.sum("delay").alias("delay_sum"),
        F.count("delay").alias("delay_n"),
    )
    per_state = with_state(per_customer, read_table(spark, data_dir, "buyers")).groupBy("state").agg(
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("late_orders").alias("late_orders"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
    )
    return per_state.select(
        "state",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
        (F.col("delay_sum") / F.nullif(F.col("delay_n"), F.lit(0))).alias("avg_delay_days"),
    )


def _order_sellers(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "order_lines").select("order_id", "seller_id").dropDuplicates()


def late_rate_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each seller's delivered orders that were late."""
    facts = _facts(spark, data_dir).where("delivered").select("order_id", "late")
    return (
        _order_sellers(spark, data_dir)
        .join(facts, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per local delay value over delivered rows, with the running total.

    The running total is a window over the histogram itself, whose size is the
    number of distinct delays (bounded by the span of dates), not the data size.
    """
    delivered = filter_status(project_orders(_orders(spark, data_dir))).select(local_delay().alias(DELAY))
    hist = delivered.where(F.col(DELAY).isNotNull()).groupBy(DELAY).agg(F.count(F.lit(1)).alias("rows"))
    running = Window.orderBy(DELAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("cumulative_rows", F.sum("rows").over(running))


def revenue_at_risk_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of late orders per purchase month and the cost of a 10% discount on them."""
    late = _facts(spark, data_dir).where("late").select("order_id", year_month("purchase_date").alias("purchase_month"))
    valued = late.join(order_values(read_table(spark, data_dir, "order_lines")), "order_id", "left")
    return (
        valued.groupBy("purchase_month")
        .agg(
            F.count(F.lit(1)).alias("late_orders"),
            F.sum(F.coalesce(F.col("order_value"), F.lit(0.0))).alias("late_value"),
        )
        .withColumn("discount_cost", F.lit(DISCOUNT_RATE) * F.col("late_value"))
    )


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and share of low scores for late versus on-time delivered orders."""
    facts = _facts(spark, data_dir).where("delivered").select("order_id", F.col("late").alias("is_late"))
    reviews = read_table(spark, data_dir, "order_reviews").dropDuplicates()
    return (
        reviews.join(facts, "order_id")
        .groupBy("is_late")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.avg(F.col("review_score").isin(1, 2).cast("double")).alias("low_share"),
        )
    )


def late_orders_per_customer(spark, data_dir, threshold=LATE_THRESHOLD_DAYS) -> DataFrame:
    late = late_rows(_orders(spark, data_dir), threshold).select("customer_id", "order_id").dropDuplicates()
    return late.groupBy("customer_id").agg(F.count(F.lit(1)).alias("late_orders"))


def top_late_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most late orders; ties broken by smallest customer_id.

    A top-k (per-task heaps merged into one), so only ``k`` rows ever meet in one place.
    """
    order = [F.col("late_orders").desc(), F.col("customer_id").asc()]
    top = late_orders_per_customer(spark, data_dir).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "late_orders"
    )


def late_state_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders by state and purchase month, with per-state subtotals and a grand total."""
    late = _facts(spark, data_dir, with_customer=True).where("late")
    per_customer = late.groupBy("customer_id", year_month("purchase_date").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    staged = with_state(per_customer, read_table(spark, data_dir, "buyers"))
    return staged.rollup("state", "purchase_month").agg(F.sum("n").alias("late_orders"))


def seller_late_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers ranked within each buyer state by late orders (ties share a rank, gaps follow)."""
    late = _facts(spark, data_dir, with_customer=True).where("late").select("order_id", "customer_id")
    per_pair = (
        _order_sellers(spark, data_dir)
        .join(late, "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_state = (
        with_state(per_pair, read_table(spark, data_dir, "buyers"))
        .groupBy("state", "seller_id")
        .agg(F.sum("n").alias("late_orders"))
    )
    # Ranks are worked out over the distinct counts of a state, not by sorting its sellers.
    per_count = per_state.groupBy("state", "late_orders").agg(F.count(F.lit(1)).alias("n"))
    more_late = Window.partitionBy("state").orderBy(F.col("late_orders").desc())
    ranks = per_count.select("state", "late_orders", (F.sum("n").over(more_late) - F.col("n") + 1).cast("int").alias("rank"))
    return per_state.join(ranks, ["state", "late_orders"]).select("state", "seller_id", "late_orders", "rank")


def late_rate_rolling_7d(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Seven-day rolling late rate by local delivery date, every calendar date included.

    Orders take their largest delivery date (and that version's delay). The
    rolling window runs over the daily series, whose length is the number of
    days spanned, not the number of orders.
    """
    delivered = filter_status(project_orders(_orders(spark, data_dir))).select(
        "order_id",
        local_date("order_delivered_customer_date").alias("d"),
        local_delay().alias("delay"),
    )
    per_order = (
        delivered.where(F.col("d").isNotNull() & F.col("delay").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("d", "delay")).alias("v"))
        .select(F.col("v.d").alias("delivery_date"), F.col("v.delay").alias("delay"))
    )
    daily = per_order.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > F.lit(threshold)).alias("n_late")
    )
    calendar = daily.agg(F.min("delivery_date").alias("lo"), F.max("delivery_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("delivery_date")
    )
    filled = calendar.join(daily, "delivery_date", "left").na.fill(0, ["n", "n_late"])
    week = Window.orderBy("delivery_date").rowsBetween(-6, Window.currentRow)
    rolled = filled.select(
        "delivery_date",
        F.sum("n").over(week).alias("delivered"),
        F.sum("n_late").over(week).alias("late"),
    )
    return rolled.withColumn("late_rate", F.col("late") / F.nullif(F.col("delivered"), F.lit(0)))


def late_streaks_per_customer(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Longest run of consecutive late orders per customer, in purchase order.

    Runs are found per (customer, purchase day) with a window, summarized as
    (orders, leading run, trailing run, longest run), and the day summaries
    are then folded in day order per customer. A customer holding a large
    share of orders is therefore split across days instead of being sorted in
    one task, and the fold only sees one summary per day with orders, a number
    bounded by the calendar.
    """
    orders = _orders(spark, data_dir)
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    rows = orders.select(
        "order_id",
        "customer_id",
        delivered.alias("is_delivered"),
        clock_timestamp("order_purchase_timestamp").alias("ts"),
        F.when(delivered, local_delay()).alias("delay"),
    )
    per_order = (
        rows.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.bool_or("is_delivered").alias("is_delivered"),
            F.min("ts").alias("ts"),
            F.max("delay").alias("delay"),
        )
        .where("is_delivered")
        .select(
            "customer_id",
            "order_id",
            "ts",
            F.coalesce(F.col("delay") > F.lit(threshold), F.lit(False)).alias("late"),
            # Buckets in sequence order; orders without a purchase time come last.
            F.coalesce(F.to_date("ts"), F.lit("9999-12-31").cast("date")).alias("bucket"),
        )
    )
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy(F.col("ts").asc_nulls_last(), "order_id")
    numbered = per_order.select(
        "customer_id",
        "bucket",
        "late",
        F.row_number().over(in_bucket).alias("pos"),
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).over(in_bucket).alias("breaks"),
    )
    summaries = numbered.groupBy("customer_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        # leading run: late orders before the first on-time one
        F.count_if(F.col("late") & (F.col("breaks") == 0)).alias("head"),
        F.max(F.when(~F.col("late"), F.col("pos"))).alias("last_break"),
        F.max("pos").alias("last_pos"),
    )
    runs = (
        numbered.where("late")
        .groupBy("customer_id", "bucket", "breaks")
        .agg(F.count(F.lit(1)).alias("run"))
        .groupBy("customer_id", "bucket")
        .agg(F.max("run").alias("best"))
    )
    summary = summaries.join(runs, ["customer_id", "bucket"], "left").select(
        "customer_id",
        "bucket",
        "n",
        "head",
        (F.col("last_pos") - F.coalesce(F.col("last_break"), F.lit(0))).alias("tail"),
        F.coalesce(F.col("best"), F.lit(0)).alias("best"),
    )
    folded = summary.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "head", "tail", "best"))).alias("parts")
    )
    zero = F.struct(
        F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("carry"),
        F.lit(0).cast("bigint").alias("best"),
    )

    def merge(acc, part):
        # carry: the late run that ends the sequence so far
        all_late = part["head"] == part["n"]
        joined = acc["carry"] + part["head"]
        return F.struct(
            (acc["n"] + part["n"]).alias("n"),
            F.when(all_late, acc["carry"] + part["n"]).otherwise(part["tail"]).alias("carry"),
            F.greatest(acc["best"], part["best"], joined).alias("best"),
        )

    result = folded.select("customer_id", F.aggregate("parts", zero, merge).alias("r"))
    return result.select("customer_id", F.col("r.n").alias("orders"), F.col("r.best").cast("int").alias("longest_streak"))


def approx_late_customers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with a late delivery per purchase month (HyperLogLog++)."""
    late = late_rows(_orders(spark, data_dir))
    return late.groupBy(year_month("purchase_date").alias("purchase_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_delay_quantiles_by_month(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of local delay per purchase month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    rows / accuracy) and returns values that occur in the data.
    """
    delivered = filter_status(project_orders(_orders(spark, data_dir))).select(
        local_date("order_purchase_timestamp").alias("d"), local_delay().alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        delivered.where(F.col("delay").isNotNull())
        .groupBy(year_month("d").alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "purchase_month",
            "rows",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def late_orders_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders per person (customer_unique_id), so that a discount is granted once per person."""
    late = late_rows(_orders(spark, data_dir)).select("customer_id", "order_id").dropDuplicates()
    people = read_table(spark, data_dir, "buyers").select("customer_id", "customer_unique_id")
    return (
        salted_join(late, people, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("customer_id").alias("accounts"), F.count_distinct("order_id").alias("late_orders"))
    )


def late_against_estimate(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Delivered rows that arrived after the promised date, with days past it."""
    delivered = filter_status(_orders(spark, data_dir))
    past = F.datediff(local_date("order_delivered_customer_date"), local_date("order_estimated_delivery_date"))
    staged = delivered.select(
        "order_id",
        "customer_id",
        past.cast("int").alias("days_past_estimate"),
        F.coalesce(local_delay() > F.lit(threshold), F.lit(False)).alias("late_local_too"),
    )
    return staged.where(F.col("days_past_estimate") > 0)


def carrier_handoff_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines whose order reached the carrier after the seller's shipping limit."""
    carrier = (
        _orders(spark, data_dir)
        .select("order_id", local_timestamp("order_delivered_carrier_date").alias("carrier_at"))
        .groupBy("order_id")
        .agg(F.max("carrier_at").alias("carrier_at"))
        .where(F.col("carrier_at").isNotNull())
    )
    lines = read_table(spark, data_dir, "order_lines").dropDuplicates()
    joined = lines.join(carrier, "order_id").select(
        "seller_id", (F.col("carrier_at") > local_timestamp("shipping_limit_date")).alias("breach")
    )
    return (
        joined.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("breach").alias("breaches"))
        .withColumn("breach_rate", F.col("breaches") / F.col("lines"))
    )


def sequence_order():
    """Event order within a customer: time, orders before triggers, then ids."""
    return (F.col("t"), F.col("kind"), F.col("oid_asc").asc_nulls_last(), F.col("oid_desc").desc_nulls_last())


def previous_event(events: DataFrame) -> DataFrame:
    """For each event, the kind, trigger id and time of the event before it in its customer's sequence.

    The sequence is cut into day buckets so that no task sorts all events of a
    customer holding a large share of the data. Inside a bucket the previous
    event comes from ``lag``; the first event of a bucket takes the last event
    of the customer's previous non-empty bucket, found by a window over one
    summary row per bucket.
    """
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy(*sequence_order())
    ranked = events.select(
        "customer_id",
        "bucket",
        "kind",
        "oid_asc",
        "oid_desc",
        "t",
        F.lag("kind").over(in_bucket).alias("prev_kind"),
        F.lag("oid_desc").over(in_bucket).alias("prev_trigger"),
        F.lag("t").over(in_bucket).alias("prev_t"),
        F.lead("kind").over(in_bucket).isNull().alias("is_last"),
    )
    by_bucket = Window.partitionBy("customer_id").orderBy("bucket")
    carry = ranked.where("is_last").select(
        "customer_id",
        "bucket",
        F.lag("kind").over(by_bucket).alias("carry_kind"),
        F.lag("oid_desc").over(by_bucket).alias("carry_trigger"),
        F.lag("t").over(by_bucket).alias("carry_t"),
    )
    firsts = (
        ranked.where(F.col("prev_kind").isNull())
        .drop("prev_kind", "prev_trigger", "prev_t")
        .join(carry, ["customer_id", "bucket"], "left")
        .withColumnsRenamed({"carry_kind": "prev_kind", "carry_trigger": "prev_trigger", "carry_t": "prev_t"})
    )
    rest = ranked.where(F.col("prev_kind").isNotNull())
    return firsts.unionByName(rest).select(
        "customer_id", "kind", F.col("oid_asc").alias("order_id"), "prev_kind", "prev_trigger", "prev_t"
    )


def next_order_discount(spark: SparkSession, data_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Price a 10% discount on each customer's first order placed after a late delivery arrived.

    Late deliveries (triggers) and orders are merged into one time-ordered
    event sequence per customer. An order is a discounted next order exactly
    when the event just before it is a trigger: every trigger then maps to the
    first order after it, and the trigger just before the order is the latest
    one. At equal times orders sort before triggers (orders must be strictly
    after), orders by smallest id and triggers by largest id, so the nearest
    trigger is the smallest id among the latest deliveries.
    """
    orders = _orders(spark, data_dir)
    late_deliveries = (
        filter_status(orders)
        .where(local_delay() > F.lit(threshold))
        .select("customer_id", "order_id", clock_timestamp("order_delivered_customer_date").alias("t"))
        .where(F.col("t").isNotNull())
        .dropDuplicates()
        .select("customer_id", "t", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("oid_asc"), F.col("order_id").alias("oid_desc"))
    )
    candidates = (
        orders.select("customer_id", "order_id", clock_timestamp("order_purchase_timestamp").alias("t"))
        .where(F.col("t").isNotNull())
        .dropDuplicates()
        .select("customer_id", "t", F.lit(0).alias("kind"), F.col("order_id").alias("oid_asc"), F.lit(None).cast("string").alias("oid_desc"))
    )
    events = candidates.unionByName(late_deliveries).withColumn("bucket", F.to_date("t"))
    marked = previous_event(events)
    nexts = marked.where((F.col("kind") == 0) & (F.col("prev_kind") == 1))
    # An order reached through two purchase-time versions keeps its latest
    # trigger, the smallest id among equally late ones.
    micros = ntz_micros("prev_t")
    chosen = nexts.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min_by("prev_trigger", F.struct(-micros, F.col("prev_trigger"))).alias("triggered_by"),
    )
    valued = chosen.join(order_values(read_table(spark, data_dir, "order_lines")), "order_id", "left")
    value = F.coalesce(F.col("order_value"), F.lit(0.0))
    return valued.select(
        "order_id",
        "customer_id",
        "triggered_by",
        value.alias("order_value"),
        (F.lit(DISCOUNT_RATE) * value).alias("discount"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------

_FACTS = f"({duck.ORDER_FACTS})"
_LATE_ROWS = f"""(SELECT order_id, customer_id, {duck.local_delay()} AS d, {duck.date_of('order_purchase_timestamp')} AS pd
  FROM purchase_orders WHERE order_status = 'delivered' AND {duck.local_delay()} > 10)"""
_STATE = "coalesce(upper(trim(b.customer_state)), 'UNKNOWN')"

LATE_CUSTOMERS_DISCOUNT_LIST_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS late_orders, max(d) AS max_delay_days, CAST(0.10 AS DOUBLE) AS discount_rate
FROM {_LATE_ROWS} GROUP BY customer_id
"""

LATE_RATE_BY_MONTH_SQL = f"""
SELECT {duck.month_of('purchase_date')} AS purchase_month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_rate
FROM {_FACTS} WHERE delivered AND purchase_date IS NOT NULL GROUP BY 1
"""

LATE_RATE_BY_STATE_SQL = f"""
SELECT {_STATE} AS state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_rate, avg(delay) AS avg_delay_days
FROM {_FACTS} f LEFT JOIN {duck.BUYERS} b USING (customer_id) WHERE delivered GROUP BY 1
"""

LATE_RATE_BY_SELLER_SQL = f"""
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_rate
FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) s JOIN {_FACTS} f USING (order_id)
WHERE delivered GROUP BY seller_id
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT delivery_delay_in_days, rows, CAST(sum(rows) OVER (ORDER BY delivery_delay_in_days) AS BIGINT) AS cumulative_rows
FROM (SELECT {duck.local_delay()} AS delivery_delay_in_days, count(*) AS rows
      FROM purchase_orders WHERE order_status = 'delivered' AND {duck.local_delay()} IS NOT NULL GROUP BY 1)
"""

_VALUES = """(SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)"""

REVENUE_AT_RISK_BY_MONTH_SQL = f"""
SELECT {duck.month_of('purchase_date')} AS purchase_month, count(*) AS late_orders,
       sum(coalesce(v, 0)) AS late_value, CAST(0.10 AS DOUBLE) * sum(coalesce(v, 0)) AS discount_cost
FROM {_FACTS} f LEFT JOIN {_VALUES} USING (order_id) WHERE late GROUP BY 1
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
SELECT late AS is_late, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN {_FACTS} f USING (order_id) WHERE delivered GROUP BY 1
"""

_PER_CUSTOMER_LATE = f"(SELECT customer_id, count(DISTINCT order_id) AS late_orders FROM {_LATE_ROWS} GROUP BY 1)"

TOP_LATE_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY late_orders DESC, customer_id) AS INTEGER) AS rank, customer_id, late_orders
FROM {_PER_CUSTOMER_LATE} ORDER BY late_orders DESC, customer_id LIMIT 100
"""

LATE_STATE_MONTH_ROLLUP_SQL = f"""
SELECT {_STATE} AS state, {duck.month_of('purchase_date')} AS purchase_month, count(*) AS late_orders
FROM {_FACTS} f LEFT JOIN {duck.BUYERS} b USING (customer_id) WHERE late GROUP BY ROLLUP (1, 2)
"""

SELLER_LATE_RANK_IN_STATE_SQL = f"""
SELECT state, seller_id, late_orders, CAST(rank() OVER (PARTITION BY state ORDER BY late_orders DESC) AS INTEGER) AS rank
FROM (SELECT {_STATE} AS state, seller_id, count(DISTINCT order_id) AS late_orders
      FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) s JOIN {_FACTS} f USING (order_id)
      LEFT JOIN {duck.BUYERS} b USING (customer_id) WHERE late GROUP BY 1, 2)
"""

LATE_RATE_ROLLING_7D_SQL = f"""
WITH per_order AS (
  SELECT order_id, max({{'d': d, 'x': x}}) AS v FROM (
    SELECT order_id, {duck.date_of('order_delivered_customer_date')} AS d, {duck.local_delay()} AS x
    FROM purchase_orders WHERE order_status = 'delivered') WHERE d IS NOT NULL AND x IS NOT NULL GROUP BY 1),
daily AS (SELECT v.d AS d, count(*) AS n, count(*) FILTER (WHERE v.x > 10) AS nl FROM per_order GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
filled AS (SELECT cal.d, coalesce(n, 0) AS n, coalesce(nl, 0) AS nl FROM cal LEFT JOIN daily USING (d))
SELECT d AS delivery_date,
       CAST(sum(n) OVER w AS BIGINT) AS delivered, CAST(sum(nl) OVER w AS BIGINT) AS late,
       CASE WHEN sum(n) OVER w = 0 THEN NULL ELSE sum(nl) OVER w / sum(n) OVER w END AS late_rate
FROM filled WINDOW w AS (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

LATE_STREAKS_PER_CUSTOMER_SQL = f"""
WITH o AS (
  SELECT order_id, min(customer_id) AS customer_id, bool_or(coalesce(order_status = 'delivered', false)) AS dl,
         min({duck.clock_of('order_purchase_timestamp')}) AS ts,
         max(CASE WHEN order_status = 'delivered' THEN {duck.local_delay()} END) AS x
  FROM purchase_orders GROUP BY 1),
s AS (SELECT customer_id, coalesce(x > 10, false) AS late,
             sum(CASE WHEN coalesce(x > 10, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY customer_id ORDER BY ts NULLS LAST, order_id) AS g
      FROM o WHERE dl)
SELECT customer_id, count(*) AS orders,
       CAST(coalesce(max(run), 0) AS INTEGER) AS longest_streak
FROM (SELECT customer_id, late, g, count(*) FILTER (WHERE late) OVER (PARTITION BY customer_id, g) AS run FROM s)
GROUP BY 1
"""

LATE_ORDERS_PER_PERSON_SQL = f"""
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT order_id) AS late_orders
FROM {_LATE_ROWS} l JOIN {duck.BUYERS} USING (customer_id) GROUP BY 1
"""

LATE_AGAINST_ESTIMATE_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id,
         CAST(date_diff('day', {duck.date_of('order_estimated_delivery_date')}, {duck.date_of('order_delivered_customer_date')}) AS INTEGER) AS days_past_estimate,
         coalesce({duck.local_delay()} > 10, false) AS late_local_too
  FROM purchase_orders WHERE order_status = 'delivered') WHERE days_past_estimate > 0
"""

CARRIER_HANDOFF_BREACH_SQL = f"""
WITH c AS (SELECT order_id, max({duck.ts_of('order_delivered_carrier_date')}) AS ca FROM purchase_orders GROUP BY 1)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE ca > {duck.ts_of('shipping_limit_date')}) AS breaches,
       (count(*) FILTER (WHERE ca > {duck.ts_of('shipping_limit_date')})) / count(*) AS breach_rate
FROM (SELECT DISTINCT * FROM order_lines) l JOIN c USING (order_id) WHERE ca IS NOT NULL GROUP BY 1
"""

NEXT_ORDER_DISCOUNT_SQL = f"""
WITH trig AS (
  SELECT DISTINCT customer_id, order_id, {duck.clock_of('order_delivered_customer_date')} AS t
  FROM purchase_orders WHERE order_status = 'delivered' AND {duck.local_delay()} > 10
    AND {duck.clock_of('order_delivered_customer_date')} IS NOT NULL),
cand AS (
  SELECT DISTINCT customer_id, order_id, {duck.clock_of('order_purchase_timestamp')} AS t
  FROM purchase_orders WHERE {duck.clock_of('order_purchase_timestamp')} IS NOT NULL),
firsts AS (
  SELECT tr.order_id AS trig_id, tr.t AS trig_t, tr.customer_id,
         arg_min(c.order_id, (c.t, c.order_id)) AS next_id
  FROM trig tr JOIN cand c ON c.customer_id = tr.customer_id AND c.t > tr.t
  GROUP BY tr.order_id, tr.t, tr.customer_id),
picked AS (
  SELECT next_id AS order_id, min(customer_id) AS customer_id, arg_max(trig_id, (trig_t, -rank_id)) AS triggered_by
  FROM (SELECT *, dense_rank() OVER (ORDER BY trig_id) AS rank_id FROM firsts) GROUP BY next_id)
SELECT p.order_id, p.customer_id, p.triggered_by, coalesce(v, 0) AS order_value, CAST(0.10 AS DOUBLE) * coalesce(v, 0) AS discount
FROM picked p LEFT JOIN {_VALUES} USING (order_id)
"""
