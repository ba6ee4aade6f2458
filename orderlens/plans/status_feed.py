"""Batch jobs over the order status feed: arrival lag, status as of an instant, stuck orders,
and the merge of the latest feed status into the order snapshot.

The feed resends events as identical rows; rows sharing an update_id are
copies, so events are deduplicated on update_id alone. The latest event of an
order is the one with the greatest changed_at, ties broken by greatest update_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import utc_date_of_instant
from orderlens.session import fresh_dir
from orderlens.sources.tables import read_table

FINAL_STATUSES = ("delivered", "canceled", "unavailable")
LATE_ARRIVAL_SECONDS = 3600
STUCK_AFTER_DAYS = 30
AS_OF = "2018-01-01 00:00:00+00:00"


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once (resent copies share their update_id)."""
    return feed.dropDuplicates(["update_id"])


def event_rank() -> Column:
    """Ordering of an order's events: by changed_at, then update_id."""
    return F.struct(F.col("changed_at"), F.col("update_id"))


def latest_events(events: DataFrame) -> DataFrame:
    """One row per order: status and changed_at of its latest event, first changed_at, event count."""
    return events.groupBy("order_id").agg(
        F.max(F.struct(F.col("changed_at"), F.col("update_id"), F.col("order_status"))).alias("latest"),
        F.min("changed_at").alias("first_changed_at"),
        F.count(F.lit(1)).alias("events"),
    ).select(
        "order_id",
        F.col("latest.order_status").alias("order_status"),
        F.col("latest.changed_at").alias("changed_at"),
        "first_changed_at",
        "events",
    )


def _feed(spark, data_dir):
    return distinct_events(read_table(spark, data_dir, "order_status_feed"))


def feed_arrival_lag_stats(spark: SparkSession, data_dir: str, late_after_seconds: int = LATE_ARRIVAL_SECONDS) -> DataFrame:
    """Per UTC arrival day: events, events that arrived more than an hour late, and the largest lag."""
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    events = _feed(spark, data_dir).select(utc_date_of_instant("ingested_at").alias("ingest_date"), lag_micros.alias("lag"))
    return events.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > F.lit(late_after_seconds * 1_000_000)).alias("late_events"),
        F.expr("max(lag) div 1000000").alias("max_lag_seconds"),
    )


def status_as_of(events: DataFrame, as_of: Column) -> DataFrame:
    """Per order: the status it truly had at ``as_of`` and the status the system knew then."""
    happened = events.where(F.col("changed_at") <= as_of)
    known_rank = F.when(F.col("ingested_at") <= as_of, event_rank())
    return happened.groupBy("order_id").agg(
        F.max_by("order_status", event_rank()).alias("true_status"),
        F.max_by("order_status", known_rank).alias("known_status"),
    ).withColumn("differs", F.coalesce(F.col("true_status") != F.col("known_status"), F.lit(True)))


def order_status_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each order's status at an instant (default 2018-01-01 UTC), true and as known then."""
    return status_as_of(_feed(spark, data_dir), F.lit(as_of).cast("timestamp"))


def stuck_orders(latest: DataFrame, horizon: Column, after_days: int = STUCK_AFTER_DAYS) -> DataFrame:
    """Orders whose latest status is not final and that were idle for more than ``after_days``."""
    idle = F.unix_micros(horizon) - F.unix_micros(F.col("changed_at"))
    day = 86_400_000_000
    return latest.where(
        ~F.col("order_status").isin(*FINAL_STATUSES) & (idle > F.lit(after_days * day))
    ).select("order_id", "order_status", "changed_at", F.floor(idle / F.lit(day)).cast("int").alias("idle_days"))


def stuck_orders_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders stuck in a non-final status with no event for 30 days of event time.

    The horizon is the greatest changed_at of the whole feed, evaluated as a
    scalar subquery (one small aggregate, not a collect).
    """
    events = _feed(spark, data_dir)
    horizon = events.agg(F.max("changed_at")).scalar()
    return stuck_orders(latest_events(events), horizon)


def log_snapshot(orders: DataFrame) -> DataFrame:
    """One row per order_id of the log with its status (greatest non-null across versions)."""
    return orders.groupBy("order_id").agg(F.max("order_status").alias("log_status"))


def merge_latest_status(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the feed's latest status into an order snapshot, inserting orders the snapshot lacks.

    The result has one row per order_id of either side; applying the same
    feed again gives the same table.
    """
    feed = latest.select("order_id", F.col("order_status").alias("feed_status"), "changed_at")
    merged = snapshot.select("order_id", "log_status").join(feed, "order_id", "full_outer")
    from_feed = F.col("feed_status").isNotNull()
    return merged.select(
        "order_id",
        "log_status",
        F.when(from_feed, F.col("feed_status")).otherwise(F.col("log_status")).alias("current_status"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("log")).alias("status_source"),
        F.when(from_feed, F.col("changed_at")).alias("changed_at"),
    )


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the persisted order table twice and return the table after the second merge.

    Each merge writes a new version of the table; the second (a re-run) must
    not change it.
    """
    base = fresh_dir(spark, "order-status-table")
    latest = latest_events(_feed(spark, data_dir))
    snapshot = log_snapshot(read_table(spark, data_dir, "purchase_orders"))
    snapshot.write.parquet(f"{base}/v0")
    current = spark.read.parquet(f"{base}/v0")
    for version in (1, 2):
        merge_latest_status(current, latest).write.parquet(f"{base}/v{version}")
        current = spark.read.parquet(f"{base}/v{version}")
    return current


# -- reference SQL (DuckDB) ---------------------------------------------------

_EVENTS = "(SELECT DISTINCT ON (update_id) * FROM order_status_feed)"

FEED_ARRIVAL_LAG_STATS_SQL = f"""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(changed_at) > 3600000000) AS late_events,
       CAST(trunc(max(epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM {_EVENTS} GROUP BY 1
"""

ORDER_STATUS_AS_OF_SQL = f"""
SELECT order_id, true_status, known_status, coalesce(true_status <> known_status, true) AS differs FROM (
  SELECT order_id, arg_max(order_status, (changed_at, update_id)) AS true_status,
         arg_max(order_status, (changed_at, update_id)) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2018-01-01 00:00:00+00') AS known_status
  FROM {_EVENTS} WHERE changed_at <= TIMESTAMPTZ '2018-01-01 00:00:00+00' GROUP BY 1)
"""

_LATEST = f"""(SELECT order_id, arg_max(order_status, (changed_at, update_id)) AS order_status,
  max(changed_at) AS changed_at FROM {_EVENTS} GROUP BY 1)"""

STUCK_ORDERS_TIMEOUT_SQL = f"""
SELECT order_id, order_status, changed_at,
       CAST(floor((epoch_us(t) - epoch_us(changed_at)) / 86400000000) AS INTEGER) AS idle_days
FROM {_LATEST}, (SELECT max(changed_at) AS t FROM order_status_feed)
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND epoch_us(t) - epoch_us(changed_at) > 30 * 86400000000
"""

ORDER_STATUS_UPSERT_SQL = f"""
SELECT coalesce(s.order_id, f.order_id) AS order_id, s.log_status,
       CASE WHEN f.order_id IS NOT NULL THEN f.order_status ELSE s.log_status END AS current_status,
       CASE WHEN f.order_id IS NOT NULL THEN 'feed' ELSE 'log' END AS status_source,
       f.changed_at
FROM (SELECT order_id, max(order_status) AS log_status FROM purchase_orders GROUP BY 1) s
FULL OUTER JOIN {_LATEST} f ON s.order_id = f.order_id
"""
