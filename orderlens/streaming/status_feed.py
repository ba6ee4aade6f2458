"""Streaming jobs over the order status feed.

The feed arrives in ingestion order, and events may arrive up to 14 days after
they happened. Every query here reads the feed folder as a file stream with a
fixed schema and keeps its progress in a checkpoint folder, so it can be
stopped and resumed.

Resent events are dropped with a watermark on event time (``changed_at``): the
dedup state holds only the last 14 days of event time, one key per event.
That is the only streaming state. What a query keeps per order (its current
status, its first delivery) lives in a table cut into buckets of orders: each
micro-batch rewrites the buckets it touches as a new version named after the
batch id, starting from the versions before it, and readers take the newest
version of each bucket, whose folder they find by its name. Its events are
written down first: every use of them would drop the resent ones again, and
every later task would report the whole dedup state's metrics to the driver.
Deliveries per day are sums, so each micro-batch just
writes its own and readers add them up; for long runs these are compacted into
snapshots. Writing a batch again replaces what it wrote before, so replays
after a failure change nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.times import DEFAULT_ZONE, clock_timestamp, local_to_utc, utc_date_of_instant
from orderlens.operators.deliveries import LATE_THRESHOLD_DAYS
from orderlens.operators.dimensions import broadcast_if_small
from orderlens.plans.status_feed import STUCK_AFTER_DAYS, stuck_orders

FEED_SCHEMA = (
    "update_id bigint, order_id string, order_status string, "
    "changed_at timestamp, ingested_at timestamp, source string"
)
MAX_LATENESS = "14 days"
DELIVERED = "delivered"
BATCH_COLUMN = "batch_id"
# Buckets of a table with one row per order; a bucket is rewritten by one task, so large feeds need more.
BUCKETS = 16
# Partitions of the dedup state. Each task reports metrics of every one of them, so their results grow with the square.
STATE_PARTITIONS = 32
# The folder of one version of a bucket, at the end of a file's path.
VERSION = re.compile(rf"/{BATCH_COLUMN}=(\d+)/bucket=(\d+)/[^/]+$")


def feed_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def distinct_events(events: DataFrame, lateness: str = MAX_LATENESS) -> DataFrame:
    """Each event once. A resent event is an identical row, so it shares update_id and changed_at."""
    return events.withWatermark("changed_at", lateness).dropDuplicates(["update_id", "changed_at"])


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries started meanwhile keep their state, and shuffle, in ``most`` partitions, or fewer if the session has fewer.

    A query takes over the session's settings when it starts, and the number of
    partitions stays the same over the life of its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(most, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# -- partial aggregates written batch by batch ----------------------------------------


def partial_writer(table_dir: str, summarize: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing each micro-batch's summary to its own batch-id partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def read_partials(spark: SparkSession, table_dir: str, schema: str, snapshot: tuple[str, int] | None = None) -> DataFrame:
    """All partial rows of a table; with ``snapshot`` (folder, last batch id), the compacted
    rows plus only the batches written after it."""
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table_dir)
    if snapshot is None:
        return rows.drop(BATCH_COLUMN)
    folder, last = snapshot
    newer = rows.where(F.col(BATCH_COLUMN) > F.lit(last)).drop(BATCH_COLUMN)
    return spark.read.schema(schema).parquet(folder).unionByName(newer)


def compact_partials(
    spark: SparkSession,
    table_dir: str,
    snapshot_dir: str,
    schema: str,
    keys,
    merges,
    snapshot: tuple[str, int] | None = None,
    upto: int | None = None,
) -> tuple[str, int]:
    """Merge the partials written so far into one row per key, as a new snapshot folder.

    ``merges`` returns the aggregates that combine partials (sums, minimums,
    maximums); merging is associative, so a snapshot can be merged again with
    later batches. ``upto`` limits the batches taken (default: the last one
    present; pass an earlier id while the stream is still writing). Batch
    folders stay in place; readers given the returned (folder, last batch id)
    skip them.
    """
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table_dir)
    last = upto if upto is not None else rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        raise ValueError(f"no batches to compact in {table_dir}")
    taken = rows.where(F.col(BATCH_COLUMN) <= F.lit(last))
    if snapshot is not None:
        taken = taken.where(F.col(BATCH_COLUMN) > F.lit(snapshot[1]))
    current = taken.drop(BATCH_COLUMN)
    if snapshot is not None:
        current = spark.read.schema(schema).parquet(snapshot[0]).unionByName(current)
    columns = spark.createDataFrame([], schema).columns
    folder = f"{snapshot_dir}/upto={last}"
    current.groupBy(*keys).agg(*merges()).select(*columns).write.parquet(folder)
    return folder, int(last)


def _start(df: DataFrame, write, checkpoint_dir: str, processing_time: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# -- resent-event removal --------------------------------------------------------


def start_feed_dedup(
    spark,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    processing_time=None,
    max_files_per_trigger=None,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Append each distinct event once to a Parquet folder (exactly once through the sink's log)."""
    events = distinct_events(feed_stream(spark, input_dir, max_files_per_trigger))
    writer = events.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(spark, partitions):
        return writer.outputMode("append").start()


def read_feed_dedup(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(output_dir)


# -- tables with one row per order ---------------------------------------------------


def written_down(rows: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """A micro-batch's ``rows`` read back from a folder beside the table's buckets, which readers of the table skip."""
    path = f"{table_dir}/_new/{BATCH_COLUMN}={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def newest_buckets(
    spark: SparkSession, table_dir: str, schema: str, before: int | None = None, touched: list[int] | None = None
) -> DataFrame:
    """The newest version of each bucket, of those written by batches under ``before`` if given.

    ``touched`` limits the buckets. Versions are told by the names of their
    folders, and the other folders are not read.
    """
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, bucket int").parquet(table_dir)
    newest: dict[int, int] = {}
    for file in rows.inputFiles():
        batch_id, bucket = map(int, VERSION.search(file).groups())
        if (before is None or batch_id < before) and (touched is None or bucket in touched):
            newest[bucket] = max(batch_id, newest.get(bucket, 0))
    versions = [f"{batch_id}/{bucket}" for bucket, batch_id in newest.items()]
    return rows.where(F.concat_ws("/", BATCH_COLUMN, "bucket").isin(versions)).drop(BATCH_COLUMN)


def rows_before(changes: DataFrame, table_dir: str, batch_id: int, schema: str) -> DataFrame:
    """What the table held, before this batch, in the buckets that ``changes`` touches."""
    spark = changes.sparkSession
    if batch_id == 0:
        return spark.createDataFrame([], f"{schema}, bucket int")
    touched = changes.agg(F.collect_set("bucket")).first()[0]
    return newest_buckets(spark, table_dir, schema, before=batch_id, touched=touched)


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int"))


def upsert(changes: DataFrame, table_dir: str, batch_id: int, schema: str, merges, before: DataFrame | None = None) -> None:
    """Merge ``changes`` into the table keyed by order_id, rewriting only the buckets they touch.

    ``before`` passes what :func:`rows_before` returned for them, if it was needed earlier.
    """
    if before is None:
        before = rows_before(changes, table_dir, batch_id, schema)
    merged = before.unionByName(changes).repartition("bucket").groupBy("bucket", "order_id").agg(*merges())
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")


# -- current state of each order -------------------------------------------------

ORDER_STATE = (
    "order_id string, latest struct<changed_at: timestamp, update_id: bigint, order_status: string>, "
    "first_changed_at timestamp, events bigint"
)


def summarize_order_state(events: DataFrame) -> DataFrame:
    """Per order in a batch: latest event (greatest changed_at, then update_id), first time, event count."""
    latest = F.max(F.struct(F.col("changed_at"), F.col("update_id"), F.col("order_status")))
    return events.groupBy("order_id").agg(
        latest.alias("latest"), F.min("changed_at").alias("first_changed_at"), F.count(F.lit(1)).alias("events")
    )


def order_state_merges():
    return [F.max("latest").alias("latest"), F.min("first_changed_at").alias("first_changed_at"), F.sum("events").alias("events")]


def order_state_writer(table_dir: str, buckets: int = BUCKETS):
    """A ``foreachBatch`` function that merges each micro-batch's events into the table of order states."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = written_down(batch.select("order_id", "changed_at", "update_id", "order_status"), table_dir, batch_id)
        upsert(in_buckets(summarize_order_state(events), buckets), table_dir, batch_id, ORDER_STATE, order_state_merges)

    return write


def start_order_state(
    spark,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    processing_time=None,
    max_files_per_trigger=None,
    buckets: int = BUCKETS,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep each order's current status. ``buckets`` must stay the same over the table's life."""
    events = distinct_events(feed_stream(spark, input_dir, max_files_per_trigger))
    with state_partitions(spark, partitions):
        return _start(events, order_state_writer(table_dir, buckets), checkpoint_dir, processing_time)


def read_order_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order's current status, one row per order.

    A late event older than the current latest never replaces it, since the
    merge keeps the greatest (changed_at, update_id).
    """
    return newest_buckets(spark, table_dir, ORDER_STATE).select(
        "order_id",
        F.col("latest.order_status").alias("order_status"),
        F.col("latest.changed_at").alias("changed_at"),
        "first_changed_at",
        "events",
    )


def read_stuck_orders(spark: SparkSession, table_dir: str, after_days: int = STUCK_AFTER_DAYS) -> DataFrame:
    """Orders of the state table in a non-final status, idle for over ``after_days`` before the newest event of all."""
    state = read_order_state(spark, table_dir)
    return stuck_orders(state, state.agg(F.max("changed_at")).scalar(), after_days)


# -- deliveries per day ------------------------------------------------------------

DAILY_PARTIALS = "window struct<start: timestamp, end: timestamp>, order_id string, deliveries bigint"


def summarize_deliveries(events: DataFrame) -> DataFrame:
    """Delivery events per UTC calendar day of event time and order, within one batch.

    Day windows are aligned to UTC midnight, so a late event lands in its own day.
    """
    delivered = events.where(F.col("order_status") == DELIVERED)
    return delivered.groupBy(F.window("changed_at", "1 day"), "order_id").agg(F.count(F.lit(1)).alias("deliveries"))


def start_delivered_per_day(
    spark,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    processing_time=None,
    max_files_per_trigger=None,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    events = distinct_events(feed_stream(spark, input_dir, max_files_per_trigger))
    with state_partitions(spark, partitions):
        return _start(events, partial_writer(table_dir, summarize_deliveries), checkpoint_dir, processing_time)


def daily_merges():
    return [F.sum("deliveries").alias("deliveries")]


def compact_delivered_per_day(spark: SparkSession, table_dir: str, snapshot_dir: str, snapshot=None, upto=None):
    return compact_partials(spark, table_dir, snapshot_dir, DAILY_PARTIALS, ["window", "order_id"], daily_merges, snapshot, upto)


def read_delivered_per_day(spark: SparkSession, table_dir: str, snapshot: tuple[str, int] | None = None) -> DataFrame:
    """Per day: distinct delivery events and distinct orders delivered."""
    per_order = read_partials(spark, table_dir, DAILY_PARTIALS, snapshot).groupBy("window", "order_id").agg(*daily_merges())
    return per_order.groupBy("window").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("orders")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "deliveries", "orders")


# -- late-delivery alerts -----------------------------------------------------------

PURCHASE_LOOKUP_SCHEMA = "order_id string, purchase_utc_date date"
FIRST_DELIVERIES = "order_id string, purchase_utc_date date, first struct<changed_at: timestamp, update_id: bigint>"
ALERTS = "order_id string, delivered_at timestamp, update_id bigint, delay_days int"
# Orders delivered in a micro-batch that are sent to every executor, about 20 MB; more are joined to the order log by shuffle.
BROADCAST_ORDERS = 200_000


def purchase_lookup(orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per order: UTC date of its purchase (earliest parseable version), for the stream-static join."""
    purchase = clock_timestamp("order_purchase_timestamp")
    return (
        orders.select("order_id", purchase.alias("p"))
        .groupBy("order_id")
        .agg(F.min("p").alias("p"))
        .where(F.col("p").isNotNull())
        .select("order_id", F.to_date(local_to_utc(F.col("p"), zone)).alias("purchase_utc_date"))
    )


def with_purchase_date(delivered: DataFrame, lookup: DataFrame) -> DataFrame:
    """The ``delivered`` orders of a micro-batch that ``lookup`` has, with their purchase date; repeated rows count once.

    The lookup holds the whole order log, so it is only shuffled if very many orders were delivered at once.
    """
    return broadcast_if_small(delivered, BROADCAST_ORDERS).join(lookup, "order_id").distinct()


def first_delivery_merges():
    return [F.min("purchase_utc_date").alias("purchase_utc_date"), F.min("first").alias("first")]


def late_alert_writer(
    lookup: DataFrame, alerts_dir: str, deliveries_dir: str, threshold: int = LATE_THRESHOLD_DAYS, buckets: int = BUCKETS
):
    """A ``foreachBatch`` function that appends the alerts which a micro-batch of delivery events reveals.

    ``lookup`` has the purchase dates of the order log. The table at
    ``deliveries_dir`` holds each order's earliest delivery so far (ties:
    smallest update_id). An order is reported when its first delivery
    becomes known and is late, and again when an earlier one arrives after a
    report: that row corrects the one before, even if the order is not late now.
    """

    def delay(first: str):
        return F.datediff(utc_date_of_instant(F.col(f"{first}.changed_at")), F.col("purchase_utc_date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("changed_at", "update_id")).alias("first")
        delivered = written_down(batch.groupBy("order_id").agg(first), alerts_dir, batch_id)
        firsts = written_down(in_buckets(with_purchase_date(delivered, lookup), buckets), deliveries_dir, batch_id)
        before = rows_before(firsts, deliveries_dir, batch_id, FIRST_DELIVERIES)
        known = before.select("order_id", F.col("first").alias("known"))
        news = firsts.join(known, "order_id", "left").where("known IS NULL OR first < known")
        alerts = news.where((delay("first") > threshold) | (delay("known") > threshold)).select(
            "order_id", F.col("first.changed_at").alias("delivered_at"), "first.update_id", delay("first").alias("delay_days")
        )
        alerts.write.mode("overwrite").parquet(f"{alerts_dir}/{BATCH_COLUMN}={batch_id}")
        upsert(firsts, deliveries_dir, batch_id, FIRST_DELIVERIES, first_delivery_merges, before)

    return write


def start_late_alerts(
    spark,
    input_dir: str,
    lookup_dir: str,
    alerts_dir: str,
    deliveries_dir: str,
    checkpoint_dir: str,
    processing_time=None,
    max_files_per_trigger=None,
    threshold: int = LATE_THRESHOLD_DAYS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Append an alert for each order delivered more than ``threshold`` UTC calendar days after purchase.

    The order log comes in by a stream-static join of each micro-batch to the
    purchase lookup written at ``lookup_dir`` before the stream starts. A
    minimum is unaffected by resent events, so this query keeps no streaming
    state at all.
    """
    lookup = spark.read.schema(PURCHASE_LOOKUP_SCHEMA).parquet(lookup_dir)
    delivered = feed_stream(spark, input_dir, max_files_per_trigger).where(F.col("order_status") == DELIVERED)
    return _start(delivered, late_alert_writer(lookup, alerts_dir, deliveries_dir, threshold, buckets), checkpoint_dir, processing_time)


def read_late_alerts(spark: SparkSession, alerts_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """The alerts that stand: per order the one for its earliest delivery, if that is late."""
    alerts = read_partials(spark, alerts_dir, ALERTS)
    last = F.min(F.struct("delivered_at", "update_id", "delay_days")).alias("last")
    standing = alerts.groupBy("order_id").agg(last).select("order_id", "last.delivered_at", "last.delay_days")
    return standing.where(F.col("delay_days") > F.lit(threshold))
