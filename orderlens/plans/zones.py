"""Time-zone jobs: true daylight-saving status, season-label disagreement, skipped and
repeated local hours, per-state zones, and order lifecycle durations.

Zone arithmetic uses ``convert_timezone`` on ``timestamp_ntz`` values, so none
of these results depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.seasons import DST_OFFSET_MINUTES, season_label
from orderlens.functions.times import (
    DEFAULT_ZONE,
    day_delay,
    hours_between,
    local_timestamp,
    local_to_utc,
    utc_to_local,
    zone_offset_minutes,
)
from orderlens.operators.deliveries import DELAY, LATE_THRESHOLD_DAYS, filter_status
from orderlens.operators.dimensions import broadcast_if_small, buyer_states
from orderlens.operators.joins import salted_join
from orderlens.plans import duck
from orderlens.sources.tables import read_table

DELIVERY = "order_delivered_customer_date"

# state_zones is a fixed reference table of a few dozen rows; larger input joins by shuffle.
MAX_ZONE_ROWS = 10_000


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "purchase_orders")


def delivery_true_dst(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The zone's UTC offset at each delivery instant and whether daylight-saving time was in force."""
    utc = local_to_utc(local_timestamp(DELIVERY), zone)
    staged = _orders(spark, data_dir).select("order_id", zone_offset_minutes(utc, zone).alias("utc_offset_minutes"))
    return staged.withColumn("dst_in_force", F.col("utc_offset_minutes") == F.lit(DST_OFFSET_MINUTES))


def season_label_disagreement(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per UTC delivery year and season label: deliveries and how many disagree with true DST."""
    utc = local_to_utc(local_timestamp(DELIVERY), zone)
    staged = filter_status(_orders(spark, data_dir)).select(utc.alias("u")).where(F.col("u").isNotNull())
    labelled = staged.select(
        F.year("u").alias("delivery_year"),
        season_label(F.col("u")).alias("daylight_saving_time"),
        (zone_offset_minutes(F.col("u"), zone) == F.lit(DST_OFFSET_MINUTES)).alias("dst"),
    )
    disagree = ((F.col("daylight_saving_time") == "Summer_time") & ~F.col("dst")) | (
        (F.col("daylight_saving_time") == "Winter_time") & F.col("dst")
    )
    return labelled.groupBy("delivery_year", "daylight_saving_time").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(disagree).alias("disagree")
    )


def dst_edge_kind(local_ts, zone: str = DEFAULT_ZONE):
    """'skipped' for a wall-clock time that does not exist in the zone, 'repeated' for one
    that exists twice, else null.

    A skipped time does not survive the trip to UTC and back; a repeated time
    is also reached from the instant one hour after its earlier reading.
    """
    utc = local_to_utc(local_ts, zone)
    back = utc_to_local(utc, zone)
    later = utc_to_local(utc + F.expr("INTERVAL 1 HOUR"), zone)
    return F.when(back != local_ts, F.lit("skipped")).when(later == local_ts, F.lit("repeated"))


def dst_edge_deliveries(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delivered rows whose local delivery time falls in a skipped or a repeated hour."""
    t = local_timestamp(DELIVERY)
    staged = filter_status(_orders(spark, data_dir)).select(
        "order_id", DELIVERY, dst_edge_kind(t, zone).alias("kind"), local_to_utc(t, zone).alias("delivered_utc")
    )
    return staged.where(F.col("kind").isNotNull())


def customer_zones(buyers: DataFrame, state_zones: DataFrame) -> DataFrame:
    """customer_id and the time zone of its state (state_zones broadcast after a size check)."""
    zones = broadcast_if_small(state_zones.select("state", "zone"), MAX_ZONE_ROWS)
    return buyer_states(buyers).join(zones, "state", "left").select("customer_id", "zone")


def late_by_state_zone(
    spark: SparkSession, data_dir: str, default_zone: str = DEFAULT_ZONE, threshold: int = LATE_THRESHOLD_DAYS
) -> DataFrame:
    """Late deliveries on the UTC basis, each converted with its buyer's state zone.

    The order side may hold a customer with a large share of all orders, so the
    join to the per-customer zone map salts such hot customers.
    """
    zones = customer_zones(read_table(spark, data_dir, "buyers"), read_table(spark, data_dir, "state_zones"))
    delivered = filter_status(_orders(spark, data_dir)).select(
        "order_id", "customer_id", "order_purchase_timestamp", DELIVERY
    )
    joined = salted_join(delivered, zones, "customer_id", "left").withColumn(
        "zone", F.coalesce(F.col("zone"), F.lit(default_zone))
    )
    p = local_to_utc(local_timestamp("order_purchase_timestamp"), F.col("zone"))
    d = local_to_utc(local_timestamp(DELIVERY), F.col("zone"))
    result = joined.select("order_id", "customer_id", "zone", day_delay(F.to_date(p), F.to_date(d)).cast("int").alias(DELAY))
    return result.where(F.col(DELAY) > F.lit(threshold))


def order_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from purchase to approval, approval to carrier, carrier to delivery and overall."""
    p, a, c, d = (
        local_timestamp(x)
        for x in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", DELIVERY)
    )
    return _orders(spark, data_dir).select(
        "order_id",
        "order_status",
        hours_between(p, a).alias("approve_hours"),
        hours_between(a, c).alias("carrier_hours"),
        hours_between(c, d).alias("transit_hours"),
        hours_between(p, d).alias("total_hours"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------

_D_UTC = duck.to_utc(duck.ts_of(DELIVERY))


def _local_of(utc: str, zone: str = "'America/Sao_Paulo'") -> str:
    return f"timezone({zone}, timezone('UTC', {utc}))"


_OFFSET = f"CAST(date_diff('minute', {_D_UTC}, {_local_of(_D_UTC)}) AS INTEGER)"

DELIVERY_TRUE_DST_SQL = f"""
SELECT order_id, {_OFFSET} AS utc_offset_minutes, {_OFFSET} = -120 AS dst_in_force FROM purchase_orders
"""

SEASON_LABEL_DISAGREEMENT_SQL = f"""
SELECT CAST(year(u) AS INTEGER) AS delivery_year, s AS daylight_saving_time, count(*) AS rows,
       count(*) FILTER (WHERE (s = 'Summer_time' AND NOT dst) OR (s = 'Winter_time' AND dst)) AS disagree
FROM (SELECT u, {duck.season('u')} AS s, date_diff('minute', u, {_local_of('u')}) = -120 AS dst
      FROM (SELECT {_D_UTC} AS u FROM purchase_orders WHERE order_status = 'delivered') WHERE u IS NOT NULL)
GROUP BY 1, 2
"""

DST_EDGE_DELIVERIES_SQL = f"""
SELECT order_id, order_delivered_customer_date, kind, u AS delivered_utc FROM (
  SELECT order_id, order_delivered_customer_date, u,
         CASE WHEN {_local_of('u')} <> t THEN 'skipped'
              WHEN {_local_of("u + INTERVAL 1 HOUR")} = t THEN 'repeated' END AS kind
  FROM (SELECT *, {duck.ts_of(DELIVERY)} AS t, {_D_UTC} AS u FROM purchase_orders WHERE order_status = 'delivered'))
WHERE kind IS NOT NULL
"""

_ZONE = "coalesce(z.zone, 'America/Sao_Paulo')"

LATE_BY_STATE_ZONE_SQL = f"""
SELECT * FROM (
  SELECT o.order_id, o.customer_id, {_ZONE} AS zone,
         CAST(date_diff('day', CAST({duck.to_utc(duck.ts_of('o.order_purchase_timestamp'), _ZONE)} AS DATE),
                               CAST({duck.to_utc(duck.ts_of('o.order_delivered_customer_date'), _ZONE)} AS DATE)) AS INTEGER)
           AS delivery_delay_in_days
  FROM purchase_orders o LEFT JOIN {duck.BUYERS} b USING (customer_id)
       LEFT JOIN state_zones z ON z.state = upper(trim(b.customer_state))
  WHERE o.order_status = 'delivered') WHERE delivery_delay_in_days > 10
"""

_H = "date_diff('microsecond', {a}, {b}) / 3600000000.0"
_TS = {k: duck.ts_of(v) for k, v in (("p", "order_purchase_timestamp"), ("a", "order_approved_at"), ("c", "order_delivered_carrier_date"), ("d", DELIVERY))}

ORDER_LIFECYCLE_DURATIONS_SQL = f"""
SELECT order_id, order_status,
       {_H.format(a=_TS['p'], b=_TS['a'])} AS approve_hours,
       {_H.format(a=_TS['a'], b=_TS['c'])} AS carrier_hours,
       {_H.format(a=_TS['c'], b=_TS['d'])} AS transit_hours,
       {_H.format(a=_TS['p'], b=_TS['d'])} AS total_hours
FROM purchase_orders
"""
