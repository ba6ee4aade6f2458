"""Streaming jobs over a small made-up feed: resent events, late events, replays and restarts."""

import datetime as dt

from pyspark.sql import functions as F
from orderlens.streaming import status_feed as SF

UTC = dt.timezone.utc


def ts(day, hour=12):
    return dt.datetime(2018, 3, day, hour, 0, tzinfo=UTC)


# Made-up feed events: (update_id, order_id, status, changed_at, ingested_at, source).
FIRST = [
    (1, "o1", "created", ts(1), ts(1, 13), "seller_portal"),
    (2, "o1", "delivered", ts(5), ts(5, 13), "carrier_api"),
    (2, "o1", "delivered", ts(5), ts(5, 13), "carrier_api"),  # resent copy
    (3, "o2", "created", ts(2), ts(2, 13), "seller_portal"),
]
SECOND = [
    (4, "o2", "delivered", ts(20), ts(20, 13), "carrier_api"),
    (5, "o1", "shipped", ts(3), ts(14), "backfill"),  # arrives 11 days late, older than o1's latest
    (6, "o2", "delivered", ts(18), ts(21), "carrier_api"),  # earlier delivery arriving later
]


def _land(spark, rows, path):
    spark.createDataFrame(rows, SF.FEED_SCHEMA).write.mode("append").parquet(path)


def _run(spark, tmp_path, start, batches):
    src = str(tmp_path / "in")
    query = None
    try:
        for rows in batches:
            _land(spark, rows, src)
            if query is None:
                query = start(src)
            query.processAllAvailable()
            query.stop()
            query = start(src)
    finally:
        if query is not None:
            query.stop()


def test_order_state_and_daily_deliveries(spark, tmp_path):
    state, daily = str(tmp_path / "state"), str(tmp_path / "daily")
    _run(spark, tmp_path, lambda src: SF.start_order_state(spark, src, state, str(tmp_path / "ck1")), [FIRST, SECOND])
    _run(spark, tmp_path / "b", lambda src: SF.start_delivered_per_day(spark, src, daily, str(tmp_path / "ck2")), [FIRST, SECOND])
    rows = {r.order_id: r for r in SF.read_order_state(spark, state).collect()}
    assert (rows["o1"].order_status, rows["o1"].events) == ("delivered", 3)
    assert (rows["o2"].order_status, rows["o2"].events) == ("delivered", 3)
    days = {r.window_start.day: (r.deliveries, r.orders) for r in SF.read_delivered_per_day(spark, daily).collect()}
    assert days == {5: (1, 1), 18: (1, 1), 20: (1, 1)}


def test_late_alerts_are_appended_and_corrected(spark, tmp_path):
    lookup = str(tmp_path / "lookup")
    bought = [("o1", dt.date(2018, 2, 20)), ("o2", dt.date(2018, 3, 1)), ("o3", dt.date(2018, 3, 1))]
    spark.createDataFrame(bought, SF.PURCHASE_LOOKUP_SCHEMA).write.parquet(lookup)
    alerts, deliveries, checkpoint = (str(tmp_path / x) for x in ("alerts", "deliveries", "ck"))
    third = [
        (6, "o2", "delivered", ts(18), ts(21), "carrier_api"),  # earlier delivery arriving in a later batch
        (7, "o3", "delivered", ts(15), ts(15, 13), "carrier_api"),
    ]
    fourth = [
        (8, "o3", "delivered", ts(4), ts(15, 14), "backfill"),  # 11 days late: o3 was in time after all
        (9, "o1", "delivered", ts(25), ts(25), "carrier_api"),  # a second delivery changes nothing
        (2, "o1", "delivered", ts(5), ts(5, 13), "carrier_api"),  # resent copy
    ]
    start = lambda src: SF.start_late_alerts(spark, src, lookup, alerts, deliveries, checkpoint)
    _run(spark, tmp_path, start, [FIRST, SECOND[:1], third, fourth])
    rows = spark.read.parquet(alerts).orderBy("batch_id", "order_id").collect()
    assert [(r.order_id, r.delivered_at.day, r.delay_days) for r in rows] == [
        ("o1", 5, 13), ("o2", 20, 19), ("o2", 18, 17), ("o3", 15, 14), ("o3", 4, 3)
    ]
    got = {r.order_id: (r.delivered_at.day, r.delay_days) for r in SF.read_late_alerts(spark, alerts).collect()}
    assert got == {"o1": (5, 13), "o2": (18, 17)}


def test_order_states_are_replayed_safely_and_only_touched_buckets_rewritten(spark, tmp_path):
    table = str(tmp_path / "t")
    write = SF.order_state_writer(table, buckets=64)
    first = spark.createDataFrame(FIRST[:2] + FIRST[3:], SF.FEED_SCHEMA)
    second = spark.createDataFrame(SECOND[1:2], SF.FEED_SCHEMA)
    for batch, batch_id in ((first, 0), (first, 0), (second, 1), (second, 1)):
        write(batch, batch_id)
    assert {r.order_id: r.events for r in SF.read_order_state(spark, table).collect()} == {"o1": 3, "o2": 1}
    assert [r.order_id for r in spark.read.parquet(f"{table}/batch_id=1").collect()] == ["o1"]


def test_a_micro_batch_is_computed_once(spark, tmp_path):
    table = str(tmp_path / "t")
    write = SF.order_state_writer(table, buckets=4)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    for batch_id, rows in enumerate((FIRST[:2] + FIRST[3:], SECOND, SECOND[1:2])):
        before = seen.value
        write(spark.createDataFrame(rows, SF.FEED_SCHEMA).mapInPandas(counted, SF.FEED_SCHEMA), batch_id)
        assert seen.value - before == len(rows)


def test_the_order_log_is_not_shuffled_for_few_deliveries(spark, monkeypatch):
    delivered = spark.createDataFrame([("a", 1), ("b", 2), ("missing", 3), (None, 4)], "order_id string, first int")
    lookup = spark.createDataFrame([("a", 10), ("a", 10), ("a", 11), ("b", None), (None, 12)], "order_id string, day int")
    monkeypatch.setattr(SF, "BROADCAST_ORDERS", 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for rows, join in ((delivered, "BroadcastHashJoin"), (delivered.union(delivered), "SortMergeJoin")):
            dated = SF.with_purchase_date(rows, lookup)
            assert join in dated._jdf.queryExecution().executedPlan().toString()
            assert sorted(map(tuple, dated.collect()), key=repr) == [("a", 1, 10), ("a", 1, 11), ("b", 2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_late_alerts_look_up_known_deliveries_once_per_batch(spark, tmp_path, monkeypatch):
    calls, rows_before = [], SF.rows_before
    monkeypatch.setattr(SF, "rows_before", lambda *x: calls.append(x[2]) or rows_before(*x))
    lookup = spark.sql("SELECT 'a' AS order_id, DATE'2020-01-01' AS purchase_utc_date")
    write = SF.late_alert_writer(lookup, str(tmp_path / "alerts"), str(tmp_path / "deliveries"))
    for batch_id, day in enumerate((25, 20)):
        write(spark.sql(f"SELECT 'a' AS order_id, TIMESTAMP'2020-01-{day} 12:00:00' AS changed_at, {batch_id}L AS update_id"), batch_id)
    assert calls == [0, 1]
    assert [r.delay_days for r in SF.read_late_alerts(spark, str(tmp_path / "alerts")).collect()] == [19]


def test_only_the_newest_buckets_of_order_states_are_read(spark, tmp_path):
    table = str(tmp_path / "t")
    write = SF.order_state_writer(table, buckets=4)
    for batch_id, rows in enumerate((FIRST[:2] + FIRST[3:], SECOND, SECOND[1:2])):
        write(spark.createDataFrame(rows, SF.FEED_SCHEMA), batch_id)
    versions = {}
    for file in spark.read.parquet(table).inputFiles():
        batch_id, bucket = map(int, SF.VERSION.search(file).groups())
        versions[bucket] = max(batch_id, versions.get(bucket, 0))
    state = SF.newest_buckets(spark, table, SF.ORDER_STATE)
    read = {tuple(map(int, SF.VERSION.search(r.file).groups())) for r in state.select(F.input_file_name().alias("file")).collect()}
    assert read == {(batch_id, bucket) for bucket, batch_id in versions.items()}


def test_stuck_orders_come_from_the_streamed_states(spark, tmp_path):
    def at(day):
        return dt.datetime(2018, 1, 1, tzinfo=UTC) + dt.timedelta(days=day)

    # Made-up feed: o1 stops after 'shipped'; o2 is delivered; o4's older event arrives 11 days late.
    first = [
        (1, "o1", "created", at(0), at(0), "seller_portal"),
        (2, "o1", "shipped", at(2), at(2), "carrier_api"),
        (2, "o1", "shipped", at(2), at(2), "carrier_api"),  # resent copy
        (3, "o2", "delivered", at(3), at(3), "carrier_api"),
        (4, "o4", "delivered", at(5), at(5), "carrier_api"),
    ]
    second = [(6, "o4", "shipped", at(4), at(15), "backfill"), (7, "o3", "approved", at(40), at(40), "seller_portal")]
    table = str(tmp_path / "state")
    _run(spark, tmp_path, lambda src: SF.start_order_state(spark, src, table, str(tmp_path / "ck")), [first, second])
    got = [(r.order_id, r.order_status, r.idle_days) for r in SF.read_stuck_orders(spark, table).collect()]
    assert got == [("o1", "shipped", 38)]


def test_the_dedup_state_has_few_partitions_whatever_the_session_shuffles_with(spark, tmp_path):
    name, checkpoint = "spark.sql.shuffle.partitions", tmp_path / "ck"
    before = spark.conf.get(name)
    spark.conf.set(name, SF.STATE_PARTITIONS + 8)
    try:
        _run(spark, tmp_path, lambda src: SF.start_feed_dedup(spark, src, str(tmp_path / "out"), str(checkpoint)), [FIRST])
        assert spark.conf.get(name) == str(SF.STATE_PARTITIONS + 8)
    finally:
        spark.conf.set(name, before)
    assert len([d for d in (checkpoint / "state" / "0").iterdir() if d.name.isdigit()]) == SF.STATE_PARTITIONS
    assert SF.read_feed_dedup(spark, str(tmp_path / "out")).count() == 3


def test_compacted_snapshots_read_the_same(spark, tmp_path):
    daily, snapshots = str(tmp_path / "daily"), str(tmp_path / "snapshots")
    write = SF.partial_writer(daily, SF.summarize_deliveries)

    def days(snapshot=None):
        return sorted(map(tuple, SF.read_delivered_per_day(spark, daily, snapshot).collect()))

    write(spark.createDataFrame(FIRST, SF.FEED_SCHEMA), 0)
    snapshot = SF.compact_delivered_per_day(spark, daily, snapshots)
    write(spark.createDataFrame(SECOND, SF.FEED_SCHEMA), 1)
    assert snapshot[1] == 0 and days(snapshot) == days()
    again = SF.compact_delivered_per_day(spark, daily, snapshots, snapshot)
    assert again[1] == 1 and days(again) == days()
