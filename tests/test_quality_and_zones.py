import math

import pytest

from orderlens.plans import order_quality as Q
from orderlens.plans import zones as Z
from tests.compare import DuckTables, assert_same_rows

CASES = [
    ("orders_typed_ingest", Q.orders_typed_ingest, Q.ORDERS_TYPED_INGEST_SQL),
    ("order_time_quarantine", Q.order_time_quarantine, Q.ORDER_TIME_QUARANTINE_SQL),
    ("orders_dedup_exact", Q.orders_dedup_exact, Q.ORDERS_DEDUP_EXACT_SQL),
    ("heavy_hitter_customers_approx", Q.heavy_hitter_customers_approx, Q.HEAVY_HITTER_CUSTOMERS_APPROX_SQL),
    ("delivery_true_dst", Z.delivery_true_dst, Z.DELIVERY_TRUE_DST_SQL),
    ("season_label_disagreement", Z.season_label_disagreement, Z.SEASON_LABEL_DISAGREEMENT_SQL),
    ("dst_edge_deliveries", Z.dst_edge_deliveries, Z.DST_EDGE_DELIVERIES_SQL),
    ("late_by_state_zone", Z.late_by_state_zone, Z.LATE_BY_STATE_ZONE_SQL),
    ("order_lifecycle_durations", Z.order_lifecycle_durations, Z.ORDER_LIFECYCLE_DURATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, duck_mid, name, job, sql):
    assert_same_rows(job(spark, mid_dir), duck_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), DuckTables(odd_dir), sql)


def test_typed_ingest_partitions_every_row(spark, odd_dir, tmp_path):
    orders = spark.read.parquet(f"{odd_dir}/purchase_orders.parquet")
    good = Q.ingest_typed(orders, str(tmp_path / "typed"), str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert good.count() + bad.count() == orders.count()
    assert bad.where("reason is null").count() == 0


def test_stratified_sample_bounds_and_reproducibility(spark, mid_dir):
    orders = spark.read.parquet(f"{mid_dir}/purchase_orders.parquet")
    a = Q.stratified_order_sample(spark, mid_dir, seed=7)
    b = Q.stratified_order_sample(spark, mid_dir, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = {r[0]: r[1] for r in orders.groupBy("order_status").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("order_status").count().collect()}
    for status, n in sizes.items():
        f = 0.01 if status == "delivered" else 0.20
        bound = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(kept.get(status, 0) - n * f) <= bound, status
    source = {}
    for r in orders.collect():
        source[tuple(r)] = source.get(tuple(r), 0) + 1
    for r in a.collect():
        assert tuple(r) in source


def test_dst_edges_on_made_up_rows(spark):
    rows = [
        ("a", "2017-10-15 00:30:00"),  # skipped hour
        ("b", "2018-02-17 23:30:00"),  # repeated hour
        ("c", "2017-05-11 20:00:00"),  # ordinary
    ]
    df = spark.createDataFrame(rows, "id string, s string")
    from orderlens.functions.times import local_timestamp

    got = {r.id: r.k for r in df.select("id", Z.dst_edge_kind(local_timestamp("s")).alias("k")).collect()}
    assert got == {"a": "skipped", "b": "repeated", "c": None}
