import pytest

from orderlens.plans import identity as I
from orderlens.plans import late_tables as LT
from orderlens.plans import status_feed as S
from tests.compare import DuckTables, assert_same_rows

CASES = [
    ("feed_arrival_lag_stats", S.feed_arrival_lag_stats, S.FEED_ARRIVAL_LAG_STATS_SQL),
    ("order_status_as_of", S.order_status_as_of, S.ORDER_STATUS_AS_OF_SQL),
    ("stuck_orders_timeout", S.stuck_orders_timeout, S.STUCK_ORDERS_TIMEOUT_SQL),
    ("order_status_upsert", S.order_status_upsert, S.ORDER_STATUS_UPSERT_SQL),
    ("buyer_identity_clusters", I.buyer_identity_clusters, I.BUYER_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, duck_mid, name, job, sql):
    assert_same_rows(job(spark, mid_dir), duck_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), DuckTables(odd_dir), sql)


def test_clusters_follow_links_transitively(spark):
    # Made-up accounts: a-b share a person id, b-c an email (case and spaces differ),
    # d shares only an empty email with a, e is alone.
    buyers = spark.createDataFrame(
        [("a", "p1"), ("b", "p1"), ("c", "p2"), ("d", "p3"), ("e", "p4")], "customer_id string, customer_unique_id string"
    )
    contacts = spark.createDataFrame(
        [("b", "X@shop.test ", None), ("c", "x@shop.test", "123"), ("d", "", None), ("a", "", None), ("f", None, "123")],
        "customer_id string, email string, phone string",
    )
    accounts = buyers.select("customer_id").unionByName(contacts.select("customer_id")).dropDuplicates()
    got = {r.customer_id: r.label for r in I.connected_accounts(accounts, I.account_links(buyers, contacts)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "f": "a", "d": "d", "e": "e"}


def test_long_chain_converges_to_its_smallest_account(spark):
    # Made-up chain: account k shares a phone with account k+1, ids descending along the chain.
    n = 40
    ids = [f"acc{n - k:03d}" for k in range(n)]
    buyers = spark.createDataFrame([(a, f"person-{a}") for a in ids], "customer_id string, customer_unique_id string")
    contacts = spark.createDataFrame(
        [(ids[k], None, f"phone-{k}") for k in range(n - 1)] + [(ids[k + 1], None, f"phone-{k}") for k in range(n - 1)],
        "customer_id string, email string, phone string",
    )
    accounts = buyers.select("customer_id")
    got = {r.customer_id: r.label for r in I.connected_accounts(accounts, I.account_links(buyers, contacts)).collect()}
    assert set(got.values()) == {min(ids)} and len(got) == n


def test_partition_overwrite_replaces_only_present_months(spark, tmp_path):
    path = str(tmp_path / "late")
    schema = LT.LATE_SCHEMA + ", purchase_month string"
    first = spark.createDataFrame(
        [("o1", "c", "2017-01-05", "2017-01-20", "delivered", 15, "2017-01"), ("o2", "c", "2017-02-03", "2017-02-20", "delivered", 17, "2017-02")],
        schema,
    )
    second = spark.createDataFrame([("o3", "c", "2017-02-10", "2017-02-25", "delivered", 15, "2017-02")], schema)
    LT.overwrite_partitions(first, path, "purchase_month")
    LT.overwrite_partitions(second, path, "purchase_month")
    once = sorted(r.order_id for r in LT.read_partitioned_late(spark, path).collect())
    LT.overwrite_partitions(second, path, "purchase_month")
    assert once == ["o1", "o3"]
    assert sorted(r.order_id for r in LT.read_partitioned_late(spark, path).collect()) == once


def test_merge_is_idempotent_and_keeps_greatest_delivery(spark, tmp_path):
    cols = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_delivered_customer_date string"
    b1 = spark.createDataFrame(
        [("o1", "c", "delivered", "2017-01-01 10:00:00", "2017-01-20 10:00:00"),
         ("o1", "c", "delivered", "2017-01-01 10:00:00", "2017-01-25 10:00:00")], cols)
    b2 = spark.createDataFrame([("o1", "c", "delivered", "2017-01-01 10:00:00", "2017-01-15 10:00:00"),
                                ("o2", "c", "delivered", "2018-01-01 10:00:00", "2018-01-30 10:00:00")], cols)
    result = LT.merge_batches(spark, [b1, b2, b2], str(tmp_path / "hist"))
    rows = {r.order_id: r.order_delivered_customer_date for r in result.collect()}
    assert rows == {"o1": "2017-01-15 10:00:00", "o2": "2018-01-30 10:00:00"}
    v2 = spark.read.parquet(str(tmp_path / "hist" / "v2")).collect()
    v3 = spark.read.parquet(str(tmp_path / "hist" / "v3")).collect()
    assert sorted(map(tuple, v2)) == sorted(map(tuple, v3))
