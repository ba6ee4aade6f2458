"""Physical-plan checks: pushdown, pruning, shuffles and the absence of Python evaluation."""

import pytest

from orderlens.operators.deliveries import late_deliveries_local, late_deliveries_utc, order_facts
from orderlens.plans import late_deliveries, lateness, order_quality, protection, status_feed, text_quality, zones

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("pipeline", [late_deliveries_local, late_deliveries_utc], ids=["local", "utc"])
def test_export_pipelines_are_one_stage_with_pushdown(spark, mid_dir, pipeline):
    orders = spark.read.parquet(f"{mid_dir}/purchase_orders.parquet")
    plan = plan_of(pipeline(orders))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan and "order_estimated_delivery_date" not in plan


def test_order_facts_hash_aggregate_without_customer(spark, mid_dir):
    orders = spark.read.parquet(f"{mid_dir}/purchase_orders.parquet")
    plan = plan_of(order_facts(orders))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange") == 1


JOBS = [
    late_deliveries.late_report_local,
    late_deliveries.compare_time_bases,
    late_deliveries.order_times_to_utc,
    lateness.late_rate_by_state,
    lateness.late_streaks_per_customer,
    lateness.next_order_discount,
    lateness.late_rate_rolling_7d,
    order_quality.order_time_quarantine,
    order_quality.heavy_hitter_customers_approx,
    text_quality.repair_review_encoding,
    text_quality.encoding_audit_all_columns,
    protection.decrypt_contacts_roundtrip,
    protection.cipher_roundtrip_audit,
    zones.late_by_state_zone,
    zones.dst_edge_deliveries,
    status_feed.order_status_as_of,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_run_without_python_evaluation(spark, mid_dir, job):
    df = job(spark, mid_dir)
    plan = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_state_join_reads_two_columns_of_buyers(spark, mid_dir):
    plan = plan_of(lateness.late_rate_by_state(spark, mid_dir))
    assert "customer_zip_code_prefix" not in plan and "customer_city" not in plan


def test_hot_customer_is_salted_in_row_level_joins(spark, mid_dir):
    from orderlens.operators.joins import hot_keys

    orders = spark.read.parquet(f"{mid_dir}/purchase_orders.parquet")
    # The customer holds about a tenth of the orders: more than one of 64 partitions, less than one of 8.
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        hot = hot_keys(orders.where("order_status = 'delivered'"), "customer_id")
        plan = zones.late_by_state_zone(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert hot, "the orders log has a customer that fills more than a partition"
    assert "_salt" in plan
