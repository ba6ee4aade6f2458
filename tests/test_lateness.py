import pytest
from pyspark.sql import functions as F

from orderlens.plans import lateness as A
from tests.compare import assert_same_rows

CASES = [
    ("late_customers_discount_list", A.late_customers_discount_list, A.LATE_CUSTOMERS_DISCOUNT_LIST_SQL),
    ("late_rate_by_month", A.late_rate_by_month, A.LATE_RATE_BY_MONTH_SQL),
    ("late_rate_by_state", A.late_rate_by_state, A.LATE_RATE_BY_STATE_SQL),
    ("late_rate_by_seller", A.late_rate_by_seller, A.LATE_RATE_BY_SELLER_SQL),
    ("delay_histogram", A.delay_histogram, A.DELAY_HISTOGRAM_SQL),
    ("revenue_at_risk_by_month", A.revenue_at_risk_by_month, A.REVENUE_AT_RISK_BY_MONTH_SQL),
    ("review_score_by_lateness", A.review_score_by_lateness, A.REVIEW_SCORE_BY_LATENESS_SQL),
    ("top_late_customers", A.top_late_customers, A.TOP_LATE_CUSTOMERS_SQL),
    ("late_state_month_rollup", A.late_state_month_rollup, A.LATE_STATE_MONTH_ROLLUP_SQL),
    ("seller_late_rank_in_state", A.seller_late_rank_in_state, A.SELLER_LATE_RANK_IN_STATE_SQL),
    ("late_rate_rolling_7d", A.late_rate_rolling_7d, A.LATE_RATE_ROLLING_7D_SQL),
    ("late_streaks_per_customer", A.late_streaks_per_customer, A.LATE_STREAKS_PER_CUSTOMER_SQL),
    ("late_orders_per_person", A.late_orders_per_person, A.LATE_ORDERS_PER_PERSON_SQL),
    ("late_against_estimate", A.late_against_estimate, A.LATE_AGAINST_ESTIMATE_SQL),
    ("carrier_handoff_breach", A.carrier_handoff_breach, A.CARRIER_HANDOFF_BREACH_SQL),
    ("next_order_discount", A.next_order_discount, A.NEXT_ORDER_DISCOUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, duck_mid, name, job, sql):
    assert_same_rows(job(spark, mid_dir), duck_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    from tests.compare import DuckTables

    assert_same_rows(job(spark, odd_dir), DuckTables(odd_dir), sql)


def test_approx_distinct_customers_within_five_percent(spark, mid_dir, duck_mid):
    got = {r.purchase_month: r.approx_customers for r in A.approx_late_customers_by_month(spark, mid_dir).collect()}
    _, exact = duck_mid.rows(
        f"SELECT strftime(pd, '%Y-%m'), count(DISTINCT customer_id) FROM {A._LATE_ROWS} GROUP BY 1"
    )
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_are_within_one_percent_rank(spark, mid_dir):
    from orderlens.functions.times import local_date, year_month
    from orderlens.operators.deliveries import delivered_with_local_delay

    result = {r.purchase_month: r for r in A.approx_delay_quantiles_by_month(spark, mid_dir).collect()}
    orders = spark.read.parquet(f"{mid_dir}/purchase_orders.parquet")
    rows = (
        delivered_with_local_delay(orders)
        .where(F.col("delivery_delay_in_days").isNotNull())
        .select(year_month(local_date("order_purchase_timestamp")).alias("m"), "delivery_delay_in_days")
        .collect()
    )
    by_month = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.delivery_delay_in_days)
    assert set(by_month) == set(result)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert result[month].rows == n
        for q, got in ((0.5, result[month].p50), (0.9, result[month].p90), (0.99, result[month].p99)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
