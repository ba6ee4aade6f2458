import pytest

from orderlens.plans import service_levels as V
from tests.compare import DuckTables, assert_same_rows

CASES = [
    ("late_rate_by_macro_region", V.late_rate_by_macro_region, V.LATE_RATE_BY_MACRO_REGION_SQL),
    ("promise_kept_rate_by_month", V.promise_kept_rate_by_month, V.PROMISE_KEPT_RATE_BY_MONTH_SQL),
    ("review_answer_lag_by_score", V.review_answer_lag_by_score, V.REVIEW_ANSWER_LAG_BY_SCORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), DuckTables(d), sql)


def test_seller_percentiles_within_one_percent_rank(spark, mid_dir, duck_mid):
    from orderlens.plans import duck

    got = {r.seller_id: r for r in V.seller_delay_percentiles(spark, mid_dir).collect()}
    _, rows = duck_mid.rows(
        f"""SELECT seller_id, list(delay ORDER BY delay) FROM (SELECT DISTINCT order_id, seller_id FROM order_lines)
            JOIN ({duck.ORDER_FACTS}) USING (order_id) WHERE delivered AND delay IS NOT NULL GROUP BY 1"""
    )
    assert set(got) == {s for s, _ in rows}
    for seller, values in rows:
        n = len(values)
        assert got[seller].orders == n
        for q, value in ((0.5, got[seller].p50), (0.9, got[seller].p90), (0.99, got[seller].p99)):
            assert value in values
            lo, hi = values.index(value) + 1, n - values[::-1].index(value)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
