import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.plans import duck, late_insights, order_tables
from orderlens.sources.tables import read_table
from tests.compare import DuckTables, assert_same_rows

CASES = [
    (order_tables.order_fact_table, order_tables.ORDER_FACT_TABLE_SQL),
    (order_tables.order_status_history, order_tables.ORDER_STATUS_HISTORY_SQL),
    (order_tables.waiting_orders_per_day, order_tables.WAITING_ORDERS_PER_DAY_SQL),
    (order_tables.table_link_audit, order_tables.TABLE_LINK_AUDIT_SQL),
    (late_insights.late_rate_by_product_category, late_insights.LATE_RATE_BY_PRODUCT_CATEGORY_SQL),
    (late_insights.late_verdict_reconciliation, late_insights.LATE_VERDICT_RECONCILIATION_SQL),
    (late_insights.repeat_purchase_after_late, late_insights.REPEAT_PURCHASE_AFTER_LATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), DuckTables(data_dir), sql)


def seller_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\([^)]*seller_id", plan))


def test_order_table_shuffles_lines_once_unless_one_is_repeated_very_often(spark, mid_dir):
    orders, lines, buyers, reviews = (
        read_table(spark, mid_dir, name) for name in ("purchase_orders", "order_lines", "buyers", "order_reviews")
    )
    once = order_tables.wide_orders(orders, lines, buyers, reviews)
    # Made up: one line comes 5,001 times.
    repeated = lines.unionByName(lines.limit(1).crossJoin(spark.range(5_000)).drop("id"))
    often = order_tables.wide_orders(orders, repeated, buyers, reviews)
    assert (seller_shuffles(once), seller_shuffles(often)) == (1, 2)
    rounded = [df.withColumn("order_value", F.round("order_value", 2)) for df in (once, often)]
    assert sorted(map(repr, rounded[0].collect())) == sorted(map(repr, rounded[1].collect()))


def test_review_words_match_plain_python(spark, mid_dir, duck_mid):
    _, rows = duck_mid.rows(
        f"""SELECT review_comment_message, late FROM (SELECT DISTINCT * FROM order_reviews)
            JOIN ({duck.ORDER_FACTS}) USING (order_id) WHERE delivered AND review_comment_message IS NOT NULL"""
    )
    want = defaultdict(lambda: [0, 0])
    for text, late in rows:
        try:
            text = text.encode("latin-1").decode("utf-8")
        except UnicodeError:
            pass
        for word in {w.lower() for w in "".join(c if c.isalpha() else " " for c in text).split()}:
            want[word][not late] += 1
    found = {r.word: [r.late_reviews, r.on_time_reviews] for r in late_insights.late_review_words(spark, mid_dir).collect()}
    assert found == want


def test_late_reviews_keep_line_breaks_quotes_and_backslashes(spark, mid_dir, tmp_path):
    # Made-up messages for one late order and one that is not in the log.
    orders = read_table(spark, mid_dir, "purchase_orders")
    late = late_insights.order_facts(orders).where("late").first().order_id
    messages = ['two\nlines, "quoted"', "back\\slash\\", 'ends with \\"', "a\r\nb", "  padded ", "", None, '"', "#x"]
    rows = [(str(i), late, "1", None, m, "2018-01-01 00:00:00", None) for i, m in enumerate(messages)]
    reviews = spark.createDataFrame([*rows, ("x", "none", *rows[0][2:])], ", ".join(f"{c} string" for c in late_insights.REVIEW_COLUMNS))
    late_insights.csv_export(reviews, str(tmp_path / "in"), lossless=True)
    for _ in range(2):
        found = late_insights.export_late_reviews(str(tmp_path / "in"), orders, str(tmp_path / "out")).collect()
    assert {r.review_id: r.review_comment_message for r in found} == {str(i): (m or "").strip() or None for i, m in enumerate(messages)}
