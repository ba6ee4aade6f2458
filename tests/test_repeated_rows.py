"""Exact repeats of input rows change no result; erased persons leave nothing behind."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import erasure, late_insights, order_tables, service_levels
from orderlens.plans.order_quality import time_problems
from orderlens.sources.tables import ORDER_LOG_COLUMNS, read_table
from tests.compare import DuckTables, assert_same_rows, spark_rows

READ = ("purchase_orders", "order_lines", "buyers", "order_reviews", "products", "state_zones")


@pytest.fixture(scope="module")
def doubled(spark, small_dir, tmp_path_factory):
    """A folder per table in which that table holds every row twice."""
    folders = {}
    for table in ("buyers", "purchase_orders", "order_reviews"):
        folders[table] = str(tmp_path_factory.mktemp(table))
        for name in READ:
            rows = read_table(spark, small_dir, name)
            (rows.unionAll(rows) if name == table else rows).write.parquet(f"{folders[table]}/{name}.parquet")
    return folders


@pytest.mark.parametrize("job", [order_tables.order_fact_table, late_insights.repeat_purchase_after_late, late_insights.late_review_words, service_levels.late_rate_by_macro_region])
def test_jobs_ignore_repeated_rows(spark, small_dir, doubled, job):
    once = sorted(map(repr, spark_rows(job(spark, small_dir))[1]))
    for table, folder in doubled.items():
        assert sorted(map(repr, spark_rows(job(spark, folder))[1])) == once, table


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_erased_buyers_match_reference_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(erasure.erase_buyers(spark, folder), DuckTables(folder), erasure.ERASE_BUYERS_SQL)


def test_reviews_of_erased_accounts_lose_only_their_texts(spark, tmp_path):
    # Made-up accounts: a and b belong to one person, c to another.
    buyers = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q"), (None, None)], "customer_id string, customer_unique_id string")
    contacts = spark.createDataFrame([(20, "a"), (1, "c"), (2, None)], "contact_id long, customer_id string")
    orders = spark.createDataFrame([("1", "b"), ("2", "c"), (None, "a")], "order_id string, customer_id string")
    reviews = spark.createDataFrame(
        [("1", "t", "m", 5), ("1", "t", "m", 5), ("2", "t", "m", 4), (None, None, "m", 3)],
        "order_id string, review_comment_title string, review_comment_message string, review_score int",
    )
    accounts = erasure.accounts_of_persons(contacts.where(F.col("contact_id") == 20), buyers)
    assert sorted(r[0] for r in accounts.collect()) == ["a", "b"]
    erasure.erase_accounts(accounts, buyers, contacts, orders, reviews, str(tmp_path / "copies"))
    left = spark.read.parquet(str(tmp_path / "copies/order_reviews")).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(
        map(repr, [("1", None, None, 5), ("1", None, None, 5), ("2", "t", "m", 4), (None, None, "m", 3)])
    )
    assert {r[0] for r in spark.read.parquet(str(tmp_path / "copies/buyers")).collect()} == {"c", None}


def test_problems_of_a_row_follow_the_order_of_its_columns(spark):
    row = ("1", "c", "delivered", "2018-01-01 10:00:00", "junk", None, None, "junk")
    found = time_problems(spark.createDataFrame([row], ", ".join(f"{c} string" for c in ORDER_LOG_COLUMNS))).collect()
    assert [(r.column_name, r.reason) for r in found] == [
        ("order_approved_at", "malformed"),
        ("order_delivered_customer_date", "delivered_without_date"),
        ("order_estimated_delivery_date", "malformed"),
    ]
