"""Erasing the personal data of buyers who asked for it, in every table that holds some."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import cut_lineage, fresh_dir
from orderlens.sources.tables import read_table

REVIEW_TEXTS = ("review_comment_title", "review_comment_message")


def accounts_of_persons(requests: DataFrame, buyers: DataFrame) -> DataFrame:
    """The accounts in ``requests`` (customer_id) and all others of the same persons, each once."""
    asked = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    persons = buyers.join(asked, "customer_id", "left_semi").select("customer_unique_id").distinct()
    same_person = buyers.join(persons, "customer_unique_id", "left_semi").select("customer_id")
    return asked.unionByName(same_person.where("customer_id IS NOT NULL")).distinct()


def erase_accounts(
    accounts: DataFrame, buyers: DataFrame, contacts: DataFrame, orders: DataFrame, reviews: DataFrame, target: str
) -> DataFrame:
    """Write copies of the three personal tables below the new folder ``target``, without the data of ``accounts``.

    Buyers and contacts lose the accounts' rows. Reviews keep all rows, but lose
    their texts where any version of the order names such an account. Repeated
    rows and rows without identifiers are kept as they are.

    The copies are read back, and an error is raised if one still holds an
    erased account or text. Returns rows_in, rows_erased and rows_out per table_name.
    """
    covered_orders = orders.join(accounts, "customer_id", "left_semi").select("order_id").where("order_id IS NOT NULL").distinct()
    covered = cut_lineage(covered_orders.withColumn("erased", F.lit(True)), "erased-orders")
    marked = reviews.join(covered, "order_id", "left")
    texts = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in REVIEW_TEXTS else F.col(c) for c in reviews.columns]
    copies = {
        "buyers": (buyers, buyers.join(accounts, "customer_id", "left_anti").select(buyers.columns)),
        "buyer_contacts": (contacts, contacts.join(accounts, "customer_id", "left_anti").select(contacts.columns)),
        "order_reviews": (reviews, marked.select(texts)),
    }
    spark, reports = accounts.sparkSession, []
    for name, (before, after) in copies.items():
        after.write.parquet(f"{target}/{name}")
        written = spark.read.schema(after.schema).parquet(f"{target}/{name}")
        if name == "order_reviews":
            found = written.join(covered, "order_id", "left_semi")
            left, erased = found.where(" OR ".join(f"{c} IS NOT NULL" for c in REVIEW_TEXTS)), found
        else:
            left, erased = written.join(accounts, "customer_id", "left_semi"), before.join(accounts, "customer_id", "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{target}/{name} still holds data of erased accounts")
        counts = [df.agg(F.count(F.lit(1)).alias(c)) for df, c in ((before, "rows_in"), (erased, "rows_erased"), (written, "rows_out"))]
        reports.append(counts[0].join(counts[1]).join(counts[2]).select(F.lit(name).alias("table_name"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def erase_buyers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Erase the persons behind every twentieth contact, who stand in for those that asked for it."""
    buyers, contacts, orders, reviews = (
        read_table(spark, data_dir, name) for name in ("buyers", "buyer_contacts", "purchase_orders", "order_reviews")
    )
    accounts = cut_lineage(accounts_of_persons(contacts.where("contact_id % 20 = 0"), buyers), "erased-accounts")
    return erase_accounts(accounts, buyers, contacts, orders, reviews, target or fresh_dir(spark, "erased-buyers"))


ERASE_BUYERS_SQL = """
WITH asked AS (SELECT customer_id FROM buyer_contacts WHERE contact_id % 20 = 0),
accounts AS (
  SELECT customer_id FROM asked
  UNION SELECT customer_id FROM buyers
  WHERE customer_unique_id IN (SELECT customer_unique_id FROM buyers WHERE customer_id IN (FROM asked WHERE customer_id IS NOT NULL))),
covered AS (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL),
orders AS (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL AND customer_id IN (FROM covered)),
counts AS (
  SELECT 'buyers' AS table_name, count(*) AS rows_in, count(*) FILTER (customer_id IN (FROM covered)) AS rows_erased FROM buyers
  UNION ALL
  SELECT 'buyer_contacts', count(*), count(*) FILTER (customer_id IN (FROM covered)) FROM buyer_contacts
  UNION ALL
  SELECT 'order_reviews', count(*), count(*) FILTER (order_id IN (FROM orders)) FROM order_reviews)
SELECT table_name, rows_in, rows_erased, rows_in - IF(table_name = 'order_reviews', 0, rows_erased) AS rows_out FROM counts
"""
