"""The marketplace tables, read from a folder of Parquet files named after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "purchase_orders",
    "order_lines",
    "buyers",
    "state_zones",
    "order_status_feed",
    "buyer_contacts",
    "order_reviews",
    "products",
)

# The orders log as exported: every column a nullable string, in this order.
ORDER_LOG_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_TIME_COLUMNS = ORDER_LOG_COLUMNS[3:]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet lets Spark prune columns and push filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
