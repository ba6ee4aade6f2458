"""Persisted late-delivery tables: partition-wise overwrite by purchase month and a
key-wise merge of batches into a cumulative history.

Without a transactional table format, a merge writes the merged result as a
new version folder and reads it back; re-applying a batch yields the same
content, which makes both operations idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import local_date, year_month
from orderlens.operators.deliveries import DELIVERY, LATE_THRESHOLD_DAYS, ORDER_COLUMNS, late_deliveries_local

LATE_COLUMNS = ORDER_COLUMNS + ("delivery_delay_in_days",)
LATE_SCHEMA = (
    "order_id string, customer_id string, order_purchase_timestamp string, "
    "order_delivered_customer_date string, order_status string, delivery_delay_in_days int"
)


def late_with_month(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Local-basis late rows with ``purchase_month`` (yyyy-MM of the purchase date)."""
    late = late_deliveries_local(orders, threshold)
    return late.withColumn("purchase_month", year_month(local_date("order_purchase_timestamp")))


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` partitioned by ``partition_column``, replacing only the partitions it holds.

    Partitions of ``path`` that ``df`` has no rows for are left untouched; this
    is the operation's purpose, so call it only on tables meant to be updated.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def read_partitioned_late(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned late table, with the partition column kept as a string."""
    return spark.read.schema(f"{LATE_SCHEMA}, purchase_month string").parquet(path)


def collapse_batch(late: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key: the version with the greatest delivery string (null lowest).

    Remaining ties are settled by comparing the whole row, so the choice is
    deterministic.
    """
    others = [c for c in LATE_COLUMNS if c not in (key, DELIVERY)]
    best = F.max(F.struct(F.col(DELIVERY), *[F.col(c) for c in others])).alias("best")
    return late.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in [DELIVERY] + others]).select(*LATE_COLUMNS)


def merge_by_key(current: DataFrame | None, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Insert new keys and replace existing ones with the batch's rows."""
    if current is None:
        return batch
    kept = current.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch)


def merge_batches(spark: SparkSession, batches, table_dir: str, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Merge the late rows of each orders batch, in order, into a cumulative table keyed by order_id.

    Each merge is written as version ``v<n>`` under ``table_dir`` and read back,
    which also cuts the lineage between batches.
    """
    current = None
    for n, orders in enumerate(batches, start=1):
        batch = collapse_batch(late_deliveries_local(orders, threshold))
        path = f"{table_dir}/v{n}"
        merge_by_key(current, batch).write.parquet(path)
        current = spark.read.schema(LATE_SCHEMA).parquet(path)
    return current
