"""Lookups against the buyer and seller dimensions, and size-checked broadcasts.

Buyer-level joins are done after the order side has been aggregated per
customer: the join input is then one row per customer, so an account holding a
large share of all orders cannot become a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import stripped

UNKNOWN_STATE = "UNKNOWN"


def normalized_state(column: str = "customer_state") -> Column:
    """State code trimmed of white space and upper-cased (null stays null)."""
    return F.upper(stripped(column))


def buyer_states(buyers: DataFrame) -> DataFrame:
    """customer_id and its normalized state, one row per account, also where ``buyers`` repeats rows.

    The rows are grouped by the key they are joined on, which costs no further shuffle.
    """
    accounts = buyers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    return accounts.select("customer_id", normalized_state().alias("state"))


def with_state(per_customer: DataFrame, buyers: DataFrame, unknown: str | None = UNKNOWN_STATE) -> DataFrame:
    """Attach each customer's state; missing buyers or states become ``unknown``."""
    joined = per_customer.join(buyer_states(buyers), "customer_id", "left")
    if unknown is None:
        return joined
    return joined.withColumn("state", F.coalesce(F.col("state"), F.lit(unknown)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is returned
    unchanged and joins by shuffle (or by AQE's own size-based choice).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
