"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends all rows of a key to one task, so a key holding a third
of the data makes that task hold a third of the work. ``salted_join`` first
finds the keys that would fill more than an average shuffle partition (a cheap
aggregate over the key column), spreads each such key's rows over as many
sub-keys as it would fill partitions, and copies only those keys' rows of the
other side once per sub-key. All other keys join as usual. Fewer keys than
there are partitions can be above the average, so the list of hot keys brought
to the driver has a proven size bound.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Values of ``key`` with more rows than an average partition, and how many partitions each would fill.

    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    filled = F.col("_n") * partitions / counts.agg(F.sum("_n")).scalar()
    hot = counts.select(key, F.ceil(filled).cast("int").alias("_fills")).where("_fills > 1")
    # The null key is left out here, since a filter would keep Spark from using the counts' shuffle for their sum too.
    return {row[0]: row[1] for row in hot.collect() if row[0] is not None}


def deals_evenly(df: DataFrame, *keys: str, partitions: int | None = None) -> bool:
    """Whether no shuffle partition gets more than twice the average rows if ``df`` is dealt out by ``keys``.

    Only counts per partition are shuffled, not per key.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(F.pmod(F.hash(*keys), F.lit(partitions)).alias("_partition"))
    return max(hot_keys(dealt, "_partition", partitions).values(), default=1) <= 2


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    partitions: int | None = None,
    seed: int = 17,
    hot: dict | None = None,
) -> DataFrame:
    """Equi-join on ``key`` (``how`` is 'inner' or 'left', ``big`` on the left), salting hot keys.

    ``small`` must have at most a few rows per key (a dimension or an
    aggregate). A big-side row of a hot key draws a random salt; since the
    small side holds a copy of its match for every salt value, the row meets
    exactly one copy whatever it draws, also when a retried task draws again.
    ``hot`` passes keys found earlier with :func:`hot_keys`, for loops that
    join the same big side repeatedly.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left' joins")
    if hot is None:
        hot = hot_keys(big, key, partitions)
    if not hot:
        return big.join(small, key, how)
    salts = F.coalesce(F.create_map(*map(F.lit, chain(*hot.items())))[F.col(key)], F.lit(1))
    salted_big = big.withColumn(SALT, F.floor(F.rand(seed) * salts).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted_big.join(salted_small, [key, SALT], how).drop(SALT)
