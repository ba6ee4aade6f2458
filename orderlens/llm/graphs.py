"""Connected components of links between identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (a, b).

    Every node takes the smallest label among its neighbours and then the
    label of that label, until nothing changes. Labels are written out after
    each step, so steps do not pile up and survive lost executors.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.inline(ways)).distinct()
    both = cut_lineage(both, "links")
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")
        )
        lower = cut_lineage(lower, "labels")
        roots = lower.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = lower.join(roots, "component").select("node", "before", F.col("root").alias("component"))
        jumped = cut_lineage(jumped, "labels")
        labels = jumped.select("node", "component")
        if jumped.where("before <> component").isEmpty():
            return labels
