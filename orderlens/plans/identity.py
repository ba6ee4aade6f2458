"""Buyer identity clusters: accounts of one person, linked through shared ids, emails or phones.

Accounts and link values form a bipartite graph (account - value), so a value
shared by many accounts adds one edge per account instead of all pairs between
them. Connected components are found by iterative minimum-label propagation:
every value takes the smallest label of its accounts, every account the
smallest label of its values, and then the label of its label (pointer
jumping, which shortens chains of labels geometrically, so the number of
rounds grows with the logarithm of a component's diameter rather than the
diameter). Rounds repeat until nothing changes. Each round is two
aggregations and three joins; the labels are written to the shared checkpoint
folder each round, so lineage stays short and a lost executor only costs the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import stripped
from orderlens.operators.joins import hot_keys, salted_join
from orderlens.plans import duck
from orderlens.session import cut_lineage
from orderlens.sources.tables import read_table


def account_links(buyers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Edges (customer_id, link): shared person id, normalized email, or exact phone.

    Null and empty values never link.
    """
    email = F.lower(stripped("email"))
    parts = [
        buyers.select("customer_id", F.concat(F.lit("person:"), F.col("customer_unique_id")).alias("link"), F.col("customer_unique_id").alias("v")),
        contacts.select("customer_id", F.concat(F.lit("email:"), email).alias("link"), email.alias("v")),
        contacts.select("customer_id", F.concat(F.lit("phone:"), F.col("phone")).alias("link"), F.col("phone").alias("v")),
    ]
    edges = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return edges.where(F.col("v").isNotNull() & (F.col("v") != "")).select("customer_id", "link").dropDuplicates()


def connected_accounts(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every account with the smallest account id of its connected component."""
    labels = accounts.select("customer_id", F.col("customer_id").alias("label"))
    # Values shared by very many accounts are found once and salted in every round.
    hot_links = hot_keys(edges, "link")
    while True:
        link_label = edges.join(labels, "customer_id").groupBy("link").agg(F.min("label").alias("label"))
        offered = (
            salted_join(edges, link_label, "link", hot=hot_links)
            .groupBy("customer_id")
            .agg(F.min("label").alias("offer"))
        )
        propagated = labels.join(offered, "customer_id", "left").select(
            "customer_id",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("new_label"),
        )
        # Every label is an account of the same component, so its own label may be smaller still.
        jumps = labels.select(F.col("customer_id").alias("new_label"), F.col("label").alias("jump"))
        updated = propagated.join(jumps, "new_label", "left").select(
            "customer_id",
            F.least(F.col("new_label"), F.coalesce(F.col("jump"), F.col("new_label"))).alias("label"),
            (F.least(F.col("new_label"), F.coalesce(F.col("jump"), F.col("new_label"))) < F.col("label")).alias("moved"),
        )
        updated = cut_lineage(updated, "identity-labels")
        labels = updated.select("customer_id", "label")
        if updated.where("moved").isEmpty():
            return labels


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, its cluster (smallest customer_id in the component) and the cluster's size."""
    buyers = read_table(spark, data_dir, "buyers")
    contacts = read_table(spark, data_dir, "buyer_contacts")
    accounts = buyers.select("customer_id").unionByName(contacts.select("customer_id")).dropDuplicates()
    links = cut_lineage(account_links(buyers, contacts), "identity-links")
    labels = connected_accounts(accounts, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    # A cluster may hold a large share of all accounts; its key is salted in the join back.
    sized = salted_join(labels, sizes, "label")
    return sized.select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")


BUYER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
edges AS (
  SELECT DISTINCT customer_id, link FROM (
    SELECT customer_id, 'person:' || customer_unique_id AS link, customer_unique_id AS v FROM buyers
    UNION ALL SELECT customer_id, 'email:' || lower({duck.trimmed('email')}), lower({duck.trimmed('email')}) FROM buyer_contacts
    UNION ALL SELECT customer_id, 'phone:' || phone, phone FROM buyer_contacts)
  WHERE v IS NOT NULL AND v <> ''),
pairs AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM edges a JOIN edges b USING (link)),
nodes AS (SELECT customer_id FROM buyers UNION SELECT customer_id FROM buyer_contacts),
reach(a, b) AS (
  SELECT customer_id, customer_id FROM nodes
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
comp AS (SELECT a AS customer_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
