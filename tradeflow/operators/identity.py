"""Customer identity clusters: connected components of customers linked by email or phone.

The graph is kept bipartite (customer - key), so a key held by many customers is one star, never
all pairs of its holders.  Labels propagate by alternating two aggregations until no label
changes: every key takes the smallest label of its customers, every customer the smallest label
of its keys.  Each round is two shuffles of the membership rows; lineage is cut by a reliable
checkpoint every round.  Labels only ever get smaller, so the rounds end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key, phone_key
from tradeflow.session import cut_lineage

CUSTOMER_IDENTITY_CLUSTERS_COLUMNS = ("customer_id", "cluster_id", "cluster_size")


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) memberships: normalised email and normalised phone (when it has digits)."""
    emails = customers.select("customer_id", F.concat(F.lit("e:"), match_key("email")).alias("key"))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), phone_key("phone")).alias("key"))
    return emails.unionByName(phones).where(F.col("key").isNotNull()).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer: the smallest customer_id of its component and the component size."""
    members = cut_lineage(identity_keys(customers))
    labels = cut_lineage(customers.select("customer_id", F.col("customer_id").alias("label")).distinct())
    while True:
        key_label = (members.join(labels, "customer_id")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        proposed = (members.join(key_label, "key")
                    .groupBy("customer_id").agg(F.min("key_label").alias("proposed")))
        updated = cut_lineage(
            labels.join(proposed, "customer_id", "left")
            .select("customer_id", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                    (F.coalesce("proposed", "label") < F.col("label")).alias("_changed")))
        changed = updated.where("_changed").limit(1).count()
        # Shortcut: a customer may adopt its label's own label (same component, never larger),
        # which halves chain lengths each round.
        parents = updated.select(F.col("customer_id").alias("label"), F.col("label").alias("_grand"))
        labels = cut_lineage(updated.join(parents, "label", "left")
                             .select("customer_id", F.least("label", F.coalesce("_grand", "label")).alias("label")))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))
