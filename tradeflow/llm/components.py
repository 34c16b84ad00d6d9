"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one type.  Nodes are moved to ever smaller neighbours (large-star
    and small-star steps) until every node points at its component's smallest one, which takes
    about log(n) steps.  A node's neighbours are never gathered: their minimum is aggregated
    before the shuffle and joined back.  Each step is stored in the checkpoint folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    pairs = cut_lineage(pairs.where("hi <> lo").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        stars = both.where("near > node").join(least, "node").select("near", "least").distinct()
        stars = stars.toDF("hi", "lo")
        root = stars.groupBy("hi").agg(F.min("lo").alias("root"))
        moved = stars.join(root, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        pairs = cut_lineage(moved.union(root).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.toDF("node", "component").union(roots)
