"""Connected components of a large link table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterspark.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Alternates two steps until only stars are left: every node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead.  Links
    turn into stars in a logarithmic number of rounds and never grow in number.
    Self links and repeated links are allowed; nodes must not be null.
    """
    pairs = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = staged(pairs.where("high <> low").distinct(), "links")
    while True:
        roles = edges.selectExpr("high as node", "1 as up", "0 as down").union(edges.selectExpr("low", "0", "1"))
        unfinished = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
        if unfinished.isEmpty():  # only stars are left
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        hubs = staged(both.groupBy("node").agg(F.min("near").alias("hub")), "link-hubs")
        hub = F.least("hub", "node")
        larger = both.where("near > node").join(hubs, "node").select(F.col("near").alias("high"), hub.alias("low"))
        larger = staged(larger.distinct(), "links")
        hubs = staged(larger.groupBy("high").agg(F.min("low").alias("hub")), "link-hubs")
        smaller = larger.join(hubs, "high").where("low <> hub").select(F.col("low").alias("high"), F.col("hub").alias("low"))
        edges = staged(smaller.union(hubs.select("high", "hub")).distinct(), "links")
