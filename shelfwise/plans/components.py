"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stage


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node u with the smallest of its neighbours v and itself."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    `first` and `second` are the columns with the two ends of an edge; other
    columns, null ends and self-links are ignored. An empty table gives an
    empty result. Returns node and component.

    Large and small stars alternate: a node links first its larger and then
    its smaller neighbours to the smallest node it knows, until every component
    is one star. That takes few rounds even for long chains. A node's minimum
    is combined before the shuffle, and its edges meet it in a join that Spark
    can split, so a node with very many edges does not burden one task. Each
    round is written to the shared checkpoint folder.
    """
    links = (edges.select(F.col(first).alias("u"), F.col(second).alias("v"))
             .filter("u is not null and v is not null and u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    links, before = stage(links, "components"), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lows = _smallest(large)
        small = (large.join(lows, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(lows.select("u", F.col("low").alias("v"))).distinct())
        links = stage(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(members.select("component", "component").distinct())
