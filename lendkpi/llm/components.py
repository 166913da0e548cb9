"""Connected components of a table of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkpi.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component).

    `links` has columns a and b in any direction; repeated links and links of
    a node to itself do no harm, and links with a null are ignored.  Each
    round connects the neighbours of every node to the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars around each
    component's smallest node remain.  Both steps keep at most as many links
    as they get, so a very well connected node stays a plain row count.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        smallest = smallest.select("of", F.least("of", "least").alias("least"))
        edges = (
            both.where("low > high")
            .join(smallest, F.col("high") == F.col("of"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .where("high <> low")
            .distinct()
        )
        least = edges.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        moved = edges.join(least, F.col("high") == F.col("of")).where("low <> least")
        edges = (
            moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select(F.col("of").alias("high"), F.col("least").alias("low")))
            .distinct()
        )
        edges = checkpointed(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
