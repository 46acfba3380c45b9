"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.sinks import write_and_read


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").filter(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node in ``links``; the component is the smallest node reachable.

    Every pass writes the contracted links to the shared scratch folder, so a
    lost executor never replays earlier passes. The number of passes grows
    with the logarithm of the longest chain. Null ends and self-links are
    ignored; an empty table gives no rows.
    """
    edges = (links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    edges, before = write_and_read(edges, "component_links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        edges = write_and_read(_small_star(_large_star(edges)), "component_links")
