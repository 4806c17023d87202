"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them.

    The large star moves each node's larger neighbours, the small star its smaller ones and itself.
    """
    if large:
        around = links.union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    lowest = lowest.select("centre", F.least("centre", "low").alias("low"))
    tied = around.join(lowest, F.col("a") == F.col("centre"))
    moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else (
        tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("centre", "low")))
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node reachable.

    Alternates large and small stars, which need a number of rounds that grows with the logarithm of the
    graph's size, whatever its shape.  A node with many links is never gathered in one place: minima are
    pre-aggregated, and the join back can be split.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        links = stored(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
