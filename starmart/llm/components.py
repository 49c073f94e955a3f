"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) of long ids, one row (node, root) per node that isn't its own root;
    the root is the smallest id of the component.

    Alternates large-star and small-star steps: each joins nodes to the smallest neighbour
    known so far, with grouped minima and joins only, so a node with very many neighbours is
    combined inside each task first and no neighbour list is ever gathered.  The edge table
    never grows, and the number of rounds grows with the logarithm of its size.  An empty
    table gives an empty result; loops and repeated edges are ignored."""
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        edges = stored(
            joined.select("a", "m").union(joined.where("b > m").select("b", "m")).toDF("a", "b").distinct(), "edges"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
