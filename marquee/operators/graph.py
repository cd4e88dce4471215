"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node
    that has an edge.

    Alternates two steps until nothing changes: every node hands its smallest neighbour
    to its larger ones, then to its smaller ones.  Each step shrinks the graph towards one
    star per component, so long chains need a number of steps that grows with the
    logarithm of their length.  Work per step is one aggregate and one join on the edges."""
    graph = edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    graph = stored(graph.filter("high <> low").distinct(), "components-edges")
    before = None
    while (state := graph.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = graph.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            graph.select(F.col("low").alias("node"), F.col("high").alias("other")))
        lowest = stored(both.groupBy("node").agg(F.min("other").alias("lowest"))
                        .withColumn("lowest", F.least("node", "lowest")), "components-lowest")
        outward = stored(both.filter("other > node").join(lowest, "node")
                         .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct(),
                         "components-outward")
        lowest = stored(outward.groupBy("high").agg(F.min("low").alias("lowest")), "components-lowest")
        inward = outward.join(lowest, "high")
        graph = stored(
            inward.select("high", F.col("lowest").alias("low")).unionAll(
                inward.filter("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low")))
            .distinct(), "components-edges")
    return graph.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        graph.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
