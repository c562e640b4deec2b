"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the component's smallest node.

    Every node in turn hands its neighbours to the smallest one among them,
    first the larger neighbours and then the smaller, until only stars
    are left.  The rounds grow with the logarithm of a component's size.
    Each round works on written edges, so a lost executor costs one round at most.
    Links with a null end or of a node to itself are ignored.
    """
    edges = written(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").where(F.col("b") != F.col("low"))
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(smaller.union(lowest).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
