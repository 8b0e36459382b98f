"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("u").agg(F.min("v").alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node next to it, itself included."""
    both = edges.union(edges.select("v", "u"))
    larger = both.where("v > u").join(_lowest(both), "u")
    return materialize(larger.select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node, and its smaller neighbours, on the smallest of these."""
    lowest = _lowest(edges)
    smaller = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
    return materialize(smaller.union(lowest).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``edges``.

    ``edges`` has two columns of one type; direction, repeats, loops and edges
    with a null end do not matter.  Alternates the large-star and small-star
    steps until the edges stay as they are, which takes a number of rounds that
    grows with the logarithm of the graph.  Smallest neighbours are found by
    pre-aggregation and every step is checkpointed, so a lost executor repeats
    one step at most.
    """
    a, b = (F.col(name) for name in edges.columns)
    ordered = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("joins"))
    current, before = materialize(ordered.where("joins").select("u", "v").distinct()), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, current = state, _small_star(_large_star(current))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
