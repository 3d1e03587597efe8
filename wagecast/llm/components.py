"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecast.session import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` (any orderable type, no NULLs, in any
    direction, repeats allowed). Each pass points every node's larger neighbours,
    then its smaller ones, at the smallest node around it, until every
    component is a star; passes grow with the logarithm of the longest path.
    Minima are combined before each shuffle and no neighbour list is ever
    gathered, so a node may have any number of edges.
    """
    stars = freeze(_distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = _distinct(both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = freeze(_distinct(smaller.union(lowest)))
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
