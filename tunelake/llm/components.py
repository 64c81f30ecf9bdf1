"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Returns ``node, root``; self-loops and repeated edges do no harm, and an empty edge table gives
    an empty result. Large-star and small-star steps alternate until the edges form one star per
    component, which takes a number of rounds logarithmic in the longest chain. A step only
    aggregates minima and joins them back, so a hub with many neighbours never meets in one task
    that cannot be split.
    """
    stars = saved(_descending(edges.select("a", "b")), "components")
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _descending(_towards_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = _towards_minimum(large)
        relinked = small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = small.select("a", F.col("low").alias("b"))
        after = saved(_descending(relinked.union(own)), "components")
        if _digest(after) == _digest(stars):
            break
        stars = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _descending(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` with ``low``, the smallest of ``a`` and its neighbours."""
    lows = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return edges.join(lows, "a")


def _digest(edges: DataFrame) -> tuple:
    """The number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
