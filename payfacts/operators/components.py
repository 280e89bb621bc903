"""Connected components by alternating large-star and small-star steps.

A large-star step points each vertex's larger neighbours at the smallest vertex
it knows; a small-star step does the same with its smaller neighbours and
itself. Long chains fold up quickly: the number of rounds grows with the
logarithm of the graph, not with its longest chain. The steps only aggregate
and join on a vertex, and never form pairs within a group, so AQE can split the
partition of a vertex with very many neighbours.

The label of a component is its smallest vertex (string byte order for text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfacts.session import materialize


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("low").alias("vertex"), F.col("vertex").alias("low")))
    lowest = both.groupBy("vertex").agg(F.min("low").alias("lowest"))
    return (
        both.where(F.col("low") > F.col("vertex"))
        .join(lowest, "vertex")
        .select(F.col("low").alias("vertex"), F.least("vertex", "lowest").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("vertex").agg(F.min("low").alias("lowest"))
    moved = pairs.join(lowest, "vertex").where(F.col("low") != F.col("lowest"))
    return moved.select(F.col("low").alias("vertex"), F.col("lowest").alias("low")).union(lowest).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that an edge ``(a, b)`` links to a smaller one.

    The smallest vertex of each component is left out: it is its own label.
    """
    pairs = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("low")).distinct()
    )
    signature = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "low")))
    before = pairs.agg(signature).first()
    while True:
        pairs = materialize(_small_star(_large_star(pairs)))
        after = pairs.agg(signature).first()
        if after == before:
            return pairs.withColumnRenamed("low", "component")
        before = after


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex; ``links`` is ``(vertex, link)``.

    Vertices are linked when they share a link value (a device fingerprint, a
    normalised e-mail): each is tied to the smallest vertex with that value.
    Unlinked vertices form their own component.
    """
    lowest = links.groupBy("link").agg(F.min("vertex").alias("b"))
    labels = component_labels(links.join(lowest, "link").select(F.col("vertex").alias("a"), "b"))
    return (
        vertices.select("vertex")
        .distinct()
        .join(labels, "vertex", "left")
        .select("vertex", F.coalesce("component", "vertex").alias("component"))
    )
