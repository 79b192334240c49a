"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node itself, at the lowest of them."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)`` with the lowest node they reach.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until every component is
    a star around its lowest node; the number of rounds grows with the logarithm of the longest
    path. Returns ``node, component`` for the nodes that have an edge to another node. Edges with a
    null end are ignored.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    stars = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = kept(stars.distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return stars.select(a.alias("node"), b.alias("component"))
        before = state
        both = stars.union(stars.select(b.alias("a"), a.alias("b")))
        large = _lowest_neighbour(both).where(b > a).select(b.alias("a"), low.alias("b"))
        down = large.where(a != b).distinct()
        small = _lowest_neighbour(down)
        stars = kept(
            small.select(b.alias("a"), low.alias("b"))
            .union(small.select(a, low.alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct(),
            "edges",
        )
