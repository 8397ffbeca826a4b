"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: node, root, for every node on an edge.

    ``edges`` has bigint columns a and b. Each step hangs the neighbours of a
    node on the least of them, first the greater ones, then the smaller ones,
    until nothing changes; the number of steps grows with the logarithm of the
    graph's size. Every step is stored, and a node's least neighbour is found
    with a map-side combine, so nodes with very many edges are no trouble.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("root")).alias("least")), "least")
        large = stored(
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "links")
        least = stored(large.groupBy("node").agg(F.min("root").alias("least")), "least")
        small = large.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(
            small.union(least.select("node", F.col("least").alias("root"))).distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select("root").distinct().select(F.col("root").alias("node"), "root")
    return links.union(roots)


def _state(links: DataFrame) -> tuple:
    """A count and checksum of the links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
