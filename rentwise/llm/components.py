"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``src``, ``dst``).

    Each round links the larger neighbours of every node to its smallest neighbour, then its
    smaller ones. The number of links never grows, a node's links are only ever aggregated,
    and the number of rounds follows the logarithm of the longest chain. Every round is
    written to the checkpoint folder. Links of a node to itself are ignored.
    """
    edges = stored(links.filter("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("m_u")).agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, F.col("u") == F.col("m_u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy(F.col("u").alias("m_u")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("m_u")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.*").filter("u <> v").distinct()
        edges = stored(small)
        after = _state(edges)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of links and a hash of them all; it stays the same once every link leads to a root."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
