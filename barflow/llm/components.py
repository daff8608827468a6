"""Connected components by alternating star contractions.

Each round hooks the neighbours of every node onto the smallest node in
reach, first the larger neighbours, then the smaller ones. The edges turn
into stars around each component's smallest node in a number of rounds that
grows with the logarithm of the component, not with its diameter. Minima are
combined before the shuffle, so a node with very many neighbours costs each
task one row, and its edges can be split when they are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    Nodes are integers. Edges to a node itself and edges with a null end are
    ignored; repeated edges count once. No edges give no rows.
    """
    links = cut_lineage(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        links = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        links = cut_lineage(links)
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        links = cut_lineage(links)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
