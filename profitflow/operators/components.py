"""Connected components of a graph given as an edge table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digest(pairs: DataFrame) -> tuple:
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("_hi", "_lo")).alias("x"),
        F.bit_xor(F.xxhash64("_lo", "_hi")).alias("y"),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Alternating large-star and small-star steps: each node's larger neighbours
    are linked to its smallest neighbour, then each node and its smaller
    neighbours are linked to the smallest of them.  The edge set never grows
    beyond the input, a chain of n nodes needs about log n rounds, and the loop
    ends only when a round changes no edge.  Every round is aggregates and
    equi-joins on the edge table and is written with ``checkpoint``, so a lost
    executor costs at most one round.

    Edges with a null end and self-loops are ignored; an empty edge table gives
    an empty result.
    """
    pairs = (
        edges.select(F.greatest(left, right).alias("_hi"), F.least(left, right).alias("_lo"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("_hi") != F.col("_lo")))
        .distinct()
        .checkpoint()
    )
    before = _digest(pairs)
    while True:
        both = pairs.select(F.col("_hi").alias("_u"), F.col("_lo").alias("_v")).unionByName(
            pairs.select(F.col("_lo").alias("_u"), F.col("_hi").alias("_v"))
        )
        smallest = both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m"))
        large = (
            both.where(F.col("_v") > F.col("_u"))
            .join(smallest, "_u")
            .select(F.col("_v").alias("_hi"), F.col("_m").alias("_lo"))
            .distinct()
        )
        parent = large.groupBy("_hi").agg(F.min("_lo").alias("_m"))
        siblings = (
            large.join(parent, "_hi")
            .where(F.col("_lo") != F.col("_m"))
            .select(F.col("_lo").alias("_hi"), F.col("_m").alias("_lo"))
        )
        pairs = siblings.unionByName(parent.select("_hi", F.col("_m").alias("_lo"))).distinct().checkpoint()
        after = _digest(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("_lo").alias("node"), F.col("_lo").alias("component")).distinct()
    return pairs.select(F.col("_hi").alias("node"), F.col("_lo").alias("component")).unionByName(roots)
