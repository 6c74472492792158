"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``, columns ``a`` and ``b``.

    A large-star step joins each node's larger neighbours to its smallest
    one, a small-star step does so with the smaller neighbours.  Both only
    ever need a minimum per node, which is aggregated before the shuffle, so
    no neighbourhood is gathered in one place.  They end when no edge changes,
    after a number of rounds that grows with the logarithm of the graph.
    Loops and edges with a null end are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    seen = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "edges")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges, to see whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
