"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the least node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v: bigint) with the least node it can reach.

    Returns (node, component).  Each round hangs larger neighbours below the
    least one and then shortens the paths, so even long chains collapse in a
    logarithmic number of rounds.  Every round is an aggregation and a join;
    its result is written to the shared checkpoint folder.  Self-links and
    repeated edges have no effect; an edge with a null end is ignored, and an
    empty table gives an empty result.
    """
    edges = cut_lineage(edges.select("u", "v").where("u <> v")
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        large = (_with_least_neighbour(_both_ways(edges)).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _with_least_neighbour(large)
        edges = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct())
        summary = edges.agg(F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if summary == state:
            break
        state = summary
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots)
