"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.scratch import Scratch


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                    F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it touches."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``a``-``b``; the component is its smallest node.

    Self-links and repeated edges are allowed; nodes without an edge to another node do not appear.  Each
    round moves edges towards the smallest node with partially aggregated minima, so a node with very many
    neighbours never gathers them in one place; the number of rounds grows with the logarithm of the size.
    """
    scratch = Scratch(spark, "components")
    current = scratch.save(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                           .where("u > v").distinct())
    seen = _fingerprint(current)
    while seen[0]:
        wide = scratch.save(_large_star(current))
        following = scratch.save(_small_star(wide))
        scratch.drop(wide, current)
        current, before, seen = following, seen, _fingerprint(following)
        if seen == before:
            break
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
