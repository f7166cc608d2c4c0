"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import written


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every node's neighbours move to its smallest neighbour.

    First the larger neighbours move (which joins distant parts), then the
    smaller ones (which flattens chains). Minima are aggregated per task before
    the shuffle, so a node with very many links costs one row per task.
    """
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("m")).select(
        F.col("high").alias("node"), F.least("high", "m").alias("least"))
    large = (edges.select(F.col("low").alias("node"), "high").join(least, "node")
             .select("high", F.col("least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(small.select("high", F.col("least").alias("low")))
            .where("high > low").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (high, low) that is not its component's smallest.

    Each round's links are written to the shared folder, which cuts lineage;
    the rounds end when the links no longer change.
    """
    edges, before = written(edges.where("high > low").distinct(), "component_links"), None
    while True:
        sign = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
        if sign == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges, before = written(_stars(edges), "component_links"), sign
