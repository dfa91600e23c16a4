"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str,
                         node_col: str = "node", component_col: str = "component"
                         ) -> DataFrame:
    """The smallest node of the component of every node that has an edge.

    ``left`` and ``right`` name the columns that hold the two ends of an edge;
    edges with a null end or with two equal ends are ignored, so a node whose
    only edge is a loop is not returned.  Large-star and small-star steps
    alternate until the edges no longer change, which takes a number of steps
    logarithmic in the length of the longest chain.  Every step is written to
    the checkpoint folder; only a count and a checksum reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(left).alias("x"), F.col(right).alias("y"))
    current = (ends.where(F.col("x") != F.col("y"))
               .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
               .distinct().checkpoint())
    seen = None
    while True:
        now = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        current = _small_star(_large_star(current)).checkpoint()
    return current.select(F.col("a").alias(node_col), F.col("b").alias(component_col)) \
        .unionByName(current.select(F.col("b").alias(node_col), F.col("b").alias(component_col))
                     .distinct())
