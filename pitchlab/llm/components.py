"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.session import storage_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node, and the node, to the smallest of them all."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for links (a, b) between different numbers.

    Alternates two steps until nothing changes: larger neighbours are linked to the smallest
    neighbour, then smaller ones. Each is a join and a grouping, so no node's neighbours meet
    in one task, and every turn is cut off with a checkpoint.
    """
    storage_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_smallest(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a > b").distinct().checkpoint()
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
