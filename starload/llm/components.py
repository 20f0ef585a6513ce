"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starload.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Alternates large-star and small-star steps, which tie each node to the smallest node it sees;
    the number of steps grows with the logarithm of the longest path. Every step is
    written to the checkpoint folder. Nodes without an edge are not returned.
    """
    spark = edges.sparkSession
    edges = stored(spark, edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = stored(spark, small.filter("a != b").distinct(), "edges")
        state = _state(edges)
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def _state(edges: DataFrame) -> Row:
    """A number of edges and a sum of their hashes; equal for equal sets of edges."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
