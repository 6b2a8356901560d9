"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import run_folder


def _stored(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Cut the lineage through a table in the shared folder."""
    path = run_folder(spark, "components")
    edges.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex reaches: ``vertex``, ``component``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops
    don't matter, and edges with a null are left out.  Each round links all
    larger neighbours of a vertex to its smallest one, then all smaller ones
    (large-star and small-star), until every vertex points at its root.  The
    number of rounds grows with the logarithm of a component's length.  Both
    steps aggregate before the shuffle and join on the vertex, where adaptive
    execution splits a vertex with very many edges."""
    current = _stored(spark, edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        following = _stored(spark, small.filter("a <> b").distinct())
        # Stars are final: every vertex has one edge, and no root has an edge of its own.
        open_ends = following.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a").union(
            following.select("a").join(following.select(F.col("b").alias("a")).distinct(), "a", "left_semi"))
        current = following
        if open_ends.isEmpty():
            break
    roots = current.select(F.col("b").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots)
