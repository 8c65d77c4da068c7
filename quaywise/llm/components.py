"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm.common import stored

MAX_STEPS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``(node, component)``.

    ``links`` has integer columns ``a`` and ``b``; order and repeats do not matter,
    NULL ends are ignored. Each step first ties every node's larger neighbours to
    the node's smallest neighbour, then its smaller ones, so that trees flatten in
    a logarithmic number of steps. Minima are reduced before the shuffle, and each
    step is written to the shared folder, so a lost executor costs one step.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(MAX_STEPS):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        small_lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(small_lowest.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
    raise RuntimeError(f"links did not settle in {MAX_STEPS} steps")
