"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.workspace import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b), all long.

    Alternating star contraction: every node hands its neighbours to the smallest of them,
    until only stars are left. The number of rounds grows with the logarithm of the graph.
    Each round is written to the checkpoint folder, so a lost executor costs one round.
    """
    shared_folder(edges.sparkSession)
    smallest = F.min("v").over(Window.partitionBy("u"))
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.withColumn("m", F.least(smallest, "u")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.withColumn("m", smallest)
        stars = small.select("u", F.col("m").alias("v")).unionAll(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        stars = stars.distinct().checkpoint()
        new = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())
        if new == state:
            break
        state = new
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
