"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``links (a, b)``; a component bears its smallest vertex.

    Links are rewired to smaller neighbours in turn, first those to larger ones, then those to
    smaller ones, until each vertex hangs on its component's smallest. This
    takes a number of rounds that grows with the logarithm of the graph. A round
    never gathers a vertex's links in memory, and its result is
    checkpointed, so a lost executor costs one round at most.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint()
    state = None
    while True:
        around = links.union(links.select(F.col("u"), F.col("v"))).toDF("v", "u")
        least = F.least("v", F.min("u").over(Window.partitionBy("v")))
        links = around.withColumn("m", least).filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = links.withColumn("m", F.min("u").over(Window.partitionBy("v")))
        links = low.select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("l"))
        links = links.select("l.*").filter("v <> u").distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
    return links.select(F.col("v").alias("vertex"), F.col("u").alias("component")).union(
        links.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct())
