"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import new_location, write_parquet


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long), the smallest node it is connected with: node, component.

    Rounds of two steps, each of which hooks neighbours to the smallest one
    known nearby: first the larger neighbours of every node, then the smaller
    ones. The links shrink to stars around the smallest nodes in a number of
    rounds that grows with the logarithm of the graph. The smallest neighbour is
    an aggregate that map tasks combine, and joins against one row a node can be
    split, so a node with very many links doesn't hold up a task. Every round
    is written to the shared folder.
    """
    spark = links.sparkSession
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = write_parquet(links.filter("a <> b").select(*larger).distinct(), new_location(spark, "links"))
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hooked = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        joined = hooked.join(least, "a")
        # a node's smaller neighbours and the node itself, all hooked to the least of them
        pairs = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("p"))
        stars = write_parquet(pairs.select("p.a", "p.b").filter("a <> b").distinct(), new_location(spark, "links"))
        before, state = state, stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    centres = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("node", F.col("node").alias("component")))
