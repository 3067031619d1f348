"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches: columns ``node``, ``component``.

    ``links`` has two columns of node ids.  Each pass hangs every node's larger
    neighbours, then its smaller ones, on its least neighbour; the links end as
    stars around the smallest nodes after a number of passes that grows with
    the logarithm of the graph's size.  Repeated links and loops do no harm;
    nodes without a link to another node are not in the result.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        mark = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
