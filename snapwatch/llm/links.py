"""Connected components of links between rows, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.sources.state import stage


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between integer ids, each linked id with the smallest id it reaches: (id, component).

    Every pass hangs the larger neighbours of an id on the smallest one it knows,
    then does the same with the smaller neighbours.  Only links move, and the
    minima are taken before rows meet, so a hub with very many links is no burden.
    The number of passes grows with the logarithm of the longest chain.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stage(small.union(low).distinct(), "links")
