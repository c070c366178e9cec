"""Connected components of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecourier import session


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` return ``node`` and ``component``, the least node it reaches.

    Each round ties all larger neighbours of a node to its least neighbour, then all
    smaller ones. Every round at most keeps the number of links, and the links end as
    one star per component after about as many rounds as the logarithm of their number.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = session.materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        links = session.materialize(small.select("l.a", F.col("l.m").alias("b")).where("a > b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
