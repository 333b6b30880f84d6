"""Connected components over a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _hang(edges: DataFrame) -> DataFrame:
    """Hang every node's neighbours, and itself, on the smallest of them; ``edges`` has high and low."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _reach(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour, or on the node itself."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    above = edges.select(F.col("low").alias("high"), F.col("high").alias("up"))
    return above.join(least, "high").select(F.col("up").alias("high"), F.col("least").alias("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with, for every node of ``links`` (a, b) that isn't smallest.

    Each round writes its edges to the shared folder; their number never
    grows beyond twice the links, and rounds grow with the logarithm of the
    longest chain.
    """
    spark = links.sparkSession
    ends = (F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = materialize(links.where("a != b").select(*ends).distinct(), spark, "links")
    seen = None
    while True:
        edges = materialize(_hang(_reach(edges)), spark, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("smallest"))
        seen = state
