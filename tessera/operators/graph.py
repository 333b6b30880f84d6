"""Reachability and groups over edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, shared_dir


class RoundLimitReached(RuntimeError):
    """The closure still grew after the allowed number of rounds."""


def undirected(edges: DataFrame) -> DataFrame:
    """Edges together with their reversals, each ordered pair once."""
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select("src", "dst").unionByName(flipped).distinct()


def transitive_closure(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """All ``(src, dst)`` joined by a directed path of one or more edges.

    Each round extends the pairs found in the round before by all known pairs
    and keeps those not yet known. That doubles the length of the paths
    covered, so rounds grow with its logarithm. Every round's new pairs are
    checkpointed to the shared checkpoint folder, which keeps plans short and
    survives lost executors. Reaching ``max_rounds`` with new pairs still
    appearing raises instead of returning a partial closure.
    """
    shared_dir(edges.sparkSession)
    known = delta = edges.select("src", "dst").distinct().checkpoint()
    for _ in range(max_rounds):
        onward = known.select(F.col("src").alias("via"), F.col("dst").alias("to"))
        extended = delta.join(onward, F.col("dst") == F.col("via")).select("src", F.col("to").alias("dst")).distinct()
        fresh = extended.join(known, ["src", "dst"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        delta = fresh
    raise RoundLimitReached(f"closure still growing after {max_rounds} rounds")


def reach_counts(closure: DataFrame) -> DataFrame:
    """``(vertex, reach)``: distinct vertices reachable from each source."""
    return closure.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("reach"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """``(vertex, group_id, size)``: vertices joined by edges in any direction,
    under the smallest vertex of their group.

    In each round every vertex picks the first of itself and its neighbours in
    a random order, and all that pick the same one become one vertex. Vertices
    fall to a fraction each round, also in a long chain, and those around a hub
    merge at once. Picking is a partial minimum, and edges only get fewer, so
    a hub never gathers its neighbours in one place. Afterwards the picks are
    followed from the last round back to the first.
    """
    spark = edges.sparkSession
    rest = materialize(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct(), spark, "edges")
    picks = []
    while not rest.isEmpty():
        order = lambda v: F.struct(F.xxhash64(v, F.lit(len(picks))), F.col(v).alias("vertex"))
        ends = rest.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("first")).select("a", F.least("first", order("a"))["vertex"].alias("pick"))
        picks.append(materialize(first, spark, "picks"))
        ahead, behind = picks[-1], picks[-1].withColumnsRenamed({"a": "b", "pick": "other"})
        moved = rest.join(ahead, "a").join(behind, "b").where("pick != other")
        rest = materialize(moved.select(F.least("pick", "other").alias("a"), F.greatest("pick", "other").alias("b")).distinct(), spark, "edges")
    if not picks:
        return edges.select(F.col("src").alias("vertex"), F.col("src").alias("group_id"), F.lit(0).cast("bigint").alias("size"))
    last = picks.pop()
    while picks:
        onward = last.select(F.col("a").alias("pick"), F.col("pick").alias("end"))
        last = materialize(picks.pop().join(onward, "pick", "left").select("a", F.coalesce("end", "pick").alias("pick")), spark, "picks")
    groups = last.groupBy("pick").agg(F.min("a").alias("group_id"), F.count(F.lit(1)).alias("size"))
    return last.join(groups, "pick").select(F.col("a").alias("vertex"), "group_id", "size")


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, every: int = 8) -> DataFrame:
    """``(vertex, rank)`` with ``rank = 1 - damping + damping * (the ranks of
    those linking here, each divided by its number of links)``.

    Ranks start at ``1 - damping`` and only grow. Once no rank grows by more
    than ``tolerance`` times that start in a round, what all later rounds would
    add is at most ``tolerance`` of each rank, whatever the graph's shape, as
    they pass on such a growth just as the first rounds passed on the start.
    Every ``every`` rounds the ranks are written and the growth is checked.
    """
    spark = edges.sparkSession
    start = 1 - damping
    once = edges.select("src", "dst").distinct()
    links = once.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    paths = materialize(once.join(links, "src").select(F.col("src").alias("vertex"), "dst", (damping / F.col("links")).alias("share")), spark, "paths")
    vertices = once.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    base = materialize(vertices.withColumn("rank", F.lit(start)), spark, "ranks")
    ranks = base.withColumn("growth", F.lit(start))
    while not ranks.where(F.col("growth") > tolerance * start).isEmpty():
        before = ranks.select("vertex", "rank")
        for _ in range(every):
            last = before
            passed = last.join(paths, "vertex").select(F.col("dst").alias("vertex"), (F.col("rank") * F.col("share")).alias("rank"))
            before = passed.unionByName(base).groupBy("vertex").agg(F.sum("rank").alias("rank"))
        grown = before.join(last.withColumnRenamed("rank", "last"), "vertex")
        ranks = materialize(grown.select("vertex", "rank", (F.col("rank") - F.col("last")).alias("growth")), spark, "ranks")
    return ranks.select("vertex", "rank")
