"""Items liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_within

#: Items of one user that a single row holds.
BLOCK_ITEMS = 256


def shared_users(likes: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(a, b, shared_users)`` of all items ``a < b`` that a user likes both.

    ``likes`` holds every ``(user_id, item_id)`` once. A user's items are cut
    into blocks, and each two blocks meet under a key of their own, so the
    pairs of a busy user are spread over tasks. Pairs are counted in the task
    that makes them: at most one row per task and pair of items is shuffled,
    however many users share them.
    """
    users = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int").alias("block")
    lists = likes.join(users, "user_id").groupBy("user_id", "blocks", block).agg(F.collect_list("item_id").alias("items"))
    left = lists.select("user_id", F.col("items").alias("left"), F.col("block").alias("own"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    met = left.join(lists.drop("blocks"), ["user_id", "block"])
    one = met.select("items", (F.col("own") == F.col("block")).alias("same"), F.explode("left").alias("x"))
    two = one.select("same", "x", F.explode("items").alias("y")).where(~F.col("same") | (F.col("x") < F.col("y")))
    return two.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("shared_users"))


def most_similar(likes: DataFrame, k: int = 5) -> DataFrame:
    """``(item_id, rank, similar_id, similarity, shared_users)``: the ``k``
    most similar items of each item.

    Similarity is the number of users who like both items, divided by the
    number who like at least one; ties go to the smaller id. Fractions are
    compared in steps of 10**-18, which tells all of them apart while at most
    10**9 users like an item.
    """
    pairs = shared_users(likes)
    sizes = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("item_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.withColumn("either", F.col("n_a") + F.col("n_b") - F.col("shared_users"))
    pairs = pairs.withColumn("steps", F.expr("CAST(shared_users AS DECIMAL(19, 0)) * CAST(1e18 AS DECIMAL(19, 0)) DIV either"))
    ends = F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_id")))
    both = pairs.select("shared_users", "either", "steps", F.inline(ends))
    best = top_within(both, ["item_id"], [F.desc("steps"), F.asc("similar_id")], k)
    return best.select("item_id", "rank", "similar_id", (F.col("shared_users") / F.col("either")).alias("similarity"), "shared_users")
