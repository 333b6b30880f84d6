"""Rating matrix factorization with MLlib ALS, and what it feeds."""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_positions
from tessera.session import materialize

def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, item) the latest rating, ties by the higher rating; pairs
    whose latest rating is NULL are dropped."""
    w = Window.partitionBy("user_id", "item_id").orderBy(F.desc("rated_at"), F.desc_nulls_last("rating"))
    latest = ratings.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


def numbered(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings under ids that MLlib takes, which have 31 bits, with the tables
    ``(id, number)`` of users and items. Numbers keep the order of the ids."""
    spark = ratings.sparkSession

    def numbers(col: str) -> DataFrame:
        ids = ratings.select(F.col(col).alias("id")).distinct()
        return materialize(global_positions(spark, ids, ["id"], "number"), spark, f"{col}_numbers")

    users, items = numbers("user_id"), numbers("item_id")
    coded = ratings.join(users.select(F.col("id").alias("user_id"), F.col("number").alias("_u")), "user_id")
    coded = coded.join(items.select(F.col("id").alias("item_id"), F.col("number").alias("_i")), "item_id")
    return coded.select(F.col("_u").alias("user_id"), F.col("_i").alias("item_id"), "rating"), users, items


def fit_als(ratings: DataFrame, rank: int = 10, rounds: int = 5, reg: float = 0.01, seed: int = 7) -> ALSModel:
    """ALS with the penalty scaled by each row's rating count (MLlib's
    weighted-lambda form); each round solves items, then users."""
    als = ALS(
        rank=rank,
        maxIter=rounds,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        seed=seed,
        coldStartStrategy="drop",
    )
    data = ratings.select(
        F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"), "rating"
    )
    return als.fit(data)


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, factors)`` for every user and item of the model."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"), F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("factors")
        )

    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "item"))


def recommend_unrated(model: ALSModel, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` best-scored items among those the user has not
    rated, exactly.

    A user who rated ``r`` items needs at most ``k + r`` overall
    recommendations. Users are grouped by ``r`` rounded up to a power of two
    and each group asks MLlib's blocked top-k for ``k + 2**t`` items, so the
    candidates stay within about twice the ratings plus ``k`` per user.
    """
    users = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_r"))
    tiered = users.withColumn("_tier", F.ceil(F.log2(F.col("_r") + 1)).cast("int"))
    tiers = sorted(r._tier for r in tiered.select("_tier").distinct().collect())
    parts = []
    for t in tiers:
        subset = tiered.where(F.col("_tier") == t).select(F.col("user_id").cast("int").alias("user"))
        recs = model.recommendForUserSubset(subset, k + 2**t)
        parts.append(recs.select("user", F.explode("recommendations").alias("r")))
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    cands = cands.select(
        F.col("user").cast("bigint").alias("user_id"),
        F.col("r.item").cast("bigint").alias("item_id"),
        F.col("r.rating").cast("double").alias("score"),
    )
    unrated = cands.join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = unrated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "item_id", "score")


def factor_rmse(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``(n, rmse)`` of ``user . item`` predictions against ``ratings``;
    ``users`` is ``(user_id, u)`` and ``items`` ``(item_id, v)`` with factor
    arrays of equal length."""
    joined = ratings.join(users, "user_id").join(items, "item_id")
    pred = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    err = F.col("rating") - pred
    return joined.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def mean_baseline_rmse(ratings: DataFrame) -> float:
    """RMSE of predicting each item's mean rating, for comparison."""
    w = Window.partitionBy("item_id")
    r = ratings.withColumn("_m", F.avg("rating").over(w))
    v = r.agg(F.avg((F.col("rating") - F.col("_m")) ** 2)).first()[0]
    return math.sqrt(v or 0.0)
