"""Ranking within groups and positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Consecutive ranks 1, 2, ... inside each group; ``order`` must break ties."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group. Filtering ``row_number`` directly
    lets Spark plan a partial group limit before the shuffle, so a hot group
    sends at most ``k`` rows per map task."""
    return rank_within(df, group, order, name).where(F.col(name) <= k)


def global_positions(
    spark: SparkSession, df: DataFrame, order: Sequence[Column], name: str = "pos", keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Number all rows 1, 2, ... in a total order without a single-task window.

    The rows are range-partitioned and sorted by ``order``; each row gets its
    partition id and its index inside the partition, the sorted table is
    written once, then every partition's offset comes from a table of one
    count per partition. Only the columns ``keep`` are written, so that wide
    ones can take part in the order alone.
    """
    sorted_rows = df.orderBy(*order).select(
        *keep,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    stored = materialize(sorted_rows, spark, "positions")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    out = stored.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + local + 1)
    return out.drop("_part", "_mono", "_offset")
