"""Approximate aggregates that stay exact where answers are small."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def distinct_per_group(df: DataFrame, group: str, value: str, name: str, entries: int = 14) -> DataFrame:
    """Number of distinct ``value`` per ``group``, in one pass.

    Theta sketches of ``2 ** entries`` hashes are built per task and merged:
    groups with fewer distinct values are counted exactly, larger ones within
    about 1 %. A sketch takes 128 KiB at most, whatever the group's size.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))  # a sketch would skip empty text
    return df.groupBy(group).agg(F.round(F.theta_sketch_estimate(F.theta_sketch_agg(hashed, entries))).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with counts that are at
    most ``error * N`` too low.

    Each task keeps a table of at most ``2 / error`` counters. When new keys
    overfill it, all counters are lowered by the largest one that has to go,
    and those at zero leave. Every such step takes its amount from more than
    ``1 / error`` counters, so a key loses less than ``error`` of the task's
    rows, and the summed counts are less than ``error * N`` too low. Keys whose
    estimate reaches ``support - error`` are returned, which includes every
    true heavy hitter and nothing under ``support - error``. The table is read
    once, and memory and reports don't grow with the number of keys.
    """
    size = math.ceil(1 / error)

    def local_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            held = held.add(batch[key].value_counts(), fill_value=0).astype("int64")
            if len(held) > 2 * size:
                held = held - held.nlargest(size + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"k": [*held.index, None], "c": [*held, 0], "n": [0] * len(held) + [rows]})

    reports = materialize(df.select(key).mapInPandas(local_counts, "k string, c long, n long"), df.sparkSession, "heavy_hitters")
    total = reports.agg(F.sum("n")).first()[0] or 0
    summed = reports.where(F.col("k").isNotNull()).groupBy("k").agg(F.sum("c").alias("hits"))
    return summed.where(F.col("hits") >= (support - error) * total).select(
        F.col("k").alias(key), F.col("hits").cast("bigint").alias("hits")
    )
