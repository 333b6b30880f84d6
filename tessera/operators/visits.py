"""Grouping the events of a user, device or client into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _cut(rows: DataFrame, key: list[str], start: str, end: str, gap: int) -> DataFrame:
    """``rows`` with a number ``_visit`` that rises wherever more than ``gap`` lies between two rows of a key."""
    order = Window.partitionBy(*key).orderBy(start, end)
    apart = F.coalesce(F.col(start) - F.lag(end).over(order) > gap, F.lit(False)).cast("int")
    return rows.withColumn("_apart", apart).withColumn("_visit", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def visits(events: DataFrame, key: str, at: str, gap: int, totals: dict[str, Column], span: int = HOUR) -> DataFrame:
    """``(key, start, end, *totals)``: events of a key at most ``gap`` apart from the next form one visit.

    ``at`` is a number, such as microseconds; ``totals`` are numbers to add up
    for each event. Events are first put together within stretches of ``span``,
    which leaves a few pieces of visits for each; only those meet per key. So
    one key with most of the events is spread over many tasks.
    """
    rows = events.select(F.col(key), F.col(at).alias("start"), F.col(at).alias("end"), *(c.alias(t) for t, c in totals.items()))
    sums = [F.min("start").alias("start"), F.max("end").alias("end"), *(F.sum(t).alias(t) for t in totals)]
    spans = rows.withColumn("_span", F.floor(F.col("start") / span))
    pieces = _cut(spans, [key, "_span"], "start", "end", gap).groupBy(key, "_span", "_visit").agg(*sums).drop("_span", "_visit")
    return _cut(pieces, [key], "start", "end", gap).groupBy(key, "_visit").agg(*sums).drop("_visit")
