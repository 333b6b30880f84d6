"""Dwell time at base stations from enter/leave events.

A station log row is ``(phone, time, station, flag)`` with ``time`` packed as
``yyyyMMddHHmmss`` and flag ``"1"`` for an enter; any other flag, NULL
included, is a leave. A phone's dwell at a station is the sum of its leave
times minus the sum of its enter times, so the job needs no pairing and runs
as one partial-then-final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.functions.times import packed_seconds, packed_timestamp


def split_station_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable events and the rows set aside (NULL phone, time or station, or
    a time that is not a real ``yyyyMMddHHmmss`` value)."""
    secs = packed_seconds(F.col("time"))
    tagged = log.withColumn("seconds", secs)
    ok = (
        F.col("phone").isNotNull()
        & F.col("station").isNotNull()
        & F.col("time").isNotNull()
        & F.col("seconds").isNotNull()
    )
    events = tagged.where(ok).withColumn("is_enter", F.coalesce(F.col("flag") == "1", F.lit(False)))
    rejected = tagged.where(~ok).drop("seconds")
    return events, rejected


def dwell_totals(events: DataFrame, packed: bool = False) -> DataFrame:
    """``(phone, station, dwell_seconds, [dwell_packed,] enters, leaves, balanced)``.

    ``dwell_packed`` repeats the sum on the raw packed numbers, the unit older
    reports used; it is not a duration.
    """
    sign = F.when(F.col("is_enter"), F.lit(-1)).otherwise(F.lit(1))
    aggs = [F.sum(sign * F.col("seconds")).cast("bigint").alias("dwell_seconds")]
    if packed:
        aggs.append(F.sum(sign * F.col("time")).cast("bigint").alias("dwell_packed"))
    aggs += [
        F.count_if(F.col("is_enter")).alias("enters"),
        F.count_if(~F.col("is_enter")).alias("leaves"),
    ]
    out = events.groupBy("phone", "station").agg(*aggs)
    return out.withColumn("balanced", F.col("enters") == F.col("leaves"))


def dwell_seconds(events: DataFrame) -> DataFrame:
    """``(phone, station, dwell)`` in seconds."""
    sign = F.when(F.col("is_enter"), F.lit(-1)).otherwise(F.lit(1))
    return events.groupBy("phone", "station").agg(
        F.sum(sign * F.col("seconds")).cast("bigint").alias("dwell")
    )


def with_next(rows: DataFrame, group: str, order: Sequence[str], span: int = 3600) -> DataFrame:
    """``rows`` with a struct ``next`` of the ``order`` columns of the row after
    each in its group; ``order`` starts with a number, and rows equal in all of
    it count once.

    The next row is found inside windows of ``span`` along that number, so one
    busy group is spread over many tasks. The last row of a window takes the
    first one of the group's next non-empty window, however far away; only such
    first and last rows are brought together by group.
    """

    def following(window: WindowSpec) -> Column:
        return F.struct(*[F.lead(c).over(window).alias(c) for c in order])

    part = Window.partitionBy(group, "_span").orderBy(*order)
    spans = rows.withColumn("_span", F.floor(F.col(order[0]) / span))
    within = spans.withColumn("_first", F.lag(order[0]).over(part).isNull()).withColumn("next", following(part))
    within = within.withColumn("_last", F.col("next")[order[0]].isNull())
    inner = within.where(~F.col("_last") & (F.col("next") != F.struct(*order)))
    edges = within.where(F.col("_first") | F.col("_last")).drop("next")
    across = edges.withColumn("next", following(Window.partitionBy(group).orderBy(*order, "_last"))).where("_last")
    return inner.select(*rows.columns, "next").union(across.select(*rows.columns, "next"))


def station_stays(events: DataFrame, span: int = 3600) -> DataFrame:
    """``(phone, station, entered, left, enter_time, leave_time)``: an enter
    immediately followed, in the phone's event order (time, then leaves before
    enters, then station), by a leave at the same station. ``entered`` and
    ``left`` are seconds, the times stay packed."""
    known = events.select("phone", "station", "time", "seconds", "is_enter")
    paired = with_next(known, "phone", ["seconds", "is_enter", "station", "time"], span).where(
        F.col("is_enter") & ~F.col("next.is_enter") & (F.col("next.station") == F.col("station"))
    )
    return paired.select(
        "phone",
        "station",
        F.col("seconds").alias("entered"),
        F.col("next.seconds").alias("left"),
        F.col("time").alias("enter_time"),
        F.col("next.time").alias("leave_time"),
    )


def paired_stays(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Individual stays with their wall-clock times and length in seconds."""
    return station_stays(events, bucket_seconds).select(
        "phone",
        "station",
        packed_timestamp(F.col("enter_time")).alias("enter_time"),
        packed_timestamp(F.col("leave_time")).alias("leave_time"),
        (F.col("left") - F.col("entered")).cast("bigint").alias("seconds"),
    )


def stay_hours(stays: DataFrame) -> DataFrame:
    """``(phone, station, hour, start, end)``: ``station_stays`` cut at full
    hours, with ``hour`` in hours since 1970 and seconds within it."""
    hours = F.sequence(F.floor(F.col("entered") / 3600), F.floor((F.col("left") - 1) / 3600))
    parts = stays.where("left > entered").select("phone", "station", "entered", "left", F.explode(hours).alias("hour"))
    start = F.greatest(F.col("entered") - F.col("hour") * 3600, F.lit(0))
    end = F.least(F.col("left") - F.col("hour") * 3600, F.lit(3600))
    return parts.select("phone", "station", "hour", start.alias("start"), end.alias("end"))


def homes_and_workplaces(stays: DataFrame) -> DataFrame:
    """``(phone, home, workplace)``: where each phone stays longest between 22
    and 6 o'clock, and between 9 and 17 o'clock from Monday to Friday. NULL
    without such a stay; of equals the lowest station."""
    hour = F.pmod(F.col("hour"), F.lit(24))
    monday_first = F.pmod(F.floor(F.col("hour") / 24) + 3, F.lit(7))  # 1970 began on a Thursday
    night = (hour >= 22) | (hour < 6)
    work = hour.between(9, 16) & (monday_first < 5)
    length = F.col("end") - F.col("start")
    parts = stay_hours(stays).where(night | work)
    spent = parts.groupBy("phone", "station").agg(F.sum(F.when(night, length)).alias("night"), F.sum(F.when(work, length)).alias("work"))
    most = lambda period: F.min_by("station", F.when(F.col(period) > 0, F.struct(-F.col(period), F.col("station"))))
    return spent.groupBy("phone").agg(most("night").alias("home"), most("work").alias("workplace"))


def hourly_load(stays: DataFrame) -> DataFrame:
    """``(station, hour, phones, phone_seconds, peak)`` of ``station_stays``,
    with ``hour`` in hours since 1970.

    The stays of one station and hour are brought together once, and all three
    figures come from a sweep over the moments at which phones come and go. Sums
    up to a moment take in all changes of its second; the last one has the totals.
    """
    hour = ["station", "hour"]
    before = F.lag("phone").over(Window.partitionBy(*hour).orderBy("phone"))
    parts = stay_hours(stays).withColumn("new", F.when(before == F.col("phone"), 0).otherwise(1))
    come = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.col("new").alias("phones"))
    go = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("phones"))
    until = Window.partitionBy(*hour).orderBy("at")
    sums = parts.select(*hour, F.inline(F.array(come, go))).select(
        *hour,
        F.sum("phones").over(until).alias("phones"),
        F.sum(-F.col("at") * F.col("change")).over(until).alias("phone_seconds"),
        F.sum("change").over(until).alias("present"),
        F.lead("at").over(until).isNull().alias("last"),
        "at",
    )
    peak = F.max("present").over(until)
    return sums.withColumn("peak", peak).where("last").select(*hour, "phones", "phone_seconds", "peak")


def station_moves(stays: DataFrame, span: int = 3600) -> DataFrame:
    """``(phone, from_station, to_station, seconds)``: a phone's consecutive
    stays at different stations, with the time from leaving to entering."""
    linked = with_next(stays.select("phone", "station", "entered", "left"), "phone", ["entered", "left", "station"], span)
    return linked.where(F.col("next.station") != F.col("station")).select(
        "phone", F.col("station").alias("from_station"), F.col("next.station").alias("to_station"), (F.col("next.entered") - F.col("left")).alias("seconds")
    )
