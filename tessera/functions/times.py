"""Packed ``yyyyMMddHHmmss`` times, as they appear in station and web logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def packed_timestamp(packed: Column) -> Column:
    """A ``yyyyMMddHHmmss`` number as a wall-clock timestamp without zone.

    Impossible times (month 13, 30 February, second 60, ...) give NULL.
    """
    p = packed.cast("bigint")
    # A second of 60 would otherwise be the next minute's first.
    return F.when(p % 100 < 60, F.try_make_timestamp_ntz(
        (p / F.lit(10**10)).cast("int"),
        ((p / F.lit(10**8)).cast("bigint") % 100).cast("int"),
        ((p / F.lit(10**6)).cast("bigint") % 100).cast("int"),
        ((p / F.lit(10**4)).cast("bigint") % 100).cast("int"),
        ((p / F.lit(100)).cast("bigint") % 100).cast("int"),
        (p % 100).cast("decimal(8,6)"),
    ))


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, read
    on its own wall clock. Built from the day number and the clock fields,
    because date arithmetic on timestamps goes through the session time
    zone and would shift across daylight-saving changes."""
    t = ts.cast("timestamp_ntz")
    day = F.unix_date(F.to_date(t)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 on the same wall clock."""
    return F.floor(wall_micros(ts) / F.lit(1_000_000)).cast("bigint")


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds from 1970-01-01 00:00:00 on the same wall clock."""
    return F.floor(wall_micros(ts) / F.lit(1_000)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the same wall clock."""
    return wall_micros(ts)


def packed_seconds(packed: Column) -> Column:
    """Seconds since 1970 of a packed time, read on its own wall clock."""
    return epoch_seconds(packed_timestamp(packed))


def packed_text_timestamp(text: Column, millis: bool = False) -> Column:
    """Parse ``yyyyMMddHHmmss`` (or ``yyyyMMddHHmmssSSS``) text.

    The text must be exactly 14 (17) ASCII digits forming a real time;
    anything else gives NULL.
    """
    n = 17 if millis else 14
    digits = text.rlike(f"^[0-9]{{{n}}}\\z")

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    secs = F.substring(text, 13, 2)
    if millis:
        secs = F.concat(secs, F.lit("."), F.substring(text, 15, 3))
    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), secs.cast("decimal(8,6)")
    )
    return F.when(digits & (part(13, 2) < 60), ts)


def from_wall_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01
    00:00:00, built from its date and time of day."""
    day = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    rest = micros - day * F.lit(86_400_000_000)
    date = F.date_from_unix_date(day.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (rest / F.lit(3_600_000_000)).cast("int"),
        ((rest / F.lit(60_000_000)).cast("bigint") % 60).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
