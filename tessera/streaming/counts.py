"""Streaming transforms; each also works on a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ipv4 import ipv4_number
from tessera.functions.text import fields, java_split, text_lines
from tessera.functions.times import epoch_micros, from_wall_micros
from tessera.operators.interval_join import join_ranges
from tessera.sources.logs import common_log_request


def url_counts(lines: DataFrame) -> DataFrame:
    """Requests per URL: field 6 of lines split on single spaces (empty
    fields kept, so a doubled space shifts fields); shorter lines skipped."""
    f = fields(F.col("value"), " ")
    urls = lines.where(F.size(f) >= 7).select(F.get(f, 6).alias("url"))
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def line_word_counts(lines: DataFrame) -> DataFrame:
    """Words of each line split on single spaces, counted."""
    words = lines.select(F.explode(java_split(F.col("value"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_word_counts(docs: DataFrame) -> DataFrame:
    """Words of multi-line texts (lines, then single spaces), counted."""
    lines = docs.select(F.explode(text_lines(F.col("text"))).alias("line"))
    words = lines.select(F.explode(java_split(F.col("line"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def interval_word_counts(lines: DataFrame, seconds: int = 2, time_col: str = "arrived") -> DataFrame:
    """Word counts per fixed ``seconds``-long interval of arrival time, with
    no carry-over between intervals. Meant for one micro-batch at a time:
    the counts of an interval add up over the batches it arrived in, so rows
    count however late they come, and no state is kept."""
    # The wall-clock reading taken as UTC: intervals then align to the epoch
    # whatever the session time zone, with no daylight-saving gaps.
    instant = F.timestamp_micros(epoch_micros(F.col(time_col)))
    words = lines.select(instant.alias("_t"), F.explode(java_split(F.col("value"), " ")).alias("word"))
    counts = words.groupBy(F.window("_t", f"{seconds} seconds"), "word").agg(F.count(F.lit(1)).alias("n"))
    start = from_wall_micros(F.unix_micros(F.col("window.start")))
    return counts.select(start.alias("batch_start"), "word", "n")


DAY = 86_400_000_000


def distinct_requests(lines: DataFrame) -> DataFrame:
    """Requests of a log stream ``(arrived, value)``, equal lines once, and the
    lines set aside in ``rejected``: unreadable ones, and those that arrived
    more than a day after their own time.

    A line can be sent again until it is a day old, and is remembered as long.
    That is measured by arrival, which a wrong clock in a line can't move
    forward; so the stream has to come in the order of arrival, give or take a
    day. Lines dated over a day ahead may be sent again for any time: they
    aren't remembered but come as ``ahead``, told apart by ``status_totals``.
    """
    arrived = epoch_micros(F.col("arrived"))
    rows = lines.select(F.timestamp_micros(arrived).alias("seen"), arrived.alias("arrived"), "value", common_log_request(F.col("value")).alias("r"))
    age = F.col("arrived") - epoch_micros(F.col("r.at"))
    rows = rows.select("seen", "value", "r", F.unhex(F.md5("value")).alias("line"), age.alias("age"))
    usual = F.coalesce(F.col("age").between(-DAY, DAY), F.lit(False))
    once = rows.where(usual).withWatermark("seen", "1 day").dropDuplicatesWithinWatermark(["line"])
    request = ["r.hour", "r.status", "r.bytes"]
    ahead = F.when(F.col("age") < 0, F.struct("line", F.col("r.bytes").alias("bytes")))
    rejected = F.when(F.col("r").isNull() | (F.col("age") > 0), F.col("value"))
    rest = rows.where(~usual)
    none = F.lit(None)
    return once.select(*request, none.cast("struct<line:binary,bytes:bigint>").alias("ahead"), none.cast("string").alias("rejected")).unionByName(
        rest.select(*request, ahead.alias("ahead"), rejected.alias("rejected"))
    )


def status_partials(requests: DataFrame) -> DataFrame:
    """One micro-batch of ``distinct_requests`` counted; rejected lines keep their text."""
    count = F.count(F.lit(1)).alias("requests")
    return requests.groupBy("hour", "status", "ahead", "rejected").agg(count, F.sum("bytes").alias("bytes"))


def status_totals(partials: DataFrame) -> DataFrame:
    """Requests and bytes per hour and status from the counts of all batches."""
    counted = partials.where("rejected is null and ahead is null").select("hour", "status", "requests", "bytes")
    ahead = partials.where("rejected is null and ahead is not null").select("hour", "status", "ahead").distinct()
    each = ahead.select("hour", "status", F.lit(1).cast("bigint").alias("requests"), "ahead.bytes")
    return counted.unionByName(each).groupBy("hour", "status").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def region_counts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per region: field 0 of space-split lines as an IPv4
    address, looked up in the (static, broadcast) range rules."""
    ip = F.get(fields(F.col("value"), " "), 0)
    points = lines.select(ipv4_number(ip).alias("ip_num")).where(F.col("ip_num").isNotNull())
    located = join_ranges(points, "ip_num", rules.select("lo", "hi", "region"))
    return located.groupBy("region").agg(F.count(F.lit(1)).alias("hits"))


def station_dwell(events: DataFrame) -> DataFrame:
    """Running dwell seconds and event counts per (phone, station)."""
    sign = F.when(F.col("is_enter"), F.lit(-1)).otherwise(F.lit(1))
    return events.groupBy("phone", "station").agg(
        F.sum(sign * F.col("seconds")).cast("bigint").alias("dwell"), F.count(F.lit(1)).alias("events")
    )
