"""Parsers for the raw line tables: click log, access log and IP rules.

Each parser returns ``(rows, rejected)``: typed rows and the raw lines set
aside because they cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ipv4 import ipv4_number
from tessera.functions.text import fields
from tessera.functions.times import packed_text_timestamp
from tessera.functions.urls import url_host

ACCESS_FIELDS = ["ip", "host", "path", "agent", "referer"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# What follows the client in a common log line: time, request, status, size and perhaps more.
_REQUEST = rf'^[^\[]*\[[0-9]{{2}}/({"|".join(MONTHS)})/[0-9]{{4}}(:[0-9]{{2}}){{3}} \+0000\] "[^"]*" [0-9]{{3}} ([0-9]+|-)( |\z)'


def click_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tab-separated ``time<TAB>url[<TAB>...]`` lines to
    ``(clicked_at, url, host)``; lines without a non-empty URL are rejected."""
    f = lines.select("value", fields(F.col("value"), "\t").alias("f"))
    url = F.get(F.col("f"), 1)
    ok = url.isNotNull() & (url != "")
    rows = f.where(ok).select(
        packed_text_timestamp(F.get(F.col("f"), 0)).alias("clicked_at"),
        url.alias("url"),
        url_host(url).alias("host"),
    )
    return rows, f.where(~ok).select("value")


def click_urls(lines: DataFrame) -> DataFrame:
    """The non-empty URL field of every click line, repeats kept."""
    url = F.get(fields(F.col("value"), "\t"), 1)
    return lines.select(url.alias("url")).where(F.col("url").isNotNull() & (F.col("url") != ""))


def access_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pipe-separated access lines to ``(at, ip, host, path, agent, referer)``;
    lines with fewer than six fields are rejected, extra fields ignored."""
    f = lines.select("value", fields(F.col("value"), "|").alias("f"))
    ok = F.size("f") >= 6
    cols = [packed_text_timestamp(F.col("f")[0], millis=True).alias("at")]
    cols += [F.col("f")[i + 1].alias(name) for i, name in enumerate(ACCESS_FIELDS)]
    return f.where(ok).select(*cols), f.where(~ok).select("value")


def access_field(lines: DataFrame, index: int, name: str, min_fields: int | None = None) -> DataFrame:
    """One field of every access line that has it (or ``min_fields``)."""
    f = fields(F.col("value"), "|")
    need = min_fields if min_fields is not None else index + 1
    return lines.where(F.size(f) >= need).select(F.get(f, index).alias(name))


def client_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Access lines with a real time and a valid address to ``(client, time)``,
    the address as a number and the time as written; others are rejected."""
    f = fields(F.col("value"), "|")
    time, client = F.get(f, 0), ipv4_number(F.get(f, 1))
    ok = packed_text_timestamp(time, millis=True).isNotNull() & client.isNotNull()
    tagged = lines.select("value", client.alias("client"), time.alias("time"), F.coalesce(ok, F.lit(False)).alias("ok"))
    return tagged.where("ok").select("client", "time"), tagged.where("not ok").select("value")


def ip_rule_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """IP range rules ``start_ip|end_ip|start_num|end_num|...|province|city|
    district|isp|...`` to ``(lo, hi, region, city, isp)``.

    A rule has at least seven fields and unsigned decimal bounds with
    ``lo <= hi``; exact duplicate lines count once. Header, short and empty
    lines are rejected.
    """
    f = lines.distinct().select("value", fields(F.col("value"), "|").alias("f"))
    lo = F.col("f")[2]
    hi = F.col("f")[3]
    digits = lo.rlike(r"^[0-9]+\z") & hi.rlike(r"^[0-9]+\z")
    tagged = f.where(F.size("f") >= 7).select(
        "value",
        F.when(digits, lo.try_cast("bigint")).alias("lo"),
        F.when(digits, hi.try_cast("bigint")).alias("hi"),
        F.col("f")[6].alias("region"),
        F.get(F.col("f"), 7).alias("city"),
        F.get(F.col("f"), 9).alias("isp"),
    )
    ok = F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    rules = tagged.where(ok).drop("value")
    rejected = f.where(F.size("f") < 7).select("value").unionByName(tagged.where(~ok).select("value"))
    return rules, rejected


def common_log_request(line: Column) -> Column:
    """``(at, hour, status, bytes)`` of a common log line: its own time, that
    time's full hour, the response status and size (``-`` is 0).

    NULL unless the line reads ``[dd/Mon/yyyy:HH:mm:ss +0000] "request" status
    bytes`` from its first bracket on, with a real time, and then ends or goes
    on after a space.
    """
    start = F.instr(line, "[")

    def part(offset: int, length: int) -> Column:
        return F.substring(line, start + offset, F.lit(length))

    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(4, 3)).cast("int")
    day = [part(8, 4).try_cast("int"), month, part(1, 2).try_cast("int"), part(13, 2).try_cast("int")]
    second = part(19, 2).try_cast("int")
    at = F.try_make_timestamp_ntz(*day, part(16, 2).try_cast("int"), second.cast("decimal(8,6)"))
    hour = F.try_make_timestamp_ntz(*day, F.lit(0), F.lit(0).cast("decimal(8,6)"))
    after = r'\] "[^"]*" ([0-9]{3}) ([0-9]+|-)'
    size = F.regexp_extract(line, after, 2)
    size = F.when(size == "-", 0).otherwise(size.try_cast("bigint"))
    status = F.regexp_extract(line, after, 1).try_cast("int")
    ok = line.rlike(_REQUEST) & at.isNotNull() & (second < 60) & size.isNotNull()
    return F.when(ok, F.struct(at.alias("at"), hour.alias("hour"), status.alias("status"), size.alias("bytes")))
