"""Where phones stay: dwell time per base station, rankings and stays.

Every job reads ``bs_log`` (phone, packed time, station, flag); the flagship
``top_locations`` also reads ``stations`` for coordinates. Rows with a NULL
phone, time or station are set aside; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dwell import (
    dwell_seconds,
    dwell_totals,
    homes_and_workplaces,
    hourly_load,
    paired_stays,
    split_station_events,
    station_moves,
    station_stays,
)
from tessera.functions.times import from_wall_micros
from tessera.operators.ranking import rank_within, top_within
from tessera.operators.sketches import distinct_per_group
from tessera.session import materialize, run_dir
from tessera.sinks.text import write_tuple_lines
from tessera.sources.tables import BS_LOG_SCHEMA, STATIONS_SCHEMA, read_table

# DuckDB statement for the usable station events, shared by the SQL statements below.
STATION_EVENTS_SQL = """
ev AS (
  SELECT phone, station, time, flag,
         CAST(epoch(try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S')) AS BIGINT) AS s,
         coalesce(flag = '1', false) AS is_enter
  FROM bs_log
  WHERE phone IS NOT NULL AND station IS NOT NULL AND time IS NOT NULL
    AND try_strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL),
dw AS (
  SELECT phone, station, CAST(sum(CASE WHEN is_enter THEN -s ELSE s END) AS BIGINT) AS dwell
  FROM ev GROUP BY phone, station)
"""


def station_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bs_log", BS_LOG_SCHEMA)


def station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = split_station_events(station_log(spark, data_dir))
    return events


def top_locations_of(events: DataFrame, stations: DataFrame, k: int = 2) -> DataFrame:
    """Each phone's ``k`` known stations of longest total stay, with
    coordinates. Unknown stations are dropped before ranking, so they never
    take a rank."""
    dwell = dwell_seconds(events)
    known = dwell.join(stations.select("station", "lon", "lat"), "station", "inner")
    ranked = top_within(known, ["phone"], [F.desc("dwell"), F.asc("station")], k)
    return ranked.select("phone", "station", "dwell", "lon", "lat", "rank")


def top_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 2) -> DataFrame:
    """For every phone, the two stations where it stayed longest (seconds),
    with the station coordinates; also written as a text folder of
    ``(phone,station,dwell,lon,lat,rank)`` lines at ``out_dir``."""
    events, _rejected = split_station_events(station_log(spark, data_dir))
    stations = read_table(spark, data_dir, "stations", STATIONS_SCHEMA)
    result = materialize(top_locations_of(events, stations, k), spark, "top_locations")
    write_tuple_lines(result, out_dir or run_dir(spark, "top_locations_text"))
    return result


TOP_LOCATIONS_SQL = (
    "WITH "
    + STATION_EVENTS_SQL
    + """,
j AS (SELECT dw.*, st.lon, st.lat FROM dw JOIN stations st USING (station)),
r AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station) AS rk FROM j)
SELECT phone, station, dwell, lon, lat, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 2
"""
)


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stay per (phone, station) in seconds and in raw packed units,
    with enter and leave counts and whether they balance."""
    return dwell_totals(station_events(spark, data_dir), packed=True)


DWELL_TIME_SQL = (
    "WITH "
    + STATION_EVENTS_SQL
    + """
SELECT phone, station,
       CAST(sum(CASE WHEN is_enter THEN -s ELSE s END) AS BIGINT) AS dwell_seconds,
       CAST(sum(CASE WHEN is_enter THEN -time ELSE time END) AS BIGINT) AS dwell_packed,
       CAST(count(*) FILTER (WHERE is_enter) AS BIGINT) AS enters,
       CAST(count(*) FILTER (WHERE NOT is_enter) AS BIGINT) AS leaves,
       count(*) FILTER (WHERE is_enter) = count(*) FILTER (WHERE NOT is_enter) AS balanced
FROM ev GROUP BY phone, station
"""
)


def rank_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station of every phone ranked by total stay, longest first."""
    dwell = dwell_seconds(station_events(spark, data_dir))
    return rank_within(dwell, ["phone"], [F.desc("dwell"), F.asc("station")]).select(
        "phone", "station", "dwell", "rank"
    )


RANK_STATIONS_SQL = (
    "WITH "
    + STATION_EVENTS_SQL
    + """
SELECT phone, station, dwell,
       CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station) AS INTEGER) AS rank
FROM dw
"""
)


def top_stations(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Each phone's ``k`` stations of longest stay, known or not."""
    dwell = dwell_seconds(station_events(spark, data_dir))
    return top_within(dwell, ["phone"], [F.desc("dwell"), F.asc("station")], k).select(
        "phone", "station", "dwell", "rank"
    )


TOP_STATIONS_SQL = f"SELECT * FROM ({RANK_STATIONS_SQL}) WHERE rank <= 2"


def phone_stays(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Individual stays: each enter paired with the leave right after it at
    the same station, over exact-deduplicated events. ``bucket_seconds`` is
    the time span of the windows one busy phone is split into."""
    return paired_stays(station_events(spark, data_dir), bucket_seconds)


PHONE_STAYS_SQL = """
WITH ev AS (
  SELECT DISTINCT phone, station, time, flag FROM bs_log
  WHERE phone IS NOT NULL AND station IS NOT NULL AND time IS NOT NULL),
e AS (
  SELECT phone, station, time,
         CAST(epoch(strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S')) AS BIGINT) AS s,
         coalesce(flag = '1', false) AS is_enter
  FROM ev),
d AS (SELECT DISTINCT phone, station, time, s, is_enter FROM e),
n AS (
  SELECT *, lead(is_enter) OVER w AS n_enter, lead(station) OVER w AS n_station,
         lead(time) OVER w AS n_time, lead(s) OVER w AS n_s
  FROM d WINDOW w AS (PARTITION BY phone ORDER BY s, is_enter, station, time))
SELECT phone, station,
       strptime(CAST(time AS VARCHAR), '%Y%m%d%H%M%S') AS enter_time,
       strptime(CAST(n_time AS VARCHAR), '%Y%m%d%H%M%S') AS leave_time,
       CAST(n_s - s AS BIGINT) AS seconds
FROM n WHERE is_enter AND NOT n_enter AND n_station = station
"""


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stays, written once for jobs that read them several times."""
    return materialize(station_stays(station_events(spark, data_dir)), spark, "stays")


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each station is in every clock hour: phones present, their
    seconds of presence and the most phones at one moment."""
    load = hourly_load(_stays(spark, data_dir))
    hour_start = from_wall_micros(F.col("hour") * F.lit(3_600_000_000))
    return load.select("station", hour_start.alias("hour_start"), "phones", "phone_seconds", "peak")


STATION_HOURLY_LOAD_SQL = f"""
WITH stays AS ({PHONE_STAYS_SQL}),
parts AS (
  SELECT phone, station, h AS hour_start, greatest(enter_time, h) AS a, least(leave_time, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', enter_time), leave_time - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h
        FROM stays WHERE leave_time > enter_time)),
moments AS (
  SELECT m.station, m.hour_start, m.a, count(*) AS present
  FROM (SELECT DISTINCT station, hour_start, a FROM parts) m
  JOIN parts p ON p.station = m.station AND p.hour_start = m.hour_start AND p.a <= m.a AND p.b > m.a GROUP BY ALL),
peaks AS (SELECT station, hour_start, max(present) AS peak FROM moments GROUP BY ALL)
SELECT station, hour_start, CAST(count(DISTINCT phone) AS BIGINT) AS phones,
       CAST(sum(epoch(b) - epoch(a)) AS BIGINT) AS phone_seconds, CAST(any_value(peak) AS BIGINT) AS peak
FROM parts JOIN peaks USING (station, hour_start) GROUP BY station, hour_start
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between stations: how many, by how many phones, and the mean
    seconds on the way, for every origin and destination."""
    moves = station_moves(_stays(spark, data_dir))
    by_phone = moves.groupBy("from_station", "to_station", "phone").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"))
    total = by_phone.groupBy("from_station", "to_station").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("phones"), F.sum("seconds").alias("seconds"))
    return total.select("from_station", "to_station", "moves", "phones", (F.col("seconds") / F.col("moves")).alias("mean_seconds"))


STATION_FLOWS_SQL = f"""
WITH stays AS ({PHONE_STAYS_SQL}),
n AS (SELECT *, lead(station) OVER w AS to_station, lead(enter_time) OVER w AS next_enter
      FROM stays WINDOW w AS (PARTITION BY phone ORDER BY enter_time))
SELECT station AS from_station, to_station, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT phone) AS BIGINT) AS phones,
       avg(epoch(next_enter) - epoch(leave_time)) AS mean_seconds
FROM n WHERE to_station <> station GROUP BY station, to_station
"""


EARTH_KM = 6371.0


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many phones commute between which home and work stations, and the
    great-circle distance in km (NULL where a station isn't located)."""
    places = homes_and_workplaces(station_stays(station_events(spark, data_dir))).where("home is not null and workplace is not null")
    flows = places.groupBy("home", "workplace").agg(F.count(F.lit(1)).alias("phones"))
    located = read_table(spark, data_dir, "stations", STATIONS_SCHEMA)
    at = lambda name: located.select(F.col("station").alias(name), F.radians("lat").alias(f"{name}_lat"), F.radians("lon").alias(f"{name}_lon"))
    both = flows.join(at("home"), "home", "left").join(at("workplace"), "workplace", "left")
    half = lambda axis: F.pow(F.sin((F.col(f"workplace_{axis}") - F.col(f"home_{axis}")) / 2), 2)
    chord = half("lat") + F.cos("home_lat") * F.cos("workplace_lat") * half("lon")
    distance = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))
    return both.select("home", "workplace", "phones", F.when(chord.isNotNull(), distance).alias("distance_km"))


COMMUTER_FLOWS_SQL = f"""
WITH stays AS ({PHONE_STAYS_SQL}),
parts AS (
  SELECT phone, station, h, epoch(least(leave_time, h + INTERVAL 1 HOUR)) - epoch(greatest(enter_time, h)) AS s
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', enter_time), leave_time - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h
        FROM stays WHERE leave_time > enter_time)),
spent AS (SELECT phone, station, sum(s) FILTER (WHERE hour(h) >= 22 OR hour(h) < 6) AS night,
                 sum(s) FILTER (WHERE hour(h) BETWEEN 9 AND 16 AND isodow(h) <= 5) AS work FROM parts GROUP BY ALL),
home AS (SELECT phone, arg_min(station, (-night, station)) AS home FROM spent WHERE night > 0 GROUP BY phone),
job AS (SELECT phone, arg_min(station, (-work, station)) AS workplace FROM spent WHERE work > 0 GROUP BY phone),
f AS (SELECT home, workplace, count(*) AS phones FROM home JOIN job USING (phone) GROUP BY ALL)
SELECT home, workplace, CAST(phones AS BIGINT) AS phones,
       CASE WHEN a.lat + a.lon + b.lat + b.lon IS NOT NULL THEN
         2 * {EARTH_KM} * asin(least(1.0, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) END AS distance_km
FROM f LEFT JOIN stations a ON a.station = home LEFT JOIN stations b ON b.station = workplace
"""


def approx_station_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct phones per station (exact for small stations)."""
    log = station_log(spark, data_dir).where(F.col("phone").isNotNull() & F.col("station").isNotNull())
    return distinct_per_group(log, "station", "phone", "phones")


def approx_dwell_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per station: phones with a dwell there, and approximate median and
    90th percentile of their total stay (values taken from the data)."""
    dwell = dwell_seconds(station_events(spark, data_dir))
    q = F.percentile_approx("dwell", [0.5, 0.9], accuracy)
    return (
        dwell.groupBy("station")
        .agg(F.count(F.lit(1)).alias("phones"), q.alias("q"))
        .select(
            "station",
            "phones",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )
