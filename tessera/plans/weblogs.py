"""Click-log reports: hits per URL, top URLs per host, host lists.

``click_log`` holds raw ``yyyyMMddHHmmss<TAB>url`` lines. URLs are counted
as exact strings, and the host is derived once per distinct URL, after the
count, because parsing is the costly step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.text import fields, found_words
from tessera.functions.times import epoch_micros, from_wall_micros
from tessera.functions.urls import url_host, url_path
from tessera.operators.ranking import top_within
from tessera.operators.sketches import heavy_hitters
from tessera.operators.visits import visits
from tessera.session import materialize, run_dir
from tessera.sources.logs import click_records, click_urls
from tessera.sources.tables import read_lines, read_table

# DuckDB statements: the URL field of click lines and the host rule.
CLICK_URLS_SQL = """
urls AS (
  SELECT string_split(value, chr(9))[2] AS url FROM click_log
  WHERE string_split(value, chr(9))[2] IS NOT NULL AND string_split(value, chr(9))[2] <> '')
"""


def _host_sql(col: str) -> str:
    rest = f"substr({col}, instr({col}, '://') + 3)"
    auth = f"regexp_extract({rest}, '^[^/?#]*', 0)"
    return (
        f"CASE WHEN instr({col}, '://') > 0 THEN "
        f"regexp_replace(regexp_replace({auth}, '^.*@', ''), ':[0-9]+$', '') END"
    )


HOST_SQL = _host_sql("url")


def url_hits_of(lines: DataFrame) -> DataFrame:
    """``(host, url, hits)`` for every exact URL."""
    counts = click_urls(lines).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(url_host(F.col("url")).alias("host"), "url", "hits")


def click_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows ``(clicked_at, url, host)``; unreadable lines set aside."""
    rows, _rejected = click_records(read_lines(spark, data_dir, "click_log"))
    return rows


CLICK_LOG_PARSE_SQL = f"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM click_log),
g AS (SELECT f[1] AS t, f[2] AS url FROM f WHERE f[2] IS NOT NULL AND f[2] <> '')
SELECT CASE WHEN regexp_full_match(t, '[0-9]{{14}}') THEN try_strptime(t, '%Y%m%d%H%M%S') END AS clicked_at,
       url, {HOST_SQL} AS host
FROM g
"""


def url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per exact URL, with the URL's host (NULL without a scheme)."""
    return url_hits_of(read_lines(spark, data_dir, "click_log"))


URL_HITS_SQL = f"""
WITH {CLICK_URLS_SQL}
SELECT {HOST_SQL} AS host, url, CAST(count(*) AS BIGINT) AS hits FROM urls GROUP BY url
"""


def top_urls_per_host(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked URLs of every host (ties by URL)."""
    # Spark moves this filter to the log lines; one on ``host`` would parse the host of every click there.
    hits = url_hits(spark, data_dir).where(F.col("url").contains("://"))
    return top_within(hits, ["host"], [F.desc("hits"), F.asc("url")], k).select("host", "url", "hits", "rank")


TOP_URLS_PER_HOST_SQL = f"""
WITH {CLICK_URLS_SQL},
h AS (SELECT {HOST_SQL} AS host, url, CAST(count(*) AS BIGINT) AS hits FROM urls GROUP BY url),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rk FROM h WHERE host IS NOT NULL)
SELECT host, url, hits, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""


def busiest_hosts(spark: SparkSession, data_dir: str, n: int = 3) -> list[str]:
    """The ``n`` hosts with most clicks, ties by host."""
    hosts = (
        url_hits(spark, data_dir)
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.sum("hits").alias("clicks"))
        .orderBy(F.desc("clicks"), "host")
        .limit(n)
    )
    return [r.host for r in hosts.collect()]


def top_urls_for_hosts_of(lines: DataFrame, hosts: Sequence[str], k: int = 3) -> DataFrame:
    """Top ``k`` URLs of the listed hosts only; other hosts' lines are
    dropped before counting."""
    urls = click_urls(lines).withColumn("host", url_host(F.col("url")))
    listed = urls.where(F.col("host").isin(list(hosts)))
    hits = listed.groupBy("host", "url").agg(F.count(F.lit(1)).alias("hits"))
    return top_within(hits, ["host"], [F.desc("hits"), F.asc("url")], k).select("host", "url", "hits", "rank")


def top_urls_for_hosts(spark: SparkSession, data_dir: str, hosts: Sequence[str] | None = None, k: int = 3) -> DataFrame:
    """Top URLs for a list of hosts; by default the three busiest hosts."""
    chosen = list(hosts) if hosts is not None else busiest_hosts(spark, data_dir)
    return top_urls_for_hosts_of(read_lines(spark, data_dir, "click_log"), chosen, k)


TOP_URLS_FOR_HOSTS_SQL = f"""
WITH {CLICK_URLS_SQL},
h AS (SELECT {HOST_SQL} AS host, url, CAST(count(*) AS BIGINT) AS hits FROM urls GROUP BY url),
busy AS (SELECT host FROM h WHERE host IS NOT NULL GROUP BY host ORDER BY sum(hits) DESC, host LIMIT 3),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rk FROM h WHERE host IN (SELECT host FROM busy))
SELECT host, url, hits, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""


def export_per_host(top: DataFrame, path: str) -> None:
    """Write rows into one folder per host, replacing earlier output. Each
    host's rows go to a single task, so every folder holds one file."""
    # The rows are few but the folders many. A fixed number of tasks isn't merged into one for
    # its few bytes, and by the second commit algorithm tasks, not the driver, move their folders.
    tasks = 4 * top.sparkSession.sparkContext.defaultParallelism
    writer = top.repartition(tasks, "host").write.mode("overwrite").partitionBy("host")
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def per_host_url_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 2) -> DataFrame:
    """Each host's ``k`` most clicked URLs, written to that host's folder."""
    top = materialize(top_urls_per_host(spark, data_dir, k), spark, "top_urls")  # written and returned
    export_per_host(top, out_dir or run_dir(spark, "per_host_url_export"))
    return top


PER_HOST_URL_EXPORT_SQL = TOP_URLS_PER_HOST_SQL.replace("rk <= 3", "rk <= 2")


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts seen in the click log, case kept."""
    urls = click_urls(read_lines(spark, data_dir, "click_log"))
    return urls.select(url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull()).distinct()


DISTINCT_HOSTS_SQL = f"""
WITH {CLICK_URLS_SQL}
SELECT DISTINCT {HOST_SQL} AS host FROM urls WHERE instr(url, '://') > 0
"""


def schema_from_names(names: str) -> StructType:
    """A run-time schema of nullable text columns from space-separated names."""
    return StructType([StructField(n, StringType(), True) for n in names.split(" ") if n])


def apply_schema_of(lines: DataFrame, schema: StructType, sep: str = "\t") -> DataFrame:
    """Fill column ``i`` of ``schema`` with field ``i`` of each line; missing
    fields are NULL, surplus fields ignored."""
    f = fields(F.col("value"), sep)
    return lines.select(
        *[F.get(f, i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    )


def apply_schema(spark: SparkSession, data_dir: str, names: str = "ts url extra") -> DataFrame:
    """Click lines under a schema built at run time from ``names``."""
    return apply_schema_of(read_lines(spark, data_dir, "click_log"), schema_from_names(names))


APPLY_SCHEMA_SQL = """
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM click_log)
SELECT f[1] AS ts, f[2] AS url, f[3] AS extra FROM f
"""


def approx_top_urls(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """URLs with at least ``support`` of all clicks, counts within ``error``."""
    return heavy_hitters(click_urls(read_lines(spark, data_dir, "click_log")), "url", support, error)


def host_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per host and calendar day of the click time; lines without a
    host or a valid time are left out."""
    rows, _rejected = click_records(read_lines(spark, data_dir, "click_log"))
    dated = rows.where(F.col("host").isNotNull() & F.col("clicked_at").isNotNull())
    return dated.groupBy("host", F.to_date("clicked_at").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))


HOST_DAILY_CLICKS_SQL = f"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM click_log),
g AS (SELECT f[1] AS t, f[2] AS url FROM f WHERE f[2] IS NOT NULL AND f[2] <> ''),
h AS (SELECT {HOST_SQL} AS host,
             CASE WHEN regexp_full_match(t, '[0-9]{{14}}') THEN try_strptime(t, '%Y%m%d%H%M%S') END AS ts FROM g)
SELECT host, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS clicks
FROM h WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY host, CAST(ts AS DATE)
"""


def host_path_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors of each host read about: clicks per word of the URL paths.
    A click counts once for each word, and words are cut once per URL."""
    hits = url_hits_of(read_lines(spark, data_dir, "click_log")).where("host is not null")
    words = hits.select("host", "hits", F.explode(F.array_distinct(found_words(url_path(F.col("url"))))).alias("word"))
    return words.groupBy("host", "word").agg(F.sum("hits").alias("clicks"))


HOST_PATH_TERMS_SQL = f"""
WITH {CLICK_URLS_SQL},
w AS (SELECT {HOST_SQL} AS host,
             unnest(list_distinct(regexp_extract_all(lower(regexp_extract(url, '://[^/?#]*([^?#]*)', 1)), '\\p{{L}}+'))) AS word
      FROM urls WHERE instr(url, '://') > 0)
SELECT host, word, CAST(count(*) AS BIGINT) AS clicks FROM w GROUP BY host, word
"""


VISIT_GAP = 30 * 60_000_000


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, which half an hour without an event ends, and how
    many purchases each visit led to. Repeated rows count once."""
    events = read_table(spark, data_dir, "events").distinct().where("user_id is not null and ts is not null")
    totals = {"events": F.lit(1), "purchases": (F.coalesce("event_type", F.lit("")) == "purchase").cast("int")}
    found = visits(events.withColumn("at", epoch_micros(F.col("ts"))), "user_id", "at", VISIT_GAP, totals)
    start, end = (from_wall_micros(F.col(c)).alias(f"visit_{c}") for c in ("start", "end"))
    return found.select("user_id", start, end, "events", "purchases")


USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, false) AS apart FROM e),
v AS (SELECT *, sum(apart::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
FROM v GROUP BY user_id, visit
"""
