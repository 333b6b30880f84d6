"""Streaming jobs over tables read as streams of files.

Each job starts a query that processes the input available now into a
folder of per-batch results under a checkpoint, then returns the final
totals. Started again with the same folders, a job resumes where it
stopped. ``source`` names a folder whose Parquet files keep arriving;
``max_files`` caps the files taken per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.dwell import split_station_events
from tessera.plans.geoip import RULES_SQL, ip_num_sql, ip_rules
from tessera.plans.mobility import STATION_EVENTS_SQL
from tessera.session import run_dir
from tessera.sources.tables import BS_LOG_SCHEMA
from tessera.streaming import counts, runner
from tessera.streaming.sources import kafka_records, parquet_stream, topic_lines

STREAM_LOG_SCHEMA = "arrived timestamp_ntz, value string"
TOPIC_SCHEMA = "offset bigint, key binary, value binary, topic string, partition int, timestamp timestamp_ntz"
WEB_LOG_TOPICS = ("weblog", "weblog-app")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _source(data_dir: str, table: str, source: str | None) -> str:
    """The table in ``data_dir``, be it one file or a folder of files, or the
    folder ``source``; files may keep arriving in either folder."""
    # A stream takes a folder or a pattern, never a single file: this pattern has one match, the table's path.
    return source or f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    return out_dir or run_dir(spark, f"{name}_out"), checkpoint or run_dir(spark, f"{name}_checkpoint")


def stream_url_running_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running requests per URL (field 6) over the streamed web log, all
    totals emitted after each batch."""
    out, ckpt = _folders(spark, "url_counts", out_dir, checkpoint)
    lines = parquet_stream(spark, _source(data_dir, "stream_log", source), schema=STREAM_LOG_SCHEMA, max_files=max_files)
    runner.run_available(counts.url_counts(lines.select("value")), out, ckpt, "complete")
    return runner.latest_complete(spark, out)


def stream_batch_word_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Word counts per two-second interval of arrival time. The input ends
    here, so all its intervals are closed; ``closed_intervals`` reads those of
    a stream that goes on."""
    out, ckpt = _folders(spark, "interval_words", out_dir, checkpoint)
    lines = parquet_stream(spark, _source(data_dir, "stream_log", source), schema=STREAM_LOG_SCHEMA, max_files=max_files)
    runner.run_available(lines, out, ckpt, "append", per_batch=counts.interval_word_counts)
    return runner.summed_batches(spark, out, ["batch_start", "word"], "n")


def closed_intervals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Word counts of the intervals that a later arrival has closed. Rows that
    arrive later still are added when the counts are read again."""
    totals = runner.summed_batches(spark, out_dir, ["batch_start", "word"], "n")
    newest = runner.batches(spark, out_dir).agg(F.max("batch_start").alias("_newest"))
    return totals.join(F.broadcast(newest), F.col("batch_start") < F.col("_newest")).drop("_newest")


def stream_running_word_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Word totals since the start of the streamed documents."""
    out, ckpt = _folders(spark, "running_words", out_dir, checkpoint)
    docs = parquet_stream(spark, _source(data_dir, "documents", source), schema=DOCUMENTS_SCHEMA, max_files=max_files)
    runner.run_available(counts.text_word_counts(docs), out, ckpt, "complete")
    return runner.latest_complete(spark, out)


def stream_status_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Requests and bytes per hour and response status over the streamed web
    log. Lines up to a day late count in their own hour, and lines sent again
    count once; ``rejected_requests`` reads the lines set aside."""
    out, ckpt = _folders(spark, "status_report", out_dir, checkpoint)
    lines = parquet_stream(spark, _source(data_dir, "stream_log", source), schema=STREAM_LOG_SCHEMA, max_files=max_files)
    runner.run_available(counts.distinct_requests(lines), out, ckpt, "append", per_batch=counts.status_partials)
    return counts.status_totals(runner.batches(spark, out)).select("hour", "status", "requests", "bytes")


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that ``stream_status_report`` set aside, and how often each came."""
    found = runner.batches(spark, out_dir).where("rejected is not null")
    return found.groupBy(F.col("rejected").alias("value")).agg(F.sum("requests").alias("n"))


def kafka_url_running_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
    topics: Sequence[str] = WEB_LOG_TOPICS,
) -> DataFrame:
    """Running requests per URL over web-log records kept as a table of topic
    records; ``follow_topic_urls`` does the same on a live broker."""
    out, ckpt = _folders(spark, "topic_url_counts", out_dir, checkpoint)
    records = parquet_stream(spark, _source(data_dir, "topic_log", source), schema=TOPIC_SCHEMA, max_files=max_files)
    runner.run_available(counts.url_counts(topic_lines(records, topics)), out, ckpt, "complete")
    return runner.latest_complete(spark, out)


def follow_topic_urls(
    spark: SparkSession, servers: str, out_dir: str, checkpoint: str, topics: Sequence[str] = WEB_LOG_TOPICS
) -> StreamingQuery:
    """Count requests per URL over Kafka ``topics`` until stopped, giving all
    totals every two seconds; ``runner.latest_complete`` reads the newest."""
    lines = topic_lines(kafka_records(spark, servers, topics), topics)
    return runner.start(counts.url_counts(lines), out_dir, checkpoint, "complete", available_now=False, interval="2 seconds")


def stream_region_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running requests per region over the streamed web log."""
    out, ckpt = _folders(spark, "region_hits", out_dir, checkpoint)
    lines = parquet_stream(spark, _source(data_dir, "stream_log", source), schema=STREAM_LOG_SCHEMA, max_files=max_files)
    runner.run_available(counts.region_counts(lines, ip_rules(spark, data_dir)), out, ckpt, "complete")
    return runner.latest_complete(spark, out)


def stream_station_dwell(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running dwell per (phone, station) over the streamed station log;
    each batch emits the totals it changed."""
    out, ckpt = _folders(spark, "station_dwell", out_dir, checkpoint)
    log = parquet_stream(spark, _source(data_dir, "bs_log", source), schema=BS_LOG_SCHEMA, max_files=max_files)
    events, _rejected = split_station_events(log)
    runner.run_available(counts.station_dwell(events), out, ckpt, "update")
    return runner.latest_updates(spark, out, ["phone", "station"])


# DuckDB statements stating the final totals of the streams above.
STREAM_URL_RUNNING_COUNT_SQL = """
WITH f AS (SELECT string_split(value, ' ') AS f FROM stream_log)
SELECT f[7] AS url, CAST(count(*) AS BIGINT) AS hits FROM f WHERE len(f) >= 7 GROUP BY f[7]
"""
STREAM_BATCH_WORD_COUNT_SQL = """
WITH w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(arrived) / 2000000) * 2000000 AS BIGINT)) AS batch_start,
         unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM stream_log)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY batch_start, word
"""
STREAM_STATUS_REPORT_SQL = r"""
WITH p AS (
  SELECT DISTINCT value, regexp_extract(value,
    '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\] "[^"]*" ([0-9]{3}) ([0-9]+|-)( .*)?$',
    ['own', 'status', 'bytes', 'more'], 's') AS r, arrived
  FROM stream_log),
t AS (SELECT value, r, arrived, try_strptime(r.own, '%d/%b/%Y:%H:%M:%S') AS own FROM p WHERE r.own <> ''),
u AS (SELECT DISTINCT value, r, own FROM t WHERE own IS NOT NULL AND arrived <= own + INTERVAL 24 HOUR)
SELECT date_trunc('hour', own) AS hour, CAST(r.status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN r.bytes = '-' THEN 0 ELSE CAST(r.bytes AS BIGINT) END) AS BIGINT) AS bytes
FROM u GROUP BY ALL
"""
KAFKA_URL_RUNNING_COUNT_SQL = """
WITH f AS (SELECT string_split(decode(value), ' ') AS f FROM topic_log
           WHERE topic IN ('weblog', 'weblog-app') AND value IS NOT NULL)
SELECT f[7] AS url, CAST(count(*) AS BIGINT) AS hits FROM f WHERE len(f) >= 7 GROUP BY f[7]
"""
STREAM_REGION_HITS_SQL = f"""
WITH {RULES_SQL},
a AS (SELECT {ip_num_sql("string_split(value, ' ')[1]")} AS num FROM stream_log)
SELECT region, CAST(count(*) AS BIGINT) AS hits FROM a JOIN rules ON num BETWEEN lo AND hi GROUP BY region
"""
STREAM_STATION_DWELL_SQL = (
    "WITH "
    + STATION_EVENTS_SQL
    + """
SELECT phone, station, CAST(sum(CASE WHEN is_enter THEN -s ELSE s END) AS BIGINT) AS dwell,
       CAST(count(*) AS BIGINT) AS events
FROM ev GROUP BY phone, station
"""
)
