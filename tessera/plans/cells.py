"""Wide-column loading from ``cell_puts`` and ``members``.

Puts carry text row keys (decimal member ids, so ``"10"`` sorts before
``"2"``), a family, a qualifier, a byte value and an explicit version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import cell_changes, export_ranges, row_history, upsert
from tessera.plans.members import MEMBERS_TO_CELLS_SQL, members_to_cells
from tessera.session import materialize, run_dir
from tessera.sinks.cell_store import FileCellStore, write_partitions
from tessera.sources.logs import client_requests
from tessera.sources.tables import read_lines, read_table

SPLITS = ["2", "4", "6", "8"]

# The first byte of a binary address key at which a new key range begins.
CLIENT_SPLITS = [b"\x40", b"\x80", b"\xc0"]

CELL_PUTS_SCHEMA = "rowkey string, family string, qualifier string, value binary, version bigint"

# DuckDB statement: the newest put of every cell.
CELLS_UPSERT_SQL = """
SELECT rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM cell_puts) WHERE rn = 1
"""


def puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts", CELL_PUTS_SCHEMA)


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells after applying every put to an empty table."""
    return upsert(puts(spark, data_dir))


def cells_bulk_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current cells written as sorted files per row-key range, read back."""
    path = out_dir or run_dir(spark, "cells_bulk_export")
    export_ranges(cells_upsert(spark, data_dir), SPLITS, path)
    back = spark.read.parquet(path)
    return back.select("rowkey", "family", "qualifier", "value", "version", F.col("range_id").cast("int"))


CELLS_BULK_EXPORT_SQL = f"""
SELECT *, CAST((rowkey >= '2')::INT + (rowkey >= '4')::INT + (rowkey >= '6')::INT + (rowkey >= '8')::INT AS INTEGER) AS range_id
FROM ({CELLS_UPSERT_SQL})
"""


def cells_store_writer(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Send every put through one writer per partition (batches of at most
    1000) to a file-backed store, then read the store's cells back."""
    store = FileCellStore(store_dir or run_dir(spark, "cell_store"))
    write_partitions(puts(spark, data_dir), store.open, batch_size=1000)
    return store.read(spark)


CELLS_STORE_WRITER_SQL = CELLS_UPSERT_SQL


def cells_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The puts and deletes that bring the store's member cells (family
    ``f1``) up to date with the member table; none where nothing changed."""
    current = upsert(puts(spark, data_dir).where("family = 'f1'"))
    changes = cell_changes(current, upsert(members_to_cells(spark, data_dir)))
    return changes.select(F.decode("rowkey", "UTF-8").alias("rowkey"), "qualifier", "action", "value", "version")


CELLS_SYNC_SQL = f"""
WITH cur AS (SELECT encode(rowkey) AS rowkey, qualifier, value AS had, version AS since FROM ({CELLS_UPSERT_SQL}) WHERE family = 'f1'),
want AS (
  SELECT rowkey, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, qualifier ORDER BY version DESC, value DESC) AS rn FROM ({MEMBERS_TO_CELLS_SQL}))
  WHERE rn = 1)
SELECT decode(rowkey) AS rowkey, qualifier, CASE WHEN value IS NULL THEN 'delete' ELSE 'put' END AS action, value,
       CASE WHEN value IS NULL THEN since ELSE greatest(version, coalesce(since + 1, version)) END AS version
FROM want FULL JOIN cur USING (rowkey, qualifier) WHERE value IS DISTINCT FROM had
"""


def client_cells(requests: DataFrame) -> DataFrame:
    """Two ``f1`` cells per client, its number of requests and the time of the
    last one, under the address as four bytes: their order is address order."""
    total = requests.groupBy("client").agg(F.count(F.lit(1)).cast("string").alias("hits"), F.max("time").alias("last_seen"))
    cells = total.unpivot(["client"], ["hits", "last_seen"], "qualifier", "text")
    key = F.unhex(F.lpad(F.hex("client"), 8, "0"))
    return cells.select(key.alias("rowkey"), F.lit("f1").alias("family"), "qualifier", F.encode("text", "UTF-8").alias("value"))


def client_cells_bulk_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A summary of each client's requests as sorted cell files, one folder per
    quarter of the address range, read back."""
    requests, _rejected = client_requests(read_lines(spark, data_dir, "access_log"))
    path = out_dir or run_dir(spark, "client_cells")
    export_ranges(materialize(client_cells(requests), spark, "client_cells"), CLIENT_SPLITS, path)
    return spark.read.parquet(path).select("rowkey", "family", "qualifier", "value", F.col("range_id").cast("int"))


CLIENT_CELLS_BULK_LOAD_SQL = """
WITH f AS (SELECT string_split(value, '|') AS f FROM access_log),
a AS (SELECT f[1] AS time, list_transform(string_split(f[2], '.'), lambda x: CAST(x AS INTEGER)) AS ip FROM f
      WHERE regexp_full_match(f[1], '[0-9]{17}') AND try_strptime(f[1], '%Y%m%d%H%M%S%g') IS NOT NULL
        AND regexp_full_match(f[2], '([0-9]{1,3}[.]){3}[0-9]{1,3}')),
c AS (SELECT ip, CAST(count(*) AS VARCHAR) AS hits, max(time) AS last_seen FROM a WHERE list_max(ip) <= 255 GROUP BY ip),
q AS (SELECT ip, 'hits' AS qualifier, hits AS v FROM c UNION ALL SELECT ip, 'last_seen', last_seen FROM c)
SELECT unhex(format('{:02X}{:02X}{:02X}{:02X}', ip[1], ip[2], ip[3], ip[4])) AS rowkey, 'f1' AS family, qualifier, encode(v) AS value,
       CAST(ip[1] // 64 AS INTEGER) AS range_id
FROM q
"""


PROFILE = ["name", "age", "city", "score"]


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of a member's profile in the store and how long it held."""
    history = row_history(puts(spark, data_dir).where("family = 'f1'"), PROFILE)
    return history.select("rowkey", "valid_from", "valid_to", *(F.decode(q, "UTF-8").alias(q) for q in PROFILE))


MEMBER_HISTORY_SQL = f"""
WITH m AS (
  SELECT rowkey, version, {", ".join(f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}" for q in PROFILE)}
  FROM cell_puts WHERE family = 'f1' AND qualifier IN ('name', 'age', 'city', 'score') GROUP BY rowkey, version),
h AS (SELECT rowkey, version, {", ".join(f"last_value({q} IGNORE NULLS) OVER w AS {q}" for q in PROFILE)}
      FROM m WINDOW w AS (PARTITION BY rowkey ORDER BY version ROWS UNBOUNDED PRECEDING)),
c AS (SELECT *, row(name, age, city, score) IS DISTINCT FROM lag(row(name, age, city, score)) OVER (PARTITION BY rowkey ORDER BY version) AS changed FROM h)
SELECT rowkey, version AS valid_from, lead(version) OVER (PARTITION BY rowkey ORDER BY version) AS valid_to,
       {", ".join(f"decode({q}) AS {q}" for q in PROFILE)}
FROM c WHERE changed
"""
