"""Named Parquet tables of a data folder, with declared schemas where jobs
must not depend on what the files happen to store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BS_LOG_SCHEMA = "phone string, time bigint, station string, flag string"
STATIONS_SCHEMA = "station string, lon double, lat double, sector int"
LINES_SCHEMA = "value string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet``; with ``schema``, read by that schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw text lines, one ``value`` per row."""
    return read_table(spark, data_dir, name, LINES_SCHEMA)
