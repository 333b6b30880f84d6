"""Streaming inputs: table files, text files, a socket or Kafka topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files in the folder ``path``, or in all that match it as a pattern."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(path)


def text_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of new text files under ``path`` as ``value``."""
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.text(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP text server as ``value``."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_records(spark: SparkSession, servers: str, topics: Sequence[str], max_records: int | None = None) -> DataFrame:
    """Records of the Kafka ``topics`` on the brokers ``servers``, from the
    earliest on: key, value, topic, partition, offset and timestamp. Needs the
    Kafka connector on the classpath."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    r = r.option("startingOffsets", "earliest")
    if max_records:
        r = r.option("maxOffsetsPerTrigger", str(max_records))
    return r.load()


def topic_lines(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Text lines ``value`` of the records of ``topics``, as a broker delivers
    them or as a table keeps them; records without a value are left out."""
    wanted = records.where(F.col("topic").isin(*topics) & F.col("value").isNotNull())
    return wanted.select(F.decode("value", "UTF-8").alias("value"))
