"""Avro files read and written with a user schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The Avro source is addressed by class name: the short name "avro" needs
# the connector registered as a separate module, which a plain PySpark
# install does not do.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "overwrite") -> None:
    df.write.format(AVRO).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    """Avro records as typed, nested columns; with ``schema_json`` the
    files are read by that schema instead of the one they store."""
    r = spark.read.format(AVRO)
    if schema_json is not None:
        r = r.option("avroSchema", schema_json)
    return r.load(path)
