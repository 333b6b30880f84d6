"""Text-folder sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tuple_lines(df: DataFrame) -> DataFrame:
    """Render every row as ``(a,b,...)`` text, NULL printed as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def write_tuple_lines(df: DataFrame, path: str) -> None:
    """Write ``(a,b,...)`` lines to a new text folder; fails if it exists."""
    tuple_lines(df).write.mode("error").text(path)
