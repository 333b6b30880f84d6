"""Session-level helpers: shared scratch folders, lineage cuts, size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNS = "tessera-runs"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster, taken from ``spark.checkpoint.dir``.

    The cluster names its shared folder in that setting. Only when it is unset
    in a local session (as in tests) a fresh local folder is made and
    registered as the checkpoint folder, so that ``checkpoint()`` also works;
    a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{_RUNS}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(path.removeprefix("file:")), exist_ok=True)
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    Cuts lineage (loops, results that are both written and returned) with a
    table that survives the loss of executors, unlike cached blocks.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit
