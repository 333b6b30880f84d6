"""Running a streaming aggregation to a folder of per-batch results.

Every micro-batch is written to ``<out>/batch_id=<n>``, overwriting, so a
batch replayed after a failure replaces its own output instead of adding to
it. In ``complete`` mode each batch repeats all totals, so a run keeps its last
two only: batches take turns at ``<out>/run=<start>/turn=<0 or 1>``, and while
one is written the other can be read. Offsets and state live in the checkpoint folder, so a stopped query
started again on the same folders resumes without loss or double counting.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    mode: str = "complete",
    available_now: bool = True,
    interval: str | None = None,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``stream`` with output ``mode``; ``available_now`` processes what
    is there and stops, otherwise batches run every ``interval``. Each batch
    is written as ``per_batch`` makes it, if given."""
    base = out_dir.rstrip("/")
    run = time.time_ns()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch else batch
        if mode == "complete":
            rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            path = f"{base}/run={run}/turn={batch_id % 2}"
        else:
            path = f"{base}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_available(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    mode: str = "complete",
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process all data available now, then stop."""
    q = start(stream, out_dir, checkpoint, mode, per_batch=per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batches(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


def latest_complete(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the last batch of a ``complete``-mode query; if a restart
    repeated that batch, of its last run."""
    b = batches(spark, out_dir)
    last = b.agg(F.max(F.struct("batch_id", "run")).alias("last")).first()["last"]
    if last is not None:
        b = b.where((F.col("batch_id") == last["batch_id"]) & (F.col("run") == last["run"]))
    return b.drop("batch_id", "run", "turn")


def latest_updates(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an ``update``-mode query: per key, the row of the
    latest batch that emitted it."""
    b = batches(spark, out_dir)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def summed_batches(spark: SparkSession, out_dir: str, keys: Sequence[str], count: str) -> DataFrame:
    """Totals of partial counts that each batch wrote for itself."""
    return batches(spark, out_dir).groupBy(*keys).agg(F.sum(count).alias(count))
