"""Delivering puts to a wide-column store, one writer per data partition.

``open_writer(partition_id, attempt)`` is supplied by the caller and returns
an object with ``put(batch)`` (a ``pyarrow.RecordBatch`` of at most
``batch_size`` puts) and ``close()``. Any error raised by the writer fails
the task, so Spark retries it and, if it keeps failing, fails the job.
Writers must make puts idempotent, which versioned cells are: replaying a
put leaves the newest value unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import upsert


class CellWriter(Protocol):
    def put(self, batch: pa.RecordBatch) -> None: ...

    def close(self) -> None: ...


def write_partitions(
    df: DataFrame, open_writer: Callable[[int, int], CellWriter], batch_size: int = 1000
) -> int:
    """Send every row of ``df`` through per-partition writers in batches of at
    most ``batch_size``; returns the number of puts sent."""

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        writer = open_writer(ctx.partitionId(), ctx.attemptNumber())
        sent = 0
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    piece = batch.slice(start, batch_size)
                    writer.put(piece)
                    sent += piece.num_rows
        finally:
            writer.close()
        yield pa.RecordBatch.from_pydict({"puts": [sent]})

    total = df.mapInArrow(deliver, "puts long").agg(F.sum("puts").alias("n")).collect()[0].n
    return int(total or 0)


class FileCellStore:
    """A store kept as Parquet files under ``path``, one file per writer.

    A writer fills a hidden file of its own and shows it under a new name when
    it closes. Attempts of one task that run side by side, retries and later
    runs therefore never touch each other's files, and a killed attempt leaves
    nothing that readers see. Reading applies all puts newest-wins, which is
    what a versioned store returns, so puts delivered twice change nothing.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def open(self, partition_id: int, attempt: int) -> _FileCellWriter:
        return _FileCellWriter(self.path, partition_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return upsert(spark.read.parquet(self.path))


class _FileCellWriter:
    def __init__(self, path: str, partition_id: int):
        import pyarrow.fs as pafs

        if "://" not in path:
            path = "file://" + path.removeprefix("file:")
        self.fs, self.root = pafs.FileSystem.from_uri(path)
        self.fs.create_dir(self.root, recursive=True)
        self.name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.parquet"
        self.file = None

    def put(self, batch: pa.RecordBatch) -> None:
        import pyarrow.parquet as pq

        if self.file is None:
            self.file = pq.ParquetWriter(f"{self.root}/_{self.name}", batch.schema, filesystem=self.fs)
        self.file.write_batch(batch)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.fs.move(f"{self.root}/_{self.name}", f"{self.root}/{self.name}")
