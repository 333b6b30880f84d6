"""Compressing vectors to short codes, in whole numbers and therefore exactly.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Codebooks are trained in rounds over all
vectors. Every component becomes an integer first, so results don't depend on
the order in which sums are made, on the number of tasks or on the hardware.

Distances need products of many vectors with a codebook, which is what BLAS does
best, but it works in float64, exact up to 2^53 only. So integers are broken
into limbs, short enough for every product and sum to stay below that. The
limbs' dot products are put together again in int64, and the first smallest
distance gives the entry.

Defined results: rows whose vector is null or holds a null or non-finite
component are dropped, as are those of another length than the first vector;
components beyond ``limit`` count as the limit, so that errors fit a long (that
is at 2^28 for 32 components, or 65536 before scaling); rows that share an id are all
encoded, and come in the order of their vectors where codebooks start; null ids
come last; with fewer vectors than entries, codebooks are as small; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

EXACT = 2**53


@dataclass(frozen=True)
class Coding:
    """How vectors are cut and codebooks trained."""

    scale: int = 4096
    parts: int = 8
    entries: int = 16
    rounds: int = 6


def limit(length: int) -> int:
    """The greatest component with which the distance of two vectors still fits a long."""
    return (math.isqrt((2**63 - 1) // max(1, length)) - 1) // 2


def exact_dots(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two int64 tables, exact where they fit int64."""
    most = max(1, int(np.abs(entries).max(initial=0))) * max(1, vectors.shape[1])
    bits = (EXACT // most).bit_length() - 1
    if bits < 1:  # the entries are too long themselves
        low = entries & 0xFFFF
        return exact_dots(vectors, low) + (exact_dots(vectors, (entries - low) >> 16) << 16)
    columns = entries.T.astype(np.float64)
    out = np.zeros((len(vectors), len(entries)), np.int64)
    rest, shift = vectors, 0
    while int(np.abs(rest).max(initial=0)) * most > EXACT:
        limb = rest & ((1 << bits) - 1)
        out += (limb.astype(np.float64) @ columns).astype(np.int64) << shift
        rest, shift = rest >> bits, shift + bits
    return out + ((rest.astype(np.float64) @ columns).astype(np.int64) << shift)


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the first nearest of ``entries`` and its squared distance."""
    distances = (vectors**2).sum(axis=1)[:, None] - 2 * exact_dots(vectors, entries) + (entries**2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(vectors)), found]


def whole_vectors(rows: DataFrame, coding: Coding) -> DataFrame:
    """``rows`` with the vectors as integers in ``whole``, without those that can't be encoded."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    length = first[0] if first else coding.parts
    if length % coding.parts:
        raise ValueError(f"vectors of {length} components can't be cut into {coding.parts} equal parts")
    # Cut back before rounding, as a double beyond the limit may not fit a long.
    most = float(limit(length))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * coding.scale, F.lit(most)), F.lit(-most))))
    return usable.where(F.size("embedding") == length).withColumn("whole", whole)


def _table(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch by row, part and component."""
    n = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, parts, -1) if n else np.zeros((0, parts, 1), np.int64)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for b in batches:
            table = _table(b.column("whole"), parts)
            for p in range(parts if len(table) else 0):
                found, _ = nearest(table[:, p], books[p])
                np.add.at(sums[p], found, table[:, p])
                counts[p] += np.bincount(found, minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(counts, width))], ["at", "total", "n"])

    # One row for each component of the codebooks reaches the driver.
    wide = "decimal(38,0)"
    moved = vectors.select("whole").mapInArrow(run, "at long, total long, n long").groupBy("at").agg(F.sum(F.col("total").cast(wide)).alias("total"), F.sum("n").alias("n"))
    out = books.copy()
    for r in moved.where("n > 0").collect():
        out.flat[r["at"]] = int(r["total"]) // r["n"]
    return out


def train(vectors: DataFrame, coding: Coding) -> np.ndarray:
    """Codebooks by part, entry and component, from all ``vectors`` with their integers in ``whole``."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(coding.entries).select("whole").collect()
    if not first:
        return np.zeros((coding.parts, 0, 0), np.int64)
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), coding.parts, -1).swapaxes(0, 1).copy()
    for _ in range(coding.rounds):
        books = _improved(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, the code (two hexadecimal digits a part) and the squared distance to what it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            table = _table(b.column("whole"), len(books))
            codes, errors = np.zeros(table.shape[:2], np.uint8), np.zeros(len(table), np.int64)
            for p in range(len(books) if len(table) else 0):
                codes[:, p], error = nearest(table[:, p], books[p])
                errors += error
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "whole").mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(rows: DataFrame, coding: Coding = Coding()) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors in ``rows`` (vec_id, embedding, label) and the codebooks that decode them."""
    if not 0 < coding.entries <= 256:
        raise ValueError("a part's code has one byte: up to 256 entries")
    vectors = materialize(whole_vectors(rows, coding).select("vec_id", "label", "whole"), rows.sparkSession, "whole-vectors")
    books = train(vectors, coding)
    return encode(vectors, books), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the errors of each label summed."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    codes = materialize(coded, spark, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
