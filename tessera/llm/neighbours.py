"""Approximate nearest neighbours by adaptive dimension scans of probed lists.

Vectors are extended by one dimension that turns the largest inner product
into the smallest distance, then rotated at random, so that any first
dimensions are a fair sample of the whole distance. Each vector belongs to the
list of its nearest centre. A query scans its nearest lists in blocks of
columns. After each block a hypothesis test drops the candidates whose partial
distance can hardly end below the query's k-th best.

Centres, rotation and the number of lists to probe are fitted on a sample of
about ``FIT_VECTORS`` vectors; the number is the smallest that finds ``RECALL``
of the sample's true neighbours. Every vector is indexed. Lists are split into
cells of bounded size on both sides, so that many near vectors or queries don't
meet in one task. Of equal vectors only those with the smallest ids are scanned,
as ties go to them.

Defined results: vectors that are null, zero, hold null, NaN or infinite
components, or differ in length from most others take no part, and neither do
rows without an id; of rows that share an id the smallest vector counts; equal
scores go by the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_within
from tessera.session import materialize
from tessera.sources.tables import read_table

FIT_VECTORS = 10_000
RECALL = 0.98
CELL_ROWS = 4096
COLUMNS = 16
#: Width of the test: larger drops fewer true neighbours.
CERTAINTY = 2.1


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Index:
    """What the tasks need to place vectors and queries in lists."""

    rotation: np.ndarray
    centres: np.ndarray
    longest: float  # squared length of the longest vector
    probes: int

    def rotated(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest]) @ self.rotation

    def lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        far = (self.centres**2).sum(axis=1) - 2 * rotated @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]


def fit(sample: np.ndarray, longest: float, n_lists: int, k: int) -> Index:
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, len(rotation))), longest, 1)
    points = index.rotated(sample, queries=False)
    index.centres = points[rng.permutation(len(points))[:n_lists]]
    for _ in range(8):
        own = index.lists(points, 1)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, points)
        size = np.bincount(own, minlength=len(sums))
        index.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], index.centres)
    own = index.lists(points, 1)[:, 0]
    asked = sample[rng.permutation(len(sample))[:300]]
    near = np.argsort(-asked @ sample.T, axis=1)[:, :k]
    order = index.lists(index.rotated(asked, queries=True), len(index.centres))
    place = np.argsort(order, axis=1)  # at which probe each list comes
    needed = np.sort(np.take_along_axis(place, own[near], axis=1).ravel())
    index.probes = int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1
    return index


def scan(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Mask of the candidates (columns) that may be among each query's ``k`` nearest."""
    width = queries.shape[1]
    head = _part(queries, points[: 4 * k])  # sets the distance to beat
    limit = np.partition(head, k - 1, axis=1)[:, k - 1] if head.shape[1] >= k else np.full(len(queries), np.inf)
    far = np.zeros((len(queries), len(points)))
    alive = np.ones(far.shape, bool)
    for a in range(0, width, COLUMNS):
        b = min(a + COLUMNS, width)
        if alive.mean() > 0.1:
            far += _part(queries[:, a:b], points[:, a:b])
        else:
            q, p = np.nonzero(alive)
            far[q, p] += ((queries[q, a:b] - points[p, a:b]) ** 2).sum(axis=1)
        slack = (1 + CERTAINTY / np.sqrt(b)) ** 2 if b < width else 1 + 1e-9
        alive &= far * (width / b) <= (limit * slack + 1e-9)[:, None]
    far[~alive] = np.inf
    if len(points) > k:
        alive &= far <= np.partition(far, k - 1, axis=1)[:, k - 1 : k] * (1 + 1e-9) + 1e-9
    return alive


def _part(q: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.maximum(0, (q**2).sum(axis=1)[:, None] + (p**2).sum(axis=1)[None, :] - 2 * q @ p.T)


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, index: Index, k: int) -> tuple:
    """The ``k`` best candidates of each query with their exact inner products."""
    # One more than asked, as the query itself may be among them.
    q, p = np.nonzero(scan(index.rotated(queries, True), index.rotated(points, False), k + 1))
    other = query_ids[q] != ids[p]
    q, p = q[other], p[other]
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):  # in the order of the components, alike for equal vectors
        score += queries[q, d] * points[p, d]
    order = np.lexsort((ids[p], -score, q))
    q, p, score = q[order], p[order], score[order]
    starts = np.r_[0, np.flatnonzero(np.diff(q)) + 1] if len(q) else np.zeros(0, int)
    place = np.arange(len(q)) - np.repeat(starts, np.diff(np.r_[starts, len(q)]))
    top = place < k
    return query_ids[q[top]], ids[p[top]], score[top]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """id and vector (doubles) of the rows that take part."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), v.alias("vec")).where(F.col("id").isNotNull() & finite)
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual.n if usual else 0)).groupBy("id").agg(F.min("vec").alias("vec"))


def nearest(vectors: DataFrame, is_query, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query.

    ``is_query`` is a condition on the column ``id``; a query is no candidate of its own.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    rows = materialize(usable(vectors, vec_id, embedding), spark, "vectors")
    n, longest = rows.agg(F.count("*"), F.max(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not n:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1.0, FIT_VECTORS / n)))).select("vec").toArrow()
    if not len(picked):
        picked = rows.limit(1).select("vec").toArrow()
    index = fit(matrix(picked.column("vec").combine_chunks()), longest, max(1, min(1024, int(n**0.5 / 4))), k)
    shared = spark.sparkContext.broadcast(index)

    def placed(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for b in batches:
                if b.num_rows:
                    lists = index.lists(index.rotated(matrix(b.column("vec")), queries), index.probes if queries else 1)
                    yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32())), b.column("vec")], ["id", "lists", "vec"])

        # Of equal vectors only the smallest ids can be among the nearest: k, and the query's own.
        source = rows.where(is_query) if queries else top_within(rows, ["vec"], [F.col("id")], k + 1)
        return source.mapInArrow(run, "id long, lists array<int>, vec array<double>").select("id", "vec", F.explode("lists").alias("list"))

    points = materialize(placed(False), spark, "listed-vectors")
    queries = materialize(placed(True), spark, "listed-queries")
    # Cells: each list's candidates and queries are dealt into as many blocks as their sizes ask for.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))
    grid = F.broadcast(blocks(points, "point_blocks").join(blocks(queries, "query_blocks"), "list"))  # a row a list, 1024 at most
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    points = points.join(grid, "list").withColumn("pb", F.pmod(F.xxhash64("id"), "point_blocks").cast("int")).withColumn("qb", each("query_blocks"))
    queries = queries.join(grid, "list").withColumn("qb", F.pmod(F.xxhash64("id"), "query_blocks").cast("int")).withColumn("pb", each("point_blocks"))
    cell = ["list", "pb", "qb"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        part = lambda t: (t.column("id").to_numpy(), matrix(t.column("vec").combine_chunks()))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_in_cell(*part(asked), *part(held), shared.value, k))))

    found = queries.select(*cell, "id", "vec").groupBy(*cell).cogroup(points.select(*cell, "id", "vec").groupBy(*cell)).applyInArrow(search, result)
    return top_within(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, 20)
