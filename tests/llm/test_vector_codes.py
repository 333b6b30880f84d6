"""Vector codes against a plain version in Python's own integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm import vector_codes as codes


def plain(rows: list[tuple], coding: codes.Coding) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks."""
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((i, [math.floor(coding.scale * x) for x in v]) for i, v, _ in rows if good(v))
    width = len(kept[0][1]) // coding.parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[: coding.entries]] for p in range(coding.parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(coding.rounds):
        for p, book in enumerate(books):
            groups: dict = {}
            for _, v in kept:
                groups.setdefault(best(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(book)]
    found = {}
    for i, v in kept:
        chosen = [best(cut(v, p), books[p]) for p in range(coding.parts)]
        found[i] = ("".join(f"{n:02x}" for _, n in chosen), sum(d for d, _ in chosen))
    return found, books


@pytest.mark.parametrize("spread", [1.0, 60000.0])  # the second needs limbs
def test_codes_equal_plain_version(spark, spread):
    r = random.Random(5)
    rows = [(i, [r.choice([-1, 1]) * r.random() * spread for _ in range(8)], i % 3 if i % 5 else None) for i in range(120)]
    rows += [(i, rows[3][1], 1) for i in range(200, 230)]  # equal vectors
    rows += [(300, None, 1), (301, [None] * 8, 1), (302, [float("nan")] * 8, None), (303, [1.0] * 7 + [float("-inf")], 2), (304, [0.0] * 8, 2)]
    coding = codes.Coding(parts=4, entries=7, rounds=3)
    df = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    got, books = codes.compress(df, coding)
    found, want = plain(rows, coding)
    assert books.tolist() == want
    assert {x.vec_id: (x.code, x.error) for x in got.collect()} == found


def test_dot_products_beyond_float64_are_exact():
    r = np.random.default_rng(3)
    for high_a, high_b in [(2**10, 2**10), (2**30, 2**26), (2**20, 2**39), (2**5, 2**52), (2**57, 2**2)]:
        a, b = r.integers(-high_a, high_a, (50, 4)), r.integers(-high_b, high_b, (9, 4))
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert codes.exact_dots(a, b).tolist() == want


def test_empty_and_huge(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none, books = codes.compress(spark.createDataFrame([(1, None, 2)], schema))
    assert none.count() == 0 and books.size == 0
    one, _ = codes.compress(spark.createDataFrame([(1, [3e38] * 8, 2), (None, [-3e38] * 8, 2), (3, [1.0] * 4, 2)], schema), codes.Coding(entries=1))
    assert {r.vec_id for r in one.collect()} == {1, None} and all(r.error >= 0 for r in one.collect())


def test_label_errors_and_digest(spark, scratch):
    rows = [(i, [math.sin(i * j) for j in range(16)], i % 2 if i % 3 else None) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in codes.embedding_codes(spark, scratch).collect()}
    found, books = plain(rows, codes.Coding())
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    for i, _, label in rows:
        same = sum(found[k][1] for k, _, other in rows if other == label)
        assert (got[i].code, got[i].error, got[i].label_error, got[i].codebooks_sha256) == (*found[i], same, digest)
