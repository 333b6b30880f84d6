import numpy as np
import pytest
from tessera.operators.classify import confusion_metrics


def numpy_gd(x, y, w, rounds):
    for _ in range(rounds):
        with np.errstate(over="ignore"):
            s = 1.0 / (1.0 + np.exp(-y * (x @ w)))
        w = w - ((s - 1.0) * y) @ x
    return w


def numpy_kmeans(x, c, tol, rounds):
    for r in range(1, rounds + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                new[j] = x[a == j].mean(0)
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= tol:
            return c, r
    return c, rounds


def _accuracy(rows, truth):
    return sum(1 for r in rows if r.prediction == truth[r[0]]) / len(rows)


def separable_embeddings(spark, path, n=600, dim=16, seed=11):
    """Writes an embeddings table whose odd and even classes lie apart."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 10, size=n)
    centres = rng.normal(size=(10, dim))
    centres[1::2] += 3.0
    x = centres[labels] + 0.3 * rng.normal(size=(n, dim))
    rows = [(i, [float(v) for v in x[i]], int(labels[i])) for i in range(n)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_confusion_metrics(spark):
    rows = [(1, 1), (1, 1), (1, -1), (-1, 1), (-1, -1), (0, -1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    m = confusion_metrics(df, "label", "prediction", 1).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 2, 1)
    assert m.accuracy == pytest.approx(4 / 6) and m.precision == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)
    none = confusion_metrics(spark.createDataFrame([(-1, -1)], "label int, prediction int"), "label", "prediction").first()
    assert none.precision is None and none.recall is None and none.f1 is None and none.accuracy == 1.0


def test_similar_items_of_a_busy_user(spark):
    """One user likes far more items than a block holds."""
    from itertools import combinations

    from tessera.operators import co_liked

    likes = [(1, i * 7) for i in range(150)] + [(2, i * 7) for i in range(0, 150, 3)] + [(3, 7), (3, 2**40), (4, 5)]
    users = {}
    for u, i in likes:
        users.setdefault(u, set()).add(i)
    want = {}
    for items in users.values():
        for pair in combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    df = spark.createDataFrame(likes, "user_id long, item_id long")
    got = co_liked.shared_users(df, block_items=16).collect()
    assert len(got) == len(want) and {(r.a, r.b): r.shared_users for r in got} == want
    best = {(r.item_id, r.rank): (r.similar_id, r.similarity) for r in co_liked.most_similar(df, 5).collect()}
    assert best[2**40, 1] == (7, 0.5) and (2**40, 2) not in best and (5, 1) not in best
    assert [best[0, k] for k in range(1, 6)] == [(21 * k, 1.0) for k in range(1, 6)]


def labelled_texts(spark, path, rows):
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path
