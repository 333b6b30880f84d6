import collections

import pytest

from tessera.operators.graph import RoundLimitReached, linked_groups, page_rank, transitive_closure
from tessera.plans import graph
from tests.oracle import assert_same

ORACLES = [
    ("transitive_closure", graph.transitive_closure, graph.TRANSITIVE_CLOSURE_SQL),
    ("reach_counts", graph.reach_counts, graph.REACH_COUNTS_SQL),
    ("union_distinct", graph.union_distinct, graph.UNION_DISTINCT_SQL),
    ("linked_groups", graph.linked_groups, graph.LINKED_GROUPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def bfs_closure(edges):
    out = collections.defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    pairs = set()
    for s in list(out):
        seen, todo = set(), list(out[s])
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo.extend(out.get(v, ()))
        pairs |= {(s, v) for v in seen}
    return pairs


def test_closure_equals_breadth_first_search(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7), (7, 8), (1, 2), (9, 10), (10, 11), (11, 12), (12, 13)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {(r.src, r.dst) for r in transitive_closure(df).collect()}
    assert got == bfs_closure(edges)
    assert (4, 4) not in got and (5, 5) in got and (1, 1) in got


def test_round_limit_raises(spark):
    chain = [(i, i + 1) for i in range(10)]
    df = spark.createDataFrame(chain, "src long, dst long")
    with pytest.raises(RoundLimitReached):
        transitive_closure(df, max_rounds=3)
    assert len(transitive_closure(df, max_rounds=10).collect()) == 55


def test_long_chain_closes(spark):
    df = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    assert transitive_closure(df).count() == 300 * 301 // 2


def test_groups_of_a_chain_a_hub_and_loops(spark):
    chain = [(i + i % 2, i + 1 - i % 2) for i in range(1000, 5000)]  # directions alternate
    hub = [(9000, i) for i in range(10_000, 14_000)] + [(i, 9000) for i in range(14_000, 16_000)]
    edges = chain + hub + [(7, 7), (8, 9), (9, 8), (8, 9), (-3, 8), (2**60, -(2**60))]
    parent = {}

    def root(v):
        while parent.setdefault(v, v) != v:
            parent[v] = v = parent[parent[v]]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    sizes = collections.Counter(map(root, parent))
    df = spark.createDataFrame(edges, "src long, dst long")
    got = linked_groups(df).collect()
    assert len(got) == len(parent) and {r.vertex: (r.group_id, r["size"]) for r in got} == {v: (root(v), sizes[root(v)]) for v in parent}
    assert linked_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["odd", "made"])
def test_ranks_solve_their_equations(spark, request, which):
    """Against the exact solution, for the table and for a chain, a cycle, a hub and loops."""
    import numpy as np

    if which == "odd":
        df = spark.read.parquet(f"{request.getfixturevalue('odd')}/links.parquet")
    else:
        edges = [(i, i + 1) for i in range(60)] + [(i, 60) for i in range(100, 400)] + [(60, 0), (60, 500), (500, 500), (7, 8), (7, 8), (7, 600)]
        df = spark.createDataFrame(edges, "src long, dst long")
    edges = {(r.src, r.dst) for r in df.collect()}
    place = {v: i for i, v in enumerate(sorted({v for e in edges for v in e}))}
    out = collections.Counter(s for s, _ in edges)
    passed = np.zeros((len(place), len(place)))
    for s, d in edges:
        passed[place[d], place[s]] = 0.85 / out[s]
    want = np.linalg.solve(np.eye(len(place)) - passed, np.full(len(place), 0.15))
    got = {r.vertex: r["rank"] for r in page_rank(df).collect()}
    assert got.keys() == place.keys() and all(abs(got[v] / want[i] - 1) < 1e-4 for v, i in place.items())
