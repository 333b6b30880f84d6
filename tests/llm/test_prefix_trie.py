"""The trie of conversations against one built turn by turn."""

import random
from collections import defaultdict

from tessera.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string"


def plain_trie(rows: list[tuple], more: tuple = ()) -> set[tuple]:
    """Nodes as (conv_id, depth, parent, members, children, leaves, saved characters)."""
    turns = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for c, v in turns.items():
        path = tuple(t[2:] for t in sorted(v))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n])
        for n, m in members.items()
    }


def built(spark, rows, more=None):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(5))
    everyone = None if more is None else spark.createDataFrame([(c,) for c in {*more, *(r[0] for r in rows)} if c is not None], "conv_id long")
    nodes = prefix_trie.trie(prefix_trie.memberships(turns, everyone))
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in nodes.collect()]


def test_odd_conversations(spark):
    # Chat turns made up for the test: nulls, ties, repeated rows, and a role that runs into its text.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hé😀"), (2, 5, "user", "hi"), (2, 6, "bot", "hé😀"), (2, 6, "bot", "hé😀"), (3, 0, "user", None),
            (3, None, None, ""), (4, 0, "userh", "i"), (5, 1, "user", "b"), (5, 1, "user", "a"), (None, 1, "user", "hi"), (6, None, "user", "hi")]
    got = built(spark, rows, more=(7, 8))
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows, (7, 8))
    assert built(spark, rows[:0]) == []


def test_long_and_short_conversations(spark):
    """Prefixes of one long conversation, left at any turn for other ones."""
    r = random.Random(2)
    long = [("user" if i % 2 else "bot", f"turn {i % 7}") for i in range(150)]
    rows = []
    for c in range(60):
        stays, goes_on = r.choice([0, 1, 2, 3, 4, 7, 8, 9, 63, 64, 65, 150]), r.randrange(5)
        path = long[:stays] + [("user", f"other {r.randrange(2)}") for _ in range(goes_on)]
        rows += [(c, i, *t) for i, t in enumerate(path)]
    got = built(spark, rows)
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows)
