"""Removing repeated byte passages by interval expansion on a Burrows-Wheeler transform.

The runs of text that may repeat are gathered in shards of bounded size (see
``passages``). In each shard the suffixes are sorted, and the transform holds
the byte before each. Starting from the interval of all suffixes, every
interval is extended backwards by one byte at a time, breadth first. The end
of a new interval marks neighbours in the suffix array whose common prefix is
as long as the round's number, so common prefixes are found by increasing
value. The rounds stop at the minimum length: what has no value by then is a
repeated passage.

Defined results: a null or empty text has no bytes; rows that repeat a doc_id
share its place in order, so the same bytes at the same start are not earlier
in either; null ids come last; an empty table gives an empty result; other columns are never
looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.passages import Units, remove_repeats
from tessera.sources.tables import read_table

BYTES = Units(words=False, window=100, gram=32, shard=250_000)
#: Ends a run; no UTF-8 text holds this byte.
END = 0xFF


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least.

    Ranks by a number of first bytes are put side by side, as many as fit into 63
    bits, and so give the ranks by several times that number.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    width, bits = 8, n.bit_length()
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if width >= depth or rank[order[-1]] == n:
            return order
        key = rank.copy()
        for i in range(width, width * (63 // bits), width):
            key <<= bits
            key[: max(0, n - i)] |= rank[i:]
        width *= 63 // bits


def short_prefixes(before: np.ndarray, least: int) -> np.ndarray:
    """For each place of the suffix array whether the common prefix with the one above is shorter than ``least``.

    ``before`` is the transform: the byte before each suffix in sorted order.
    """
    n = len(before)
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    back = np.empty(n, np.int32)  # where the suffix one byte longer stands
    back[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    after, prior = np.full(n, n, np.int32), np.full(n, -1, np.int32)  # next and last place with the same byte
    after[by_byte[:-1][same]] = by_byte[1:][same]
    prior[by_byte[1:][same]] = by_byte[:-1][same]
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    lows, highs = np.array([0], np.int32), np.array([n - 1], np.int32)
    for _ in range(least):
        sizes = highs - lows + 1
        at = np.arange(sizes.sum()) + np.repeat(lows - (np.cumsum(sizes) - sizes), sizes)
        # The first and last place of each byte in an interval bound the longer string's interval.
        new_highs = np.sort(back[at[after[at] > np.repeat(highs, sizes)]])
        new_lows = np.sort(back[at[prior[at] < np.repeat(lows, sizes)]])
        fresh = ~known[new_highs + 1]
        known[new_highs + 1] = True
        lows, highs = new_lows[fresh], new_highs[fresh]
        if not len(lows):
            break
    return known[:n]


def match_bytes(runs: list[bytes], places: list[int]) -> list[np.ndarray]:
    """Masks of repeated windows; ``runs`` start at ``places``."""
    data = np.frombuffer(b"".join(run + bytes([END]) for run in runs), np.uint8)
    order = sorted_suffixes(data, BYTES.window)
    group = np.cumsum(short_prefixes(data[order - 1], BYTES.window))
    at = np.cumsum([0, *(len(run) + 1 for run in runs)])
    place = (np.arange(len(data)) + np.repeat(np.array(places) - at[:-1], np.diff(at)))[order]
    # Suffixes of a group share their first bytes.
    earliest = np.minimum.reduceat(place, np.flatnonzero(np.diff(group, prepend=-1)))
    repeated = np.empty(len(data), bool)
    repeated[order] = place > earliest[group - group[0]]
    return [repeated[a : a + len(run) - BYTES.window + 1] for a, run in zip(at, runs)]


def unique_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 100-byte passages that occur earlier."""
    docs = read_table(spark, data_dir, "documents")
    found = remove_repeats(docs, BYTES, match_bytes, with_text=False)
    return found.selectExpr("doc_id", "n_units as n_bytes", "n_removed", "n_spans", "kept_sha256")
