"""Removing passages that occur earlier, in a corpus of any size.

A window is a fixed number of consecutive units (words or bytes) of one text.
Units covered by a window that also starts earlier are removed: at a smaller
doc_id, or earlier in the same document.

Equal windows have the same smallest hash among their short grams, the anchor.
So a text falls into runs of windows around one anchor each, and windows with
different anchors needn't be compared. The steps are:

1. count the anchors;
2. note the runs of anchors that occur more than once, with a hash of each
   run's units instead of the text;
3. merge equal runs: their windows are repeated in all places but the first;
4. fetch the text of runs whose anchor has different ones, gather the runs of
   each such anchor in one place, the reference shards, and let an exact matcher
   tell which windows of each run start earlier elsewhere;
5. carry that back to the places of all runs and cut the texts.

The texts stay where they are until the last step: what a task must know about
the anchors of its texts comes as a table of bits, of fixed size whatever their
number. Some anchors share a bit, so a few runs are noted needlessly.

A passage in very many different surroundings gives its anchors as many
different runs. The runs of such frequent anchors aren't gathered: they are
dealt evenly, and their windows are grouped one by one instead of step 4.

A matcher takes the runs of whole anchors with their places, in the order of
their anchors' places, and returns a mask of repeated windows for each. Equal
windows hold their anchor at the same spot, so whichever anchor is first has
the first window, also if rows share a doc_id but not a text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import row_key
from tessera.session import materialize

BUFFER = 2_000_000
#: Anchors with more different runs aren't gathered in one place.
FREQUENT = 5000
#: Bits of the tables of anchors that every task gets.
BITS = 1 << 26
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
LAST_ID = 2**63 - 1
_RANDOM = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

#: Gets the bytes and places of a shard's runs in the order of their anchors.
Matcher = Callable[[list[bytes], list[int]], list[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """How texts are cut: windows of ``window`` units, anchors of ``gram`` units."""

    words: bool
    window: int
    gram: int
    shard: int  # units that a matcher gets at once, beyond one anchor's

    def bounds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every unit in the bytes of one text."""
        if not self.words:
            return np.arange(len(data)), np.arange(1, len(data) + 1)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edges = np.diff(inside)
        return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@lru_cache(2)
def _table(factor: int, n: int) -> np.ndarray:
    p = np.full(n, factor, np.uint64)
    p[0] = 1
    return np.cumprod(p)


def _powers(factor: int, n: int) -> np.ndarray:
    return _table(factor, 1 << max(16, n.bit_length()))[:n]


def _sums(values: np.ndarray) -> np.ndarray:
    """What the polynomial hashes of all slices of ``values`` are made from."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(FACTOR, len(values)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Polynomial hashes of the slices from ``starts`` to ``ends``."""
    return _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(sums))[starts])


class Runs:
    """The runs of one text: each one's ``first`` window, number of windows ``n`` and ``anchor``."""

    def __init__(self, data: np.ndarray, units: Units) -> None:
        self.units = units
        self.starts, self.ends = units.bounds(data)
        n = len(self.starts) - units.window + 1
        if n <= 0:
            self.first, self.n, self.anchor = np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
            return
        self.sums = _sums(_RANDOM[data])
        if units.words:
            self.sums = _sums(_hashes(self.sums, self.starts, self.ends))
        self.grams = _hashes(self.sums, slice(len(self.starts) - units.gram + 1), slice(units.gram, None))
        least, width, goal = self.grams, 1, units.window - units.gram + 1
        while width < goal:
            step = min(width, goal - width)
            least = np.minimum(least[step:], least[:-step])
            width += step
        # A new run begins where the first of the least grams changes, that is, where a lesser one
        # comes in or it goes out itself: equal windows of one text then lie in different runs.
        self.first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (self.grams[: n - 1] == least[:-1])])
        self.n = np.diff(np.r_[self.first, n])
        # The last bit is left free, to tell frequent anchors.
        self.anchor = least[self.first].view(np.int64) & -2

    def keep(self, hit: np.ndarray) -> None:
        self.first, self.n, self.anchor = self.first[hit], self.n[hit], self.anchor[hit]

    def lead(self) -> np.ndarray:
        """How far into each run its anchor starts."""
        if not len(self.first):
            return self.first
        return np.lib.stride_tricks.sliding_window_view(self.grams, self.units.window - self.units.gram + 1)[self.first].argmin(axis=1)

    def last(self) -> np.ndarray:
        """The last unit of each run."""
        return self.first + self.n + self.units.window - 2

    def ids(self) -> np.ndarray:
        """A hash of each run's units; runs of one anchor are told apart by it."""
        return _hashes(self.sums, self.first, self.last() + 1).view(np.int64) if len(self.first) else self.first


def window_digests(run: bytes, units: Units) -> list[bytes]:
    """A digest of each window in a run."""
    parts = run.split() if units.words else run
    windows = (parts[i : i + units.window] for i in range(len(parts) - units.window + 1))
    return [xxhash.xxh3_128_digest(b" ".join(w) if units.words else w) for w in windows]


def _place(doc: Column, start: Column) -> Column:
    """Document and start in one number, whose minimum needs no sorting."""
    return doc.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(11,0)") + start


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def _gathered(rows: Iterator[tuple[int, list[np.ndarray | list]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of about ``BUFFER`` bytes from the columns found in each text."""
    parts, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = [[x for c in column for x in c] if isinstance(column[0], list) else np.concatenate(column) for column in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for n_bytes, columns in rows:
        parts.append(columns)
        size += n_bytes
        if size > BUFFER:
            yield batch()
            parts, size = [], 0
    if parts:
        yield batch()


def _anchors(docs: DataFrame, units: Units) -> DataFrame:
    """anchor and how often it occurs in a text."""
    schema = pa.schema([("anchor", pa.int64()), ("n", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for text in b.column("text"):
                anchors, n = np.unique(Runs(_bytes(text), units).anchor, return_counts=True)
                yield 16 * len(n), [anchors, n]

    return docs.select("text").mapInArrow(lambda batches: _gathered(found(batches), schema), "anchor long, n long")


def _bits(anchors: DataFrame) -> np.ndarray:
    """A table with the bits of all ``anchors`` set."""
    bit = F.shiftright("anchor", 1).bitwiseAND(F.lit(BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = anchors.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return table


def _has(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = (anchors >> 1) & (BITS - 1)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


def _noted(rows: DataFrame, units: Units, repeated: np.ndarray) -> DataFrame:
    """The runs whose anchor has a bit in ``repeated``, without their text."""
    names = ["key", "doc", "start", "n", "anchor", "id"]
    schema = pa.schema([(c, pa.int64()) for c in names])
    shared = rows.sparkSession.sparkContext.broadcast(repeated)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for key, doc, text in zip(b.column("key").to_pylist(), b.column("doc").to_pylist(), b.column("text")):
                runs = Runs(_bytes(text), units)
                runs.keep(_has(shared.value, runs.anchor))
                n = len(runs.first)
                yield 48 * n, [np.full(n, key), np.full(n, doc), runs.first, runs.n, runs.anchor, runs.ids()]

    return rows.select("key", "doc", "text").mapInArrow(lambda batches: _gathered(found(batches), schema), ", ".join(f"{c} long" for c in names))


def _fetched(rows: DataFrame, units: Units, unlike: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """The different runs with their text and first place, of anchors with a bit in ``unlike``."""
    schema = pa.schema([(c, pa.int64()) for c in ("id", "anchor", "doc", "start", "lead")] + [("run", pa.binary())])
    shared = rows.sparkSession.sparkContext.broadcast((unlike, frequent))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for doc, text in zip(b.column("doc").to_pylist(), b.column("text")):
                data = _bytes(text)
                runs = Runs(data, units)
                runs.keep(_has(shared.value[0], runs.anchor))
                raw = data.tobytes()
                slices = [raw[a:z] for a, z in zip(runs.starts[runs.first].tolist(), runs.ends[runs.last()].tolist())] if len(runs.first) else []
                anchor = runs.anchor | _has(shared.value[1], runs.anchor)
                yield sum(map(len, slices)) + 40 * len(slices), [runs.ids(), anchor, np.full(len(slices), doc), runs.first, runs.lead(), slices]

    cut = rows.select("doc", "text").mapInArrow(lambda batches: _gathered(found(batches), schema), "id long, anchor long, doc long, start long, lead long, run binary")
    return cut.groupBy("anchor", "id").agg(F.min(F.struct("doc", "start", "lead", "run")).alias("first")).select("anchor", "id", "first.*")


def _related(group: list[tuple], units: Units) -> tuple[list[tuple], list[tuple]]:
    """The runs of one anchor that may share a window with another one, and those that can't.

    A window reaches half of its other units at least to the left or to the right of the anchor.
    """
    if len(group) == 1:
        return [], group
    half = (units.window - units.gram + 1) // 2
    sides = []
    for row in group:
        run, lead = row[4].split() if units.words else row[4], row[5]
        left, right = run[max(0, lead - half) : lead + units.gram], run[lead : lead + units.gram + half]
        sides.append([(side, b" ".join(part) if units.words else part) for side, part in enumerate((left, right)) if len(part) == units.gram + half])
    seen = Counter(side for both in sides for side in both)
    shared = [any(seen[side] > 1 for side in both) for both in sides]
    return [r for r, s in zip(group, shared) if s], [r for r, s in zip(group, shared) if not s]


def _matched(merged: DataFrame, units: Units, matcher: Matcher) -> DataFrame:
    """For each merged run the repeated stretches of windows, from its own start.

    Runs of frequent anchors get the digests of their ``windows`` instead.
    """
    spans = pa.list_(pa.struct([("from", pa.int64()), ("n", pa.int64())]))

    def judged(rows: list[tuple], alone: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[2], r[3] + r[5]))
        order = {doc: i << 32 for i, doc in enumerate(dict.fromkeys(r[2] for r in rows))}
        out = []
        for mask in matcher([r[4] for r in rows], [order[r[2]] + r[3] for r in rows]) if rows else []:
            edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
            out.append([{"from": a, "n": z - a} for a, z in zip(edges[::2].tolist(), edges[1::2].tolist())])
        ids, anchors, docs, starts, runs, _ = zip(*rows, *alone)
        windows = pa.array([window_digests(run, units) if anchor & 1 else None for anchor, run in zip(anchors, runs)], pa.list_(pa.binary()))
        columns = [pa.array([a & -2 for a in anchors]), pa.array(ids), pa.array(docs), pa.array(starts), pa.array(out + [[]] * len(alone), spans), windows]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "id", "first_doc", "first_start", "spans", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, alone, size = [], [], 0
        stream = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("id", "anchor", "doc", "start", "run", "lead"))))
        for _, group in groupby(stream, key=lambda r: (r[1], r[0] if r[1] & 1 else 0)):
            related, single = _related(list(group), units)
            shard.extend(related)
            alone.extend(single)
            size += sum(len(r[4]) for r in related) + sum(40 + (r[1] & 1) * 16 * len(r[4]) for r in single)
            if size > units.shard:
                yield judged(shard, alone)
                shard, alone, size = [], [], 0
        if shard or alone:
            yield judged(shard, alone)

    dealt = merged.repartition(F.when(F.col("anchor") % 2 == 0, F.col("anchor")).otherwise(F.col("id"))).sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, id long, first_doc long, first_start long, spans array<struct<from:long,n:long>>, windows array<binary>")


def _by_window(judged: DataFrame) -> DataFrame:
    """anchor, id, place and repeated ``spans`` of the runs of frequent anchors.

    Only the first place of each different window is carried back to its run;
    all other windows of the run are repeated.
    """
    run = ["anchor", "id", "first_doc", "first_start", "n"]
    runs = judged.where("windows is not null").withColumn("n", F.size("windows"))
    each = runs.select(*run, F.posexplode("windows").alias("from", "window"))
    each = each.withColumn("place", _place(F.col("first_doc"), F.col("first_start") + F.col("from")))
    # Rows that share a doc_id but not a text can share a place: neither is earlier.
    tied = each.groupBy("window", "place").agg(F.collect_set(F.struct(*run, "from")).alias("runs"))
    first = tied.groupBy("window").agg(F.min_by("runs", "place").alias("runs")).select(F.inline("runs"))
    marked = runs.select(*run, F.lit(None).cast("int").alias("from")).union(first).groupBy(*run).agg(F.collect_list("from").alias("fresh"))
    again = F.array_except(F.sequence(F.lit(0), F.col("n") - 1), "fresh")
    spans = F.transform(again, lambda i: F.struct(i.cast("long").alias("from"), F.lit(1).cast("long").alias("n")))
    return marked.select("anchor", "id", "first_doc", "first_start", spans.alias("spans"))


RESULT = "doc_id long, n_units long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _rest(data: np.ndarray, first: np.ndarray, n: np.ndarray, units: Units, with_text: bool) -> tuple:
    """What is left of one text after removing ``n`` windows from each ``first`` one on."""
    raw = data.tobytes()
    if not len(first):
        words = raw.split() if units.words else raw
        kept = b" ".join(words) if units.words else raw
        return len(words), 0, 0, hashlib.sha256(kept).hexdigest(), kept if with_text else None
    starts, ends = units.bounds(data)
    change = np.bincount(first, minlength=len(starts) + 1) - np.bincount(first + n + units.window - 1, minlength=len(starts) + 1)
    gone = np.cumsum(change[:-1]) > 0
    if units.words:
        kept = b" ".join([raw[a:z] for a, z in zip(starts[~gone].tolist(), ends[~gone].tolist())])
    else:
        kept = data[~gone].tobytes()
    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(starts), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None


def _digest(docs: DataFrame, units: Units, with_text: bool) -> DataFrame:
    """The result of every row, without its ``spans`` of windows."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_units", "n_removed", "n_spans")] + [("kept_sha256", pa.string()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = b.column("spans")
            first, n = (c.to_numpy() for c in spans.flatten().flatten())
            to = np.cumsum(spans.value_lengths().fill_null(0).to_numpy())
            out = [
                (doc_id, *_rest(_bytes(text), first[a:z], n[a:z], units, with_text))
                for doc_id, text, a, z in zip(b.column("doc_id").to_pylist(), b.column("text"), np.r_[0, to[:-1]].tolist(), to.tolist())
            ]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * 6, schema)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text", "spans").mapInArrow(run, RESULT)


def remove_repeats(docs: DataFrame, units: Units, matcher: Matcher, with_text: bool = True, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_units, n_removed, n_spans, kept_sha256 and the ``kept`` bytes of every row."""
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), "text", row_key(doc_id, F.col("text")).alias("key"), F.coalesce(doc_id, F.lit(LAST_ID)).alias("doc"))
    repeated = _bits(_anchors(rows, units).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    noted = materialize(_noted(rows, units, repeated), spark, "noted-runs")
    run = ["anchor", "id"]
    merged = materialize(noted.groupBy(*run).agg(F.min(_place(F.col("doc"), F.col("start"))).alias("place")), spark, "different-runs")
    kinds = merged.groupBy("anchor").agg(F.count("*").alias("n"))
    fetched = _fetched(rows, units, _bits(kinds.where("n > 1")), _bits(kinds.where(F.col("n") > frequent)))
    judged = materialize(_matched(fetched, units, matcher), spark, "judged-runs")
    matched = judged.where("windows is null").drop("windows").union(_by_window(judged))
    first_doc = F.floor(F.col("place") / F.lit(2**32)).cast("long")
    first_start = (F.col("place") - _place(first_doc, F.lit(0))).cast("long")
    # Runs that are alone with their anchor repeat nothing but themselves.
    alone = merged.join(judged.select(*run), run, "left_anti").select(*run, first_doc.alias("first_doc"), first_start.alias("first_start"), F.lit(None).cast(dict(matched.dtypes)["spans"]).alias("spans"))
    earliest = (F.col("doc") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    shifted = F.transform("spans", lambda s: F.struct((F.col("start") + s["from"]).alias("start"), s["n"].alias("n")))
    spans = (
        noted.join(matched.union(alone), run)
        .select("key", F.explode(F.when(earliest, shifted).otherwise(F.array(F.struct("start", "n")))).alias("span"))
        .groupBy("key").agg(F.collect_list("span").alias("spans"))
    )
    return _digest(rows.join(spans, "key", "left"), units, with_text)
