"""I-Match fingerprints of texts that survive edits.

A text is reduced to its terms of middling rarity: those whose inverse document
frequency lies in a chosen band. Rare terms are misprints and numbers, common
ones say nothing. The distinct terms are sorted and hashed under several random
lexicons. A hash stands only while all its terms do, so each lexicon comes in
ever thinner versions, every one with about half the terms of the one before,
and a text is hashed under the thinnest that still holds one of its terms. Short
and long texts then stake about as few terms on each hash, and the share of
equal hashes tells how alike two texts are.

Defined results: null, empty and blank texts have no terms and the fingerprint
of zeros; a text without a term in the band is hashed by all its terms; equal
texts, also in repeated rows, have equal fingerprints; an empty table gives an
empty lexicon; columns that aren't named are never looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of all texts that a term of the band occurs in, least and most.
BAND = (0.001, 0.1)
LEXICONS = 32
#: Hexadecimal digits of each lexicon's hash.
DIGITS = 4
#: Different terms that a task counts before it hands them on.
COUNTED = 500_000
FACTORS = np.random.default_rng(11).integers(0, 2**63, LEXICONS, np.uint64) * np.uint64(2) + np.uint64(1)
#: ASCII letters and digits and all bytes of other characters stay, the rest separates terms.
SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> set[bytes]:
    """The distinct terms of a text, in lower case."""
    return set((text or "").lower().encode().translate(SEPARATED).split())


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms in the band, from all texts of ``docs``.

    A term counts once a text, and must occur in two at least. The lexicon has at most
    ``1 / band[0]`` times as many terms as a text has on average, whatever the number of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(t) for t in seen], np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(seen.values(), pa.int64())], ["term", "n"])

        for b in batches:
            for text in b.column("text"):
                seen.update(terms(text.as_py()))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    least, most = (share * docs.count() for share in band)
    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n").between(max(2.0, least), most)).select("term").toArrow()
    return np.sort(found.column("term").to_numpy().astype(np.int64).view(np.uint64))


def fingerprint(text: str | None, known: np.ndarray) -> str:
    """The hashes of a text under all lexicons, joined; ``known`` are the sorted hashes of the band's terms."""
    every = np.sort(np.array([xxhash.xxh64_intdigest(t) for t in terms(text)], np.uint64))
    if not len(every):
        return "0" * DIGITS * LEXICONS
    places = np.searchsorted(known, every)
    banded = every[np.append(known, np.uint64(0))[places] == every] if len(known) else every[:0]
    used = banded if len(banded) else every
    out = []
    step = max(1, 2**20 // len(used))  # keeps the table of a very long text small
    for i in range(0, LEXICONS, step):
        # A term's number under a lexicon; the thinnest versions hold the least numbers only.
        numbers = (used[:, None] * FACTORS[i : i + step]) >> np.uint64(12)
        _, width = np.frexp(numbers.min(axis=0).astype(np.float64))
        held = (numbers >> width.astype(np.uint64)) == 0
        out += [xxhash.xxh64_hexdigest(used[column].tobytes())[:DIGITS] for column in held.T]
    return "".join(out)


def add_fingerprints(rows: DataFrame, known: np.ndarray, texts: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and, for each column of ``texts``, its fingerprint under the name given there."""
    shared = rows.sparkSession.sparkContext.broadcast(known)
    kept = rows.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies and texts that stand in two columns often follow each other.
        remembered = lru_cache(8)(lambda text: fingerprint(text, shared.value))
        for b in batches:
            prints = [pa.array([remembered(t.as_py()) for t in b.column(c)], pa.string()) for c in texts]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *prints], [*keep, *texts.values()])

    schema = reduce(lambda s, name: s.add(name, "string"), texts.values(), kept)
    return rows.select(*keep, *(c for c in texts if c not in keep)).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes of two fingerprints, from 0 to 1."""
    starts = range(1, LEXICONS * DIGITS, DIGITS)
    return reduce(add, [(F.substring(a, i, DIGITS) == F.substring(b, i, DIGITS)).cast("int") for i in starts]) / LEXICONS
