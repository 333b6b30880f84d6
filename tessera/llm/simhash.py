"""SimHash near-duplicates through anchor points of a covering code.

A text's fingerprint has 64 bits; texts are linked when few bits differ. Two
fingerprints that differ in at most three bits agree in one half up to one
bit. The 31-bit Hamming code covers each half: every 31-bit string is at most
one bit from exactly one codeword, its anchor. A fingerprint is sent to all
anchors within the covering radius plus one bit (16 at most), where it meets
the fingerprints whose own anchor that is, and only those are compared.

Equal fingerprints are merged before, so thousands of copies cost as much as
one, and a fingerprint has at most 2080 others within two bits.

Defined results: null, empty and blank texts have fingerprint zero and are
linked like others; texts of fewer words than a shingle are one shingle;
repeated rows share a component; a component of null ids only has a null id;
an empty table gives an empty result; other columns are untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import row_key
from tessera.llm.components import components
from tessera.session import materialize
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
#: Bit p - 1 of a half stands at place p of the code; MASKS[j] has the places whose number has bit j.
MASKS = tuple(sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5))


def fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()  # as bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(width, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    # One byte column at a time keeps long texts small in memory.
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.unpackbits(octets[:, k : k + 1], axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row key and fingerprint (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([fingerprint(t.as_py(), width) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("key"), prints], ["doc_id", "key", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    return rows.mapInArrow(run, "doc_id long, key long, print long")


def _place(half: Column) -> Column:
    """Place of the bit that separates ``half`` from its codeword; 0 if none."""
    return sum((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(MASKS))


def _flipped(half: Column, place: Column) -> Column:
    return F.when(place == 0, half).otherwise(half.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (place - 1).cast("int"))))


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints with at most ``most_bits`` differing bits, at most 3."""
    if not 0 <= most_bits <= 3:
        raise ValueError("anchors cover up to 3 differing bits")
    low = F.col("print").bitwiseAND(F.lit(0x7FFFFFFF))
    high = F.shiftrightunsigned("print", 32).bitwiseAND(F.lit(0x7FFFFFFF))
    halves = prints.select("print", F.explode(F.array(F.struct(F.lit(0).alias("side"), low.alias("half")), F.struct(F.lit(1).alias("side"), high.alias("half")))).alias("h"))
    halves = halves.select("print", "h.side", "h.half", _place(F.col("h.half")).alias("place"))
    own = halves.select(F.col("print").alias("a"), "side", _flipped(F.col("half"), F.col("place")).alias("anchor"))
    place = F.col("place")
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda p: (p != place) & (p < p.bitwiseXOR(place)))
    near = F.when(place == 0, F.array("half")).otherwise(F.concat(
        F.array(_flipped(F.col("half"), place)),
        F.transform(pairs, lambda p: _flipped(_flipped(F.col("half"), p), p.bitwiseXOR(place))),
    ))
    sent = halves.select(F.col("print").alias("b"), "side", F.explode(near).alias("anchor"))
    close = (own["side"] == sent["side"]) & (own["anchor"] == sent["anchor"]) & (F.col("a") < F.col("b"))
    close &= F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return own.join(sent, close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, key, print, ``group`` and ``component``, the smallest doc_id of the group that links reach."""
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, width), spark, "fingerprints")
    unique = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), spark, "unique-fingerprints")
    groups = components(links(unique, most_bits)).withColumnRenamed("node", "print")
    grouped = unique.join(groups, "print", "left").select("print", "first", F.coalesce("smallest", "print").alias("group"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component"))
    return prints.join(grouped.join(least, "group").select("print", "group", "component"), "print")


def keep_one_each(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row left of every component, that of the smallest doc_id."""
    found = near_duplicates(docs.select("doc_id", "text"), width, most_bits)
    kept = found.groupBy("group").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key"))
    rows = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )
