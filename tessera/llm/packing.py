"""Packing tokenized documents into sequences of fixed length.

Each task keeps a fixed number of open windows. A document goes to the window
where it leaves the least room. If none has room, the fullest window is
closed, after the document's head has filled it up if more than
``MOST_PADDING`` of it would stay empty. The windows left open at the end are
gathered from all tasks and their pieces packed again, largest first.

Defined results: a null or empty text is the end mark alone; repeated rows are
packed separately; an empty table gives no sequences; other columns are never
looked at.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

LENGTH = 4096
OPEN_WINDOWS = 64
MOST_PADDING = 0.005
END_ID = 2
REMEMBERED = 700_000
#: Sequences' worth of leftover pieces that one task packs.
MERGED = 2000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, closed boolean, ids binary"


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers.

    The vocabulary ignores case and never joins characters across white space,
    so each word is encoded once and remembered. A comma or full stop after a
    letter is a token of its own; what counts is the letter in lower case, as some
    letters end in another mark there.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}  # as they stand in texts
        self.bare: dict[str, bytes] = {}  # without a mark at the end
        self.marks = {m: b"".join(self.encoded([m])) for m in ",."}

    @staticmethod
    def shared(path: str) -> WordEncoder:
        """One encoder for all tasks of a worker process; functions sent to it get new globals each time."""
        held = sys.modules.setdefault("tessera_word_encoders", types.ModuleType("tessera_word_encoders"))
        if path not in vars(held):
            setattr(held, path, WordEncoder(path))
        return getattr(held, path)

    def encoded(self, words: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        raw = np.array(coded.ids, "<u4").tobytes()
        starts = np.array([a for a, _ in coded.offsets], np.int64)
        cuts = [0, *np.searchsorted(starts, np.cumsum([len(w) + 1 for w in words])).tolist()]
        return [raw[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, words: list[str]) -> None:
        split = {w: (w[:-1], w[-1]) if w[-1:] in self.marks and w[-2:-1].lower()[-1:].isalpha() else (w, "") for w in words}
        if len(self.known) + len(split) > REMEMBERED:
            self.known.clear()
        if len(self.bare) + len(split) > REMEMBERED:
            self.bare.clear()
        new = list(dict.fromkeys(w for w, _ in split.values() if w not in self.bare))
        self.bare.update(zip(new, self.encoded(new)))
        self.known.update({w: self.bare[bare] + self.marks.get(mark, b"") for w, (bare, mark) in split.items()})

    def __call__(self, text: str) -> bytes:
        # Sigma has two small forms, which the vocabulary doesn't tell apart as Python does.
        words = (text if "\u03a3" in text else text.lower()).replace("\n", " ").split(" ")
        out = []
        for i in range(0, len(words), REMEMBERED // 4):
            part = words[i : i + REMEMBERED // 4]
            found = list(map(self.known.get, part))
            if None in found:
                missing = {w for w, ids in zip(part, found) if ids is None}
                if len(self.known) + len(missing) > REMEMBERED:
                    missing = set(part)  # as all others are forgotten
                self.learn(list(missing))
                found = list(map(self.known.get, part))
            out += found
        return b"".join(out)


class Packer:
    """Open windows of one task; ``closed`` collects finished pieces."""

    def __init__(self, length: int, windows: int, first_id: int) -> None:
        self.length, self.windows, self.next = length, windows, first_id
        self.open: list[list] = []  # room left, sequence id, pieces
        self.closed: list[tuple] = []

    def put(self, window: list, piece: tuple) -> None:
        window[2].append((*piece, window[1], self.length - window[0]))
        window[0] -= piece[2]
        if not window[0]:
            self.close(window)

    def close(self, window: list) -> None:
        self.open.remove(window)
        self.closed += window[2]

    def best(self, size: int) -> list | None:
        """The open window with the least sufficient room; else a new one, if allowed."""
        fits = [w for w in self.open if w[0] >= size]
        if fits:
            return min(fits, key=lambda w: w[0])
        if len(self.open) < self.windows:
            self.next += 1
            self.open.append([self.length, self.next, []])
            return self.open[-1]
        return None

    def fullest(self) -> list:
        return min(self.open, key=lambda w: w[0])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, windows: int = OPEN_WINDOWS, with_ids: bool = True) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that all tasks can read.
    """
    spark = docs.sparkSession

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder.shared(tokenizer)
        packer = Packer(length, windows, TaskContext.get().partitionId() << 32)
        for b in batches:
            for doc_id, text in zip(b.column("doc_id"), b.column("text")):
                ids = encode(text.as_py() or "") + np.array([END_ID], "<u4").tobytes()
                total, start = len(ids) // 4, 0
                while start < total:
                    size = min(length, total - start)
                    window = packer.best(size)
                    if window is None:
                        window = packer.fullest()
                        if window[0] <= MOST_PADDING * length:
                            packer.close(window)
                            continue
                        size = window[0]
                    part = ids[4 * start : 4 * (start + size)]
                    packer.put(window, (doc_id.as_py(), start, size, zlib.crc32(part), total, part if with_ids else None))
                    start += size
                if len(packer.closed) > 1000:
                    yield batch(packer.closed, True)
                    packer.closed = []
        yield batch(packer.closed, True)
        yield batch([p for w in packer.open for p in w[2]], False)

    def batch(pieces: list[tuple], closed: bool) -> pa.RecordBatch:
        columns = list(zip(*pieces)) if pieces else [()] * 8
        arrays = [pa.array(columns[i], pa.int64()) for i in (0, 1, 2, 3, 4, 6, 7)]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array([closed] * len(pieces), pa.bool_()), pa.array(columns[5], pa.binary())],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "closed", "ids"],
        )

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, 2 * MERGED + 1, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for b in batches:
            for p in b.to_pylist():
                piece = (p["doc_id"], p["start"], p["length"], p["ids_crc32"], p["doc_tokens"], p["ids"])
                window = packer.best(p["length"])
                if window is None:
                    packer.close(packer.fullest())
                    window = packer.best(p["length"])
                packer.put(window, piece)
            yield batch(packer.closed, True)
            packer.closed = []
        yield batch([p for w in packer.open for p in w[2]], True)

    placed = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, SCHEMA), spark, "packed")
    left = placed.where(~F.col("closed"))
    tokens = left.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (length * MERGED)
    # Dealt by hash, so that each task gets pieces of all sizes; the largest go first.
    dealt = left.repartition(tasks, F.xxhash64("sequence_id", "offset")).sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
    return placed.where("closed").union(dealt.mapInArrow(again, SCHEMA)).drop("closed")


def tokenizer_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), with_ids=False).drop("ids")
