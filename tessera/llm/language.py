"""Language identification: known words first, then shorter and shorter letter groups.

A word seen in training adds its log frequency in every language. A word that
wasn't seen is judged by the longest letter groups of it that were, from four
letters down to one. The language with the highest sum wins.

The model is fitted on a sample of about ``TRAIN_DOCS`` labelled texts, shared
out so that rare languages are learned from all their texts, and keeps at most ``MOST_WORDS`` words and ``MOST_GRAMS`` letter groups, which
bounds what is sent to the tasks. Every text is then judged as a whole.

Defined results: a null text, or one without a letter, is ``und`` with score
0, as is every text if no labelled ones exist; equally likely languages go to
the first by code point; repeated rows are judged alike; other columns are
never looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
TRAIN_DOCS = 5_000
MOST_WORDS = 60_000
MOST_GRAMS = 60_000
MEMORY = 150_000
HASHES = 2**48
UNKNOWN = "und"


def grams(word: str, width: int) -> list[str]:
    marked = f"<{word}>" if width > 1 else word
    return [marked[i : i + width] for i in range(len(marked) - width + 1)]


@dataclass
class Model:
    """Log frequencies, one column for each language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def backoff(self, word: str) -> np.ndarray:
        for width in range(LONGEST, 0, -1):
            if found := [v for g in grams(word, width) if (v := self.grams.get(g)) is not None]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)


class Judge:
    """Scores texts; remembers the rows of recent words within ``MEMORY``."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.table = np.zeros((MEMORY, len(model.languages)), np.float32)
        self.rows: dict[str, int] = {}

    def places(self, words: list[str]) -> np.ndarray:
        rows = self.rows
        places = list(map(rows.get, words))
        if None in places:
            if len(rows) + len(words) > MEMORY:
                rows.clear()
            for word in words:
                if word not in rows:
                    known = self.model.words.get(word)
                    self.table[len(rows)] = self.model.backoff(word) if known is None else known
                    rows[word] = len(rows)
            places = list(map(rows.get, words))
        return np.array(places)

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall((text or "").lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), MEMORY // 2):
            total += self.table[self.places(words[i : i + MEMORY // 2])].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def count_parts(labelled: DataFrame) -> DataFrame:
    """lang, width (0 for whole words), part and its number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total: Counter = Counter()
            by: dict[str, Counter] = {}
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
                by.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            for lang, words in by.items():
                for word, n in words.items():
                    total[lang, 0, word] += n
                    for width in range(1, LONGEST + 1):
                        for g in grams(word, width):
                            total[lang, width, g] += n
            lang, width, part = zip(*total) if total else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(width, pa.int32()), pa.array(part, pa.string()), pa.array(total.values(), pa.int64())],
                ["lang", "width", "part", "n"],
            )

    counted = labelled.select("lang", "text").mapInArrow(run, "lang string, width int, part string, n long")
    return counted.groupBy("lang", "width", "part").agg(F.sum("n").alias("n"))


def rows_per_language(counts: list[int], total: int) -> float:
    """The most rows a language may give if all languages together give ``total``."""
    left = total
    for i, n in enumerate(sorted(counts)):
        level = left / (len(counts) - i)
        if n > level:
            return level
        left -= n
    return float(total)


def fit(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Learn from about ``train_docs`` rows with text and lang, up to the same number for each language."""
    spark = labelled.sparkSession
    sizes = labelled.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(train_docs).collect()
    most = rows_per_language([r["count"] for r in sizes], train_docs)
    limits = spark.createDataFrame([(r.lang, int(HASHES * min(1.0, most / r["count"]))) for r in sizes], "lang string, below long")
    rows = labelled.where("text is not null").join(F.broadcast(limits), "lang")
    picked = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(HASHES)) < F.col("below")
    counts = count_parts(rows.where(picked)).where("length(part) <= 40")
    whole = F.col("width") == 0
    totals = counts.groupBy("part", whole.alias("whole")).agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    words = totals.where("whole and all > 1").orderBy(F.desc("all"), "part").limit(MOST_WORDS).collect()
    parts = totals.where("not whole").orderBy(F.desc("all"), "part").limit(MOST_GRAMS).collect()
    languages = sorted({lang for r in parts for lang in r.by}, key=lambda s: s.encode())

    def table(found: list) -> dict[str, np.ndarray]:
        seen = np.array([[r.by.get(lang, 0) for lang in languages] for r in found], np.float64).reshape(-1, len(languages))
        logs = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(found) + 1)).astype(np.float32)
        return {r.part: row for r, row in zip(found, logs)}

    return Model(languages, table(words), table(parts))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for b in batches:
            found = [judge(t.as_py()) for t in b.column("text")]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held()).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", held().alias("held_out"), "lang_pred", "score")
