"""Removing repeated word passages with suffix automata of reference shards.

The runs of text that may repeat are gathered in reference shards of bounded
size (see ``passages``). Each shard gets a suffix automaton whose states know
where their strings end first. The shard's texts are then streamed through it:
matching statistics give the longest match that ends at each word, and where
it reaches the window's length, the state of the last ``window`` words tells
whether they occur earlier.

Defined results: a null or blank text has no words and keeps none; rows that
repeat a doc_id share its place in order, so the same words at the same start
are not earlier in either; null ids come last; an empty table gives an empty result; other columns
are never looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.passages import Units, remove_repeats
from tessera.sources.tables import read_table

WORDS = Units(words=True, window=20, gram=8, shard=600_000)


class SuffixAutomaton:
    """All substrings of the texts added, with the first place where each ends."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [-1]

    def state(self, follows: dict, link: int, length: int, first: int) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def step(self, last: int, word: bytes, place: int) -> int:
        """The state of the text read so far plus ``word``."""
        follows, link, length = self.next, self.link, self.length
        known = follows[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1 if known is not None else self.state({}, 0, length[last] + 1, place)
        at = last
        while new >= 0 and at >= 0 and word not in follows[at]:
            follows[at][word] = new
            at = link[at]
        if at < 0:
            return new
        old = follows[at][word]
        if length[old] != length[at] + 1:
            copy = self.state(dict(follows[old]), link[old], length[at] + 1, self.first[old])
            link[old] = copy
            while at >= 0 and follows[at].get(word) == old:
                follows[at][word] = copy
                at = link[at]
            old = copy
        if new < 0:
            return old
        link[new] = old
        return new

    def add(self, words: list[bytes], place: int) -> None:
        last = 0
        for i, word in enumerate(words):
            last = self.step(last, word, place + i)

    def repeats(self, words: list[bytes], place: int, window: int) -> np.ndarray:
        """For each window of ``words`` whether it ends earlier than here."""
        follows, link, length, first = self.next, self.link, self.length, self.first
        out = np.zeros(max(0, len(words) - window + 1), bool)
        at = matched = 0
        for i, word in enumerate(words):
            while at and word not in follows[at]:
                at = link[at]
                matched = length[at]
            if word in follows[at]:
                at = follows[at][word]
                matched += 1
            if matched >= window:
                while length[link[at]] >= window:
                    at = link[at]
                    matched = length[at]
                out[i - window + 1] = first[at] < place + i
        return out


def match_words(runs: list[bytes], places: list[int]) -> list[np.ndarray]:
    """Masks of repeated windows; ``runs`` start at ``places`` and come in the order of their anchors."""
    texts = [run.split() for run in runs]
    automaton = SuffixAutomaton()
    for text, place in zip(texts, places):
        automaton.add(text, place)
    return [automaton.repeats(text, place, WORDS.window) for text, place in zip(texts, places)]


def unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier."""
    docs = read_table(spark, data_dir, "documents")
    found = remove_repeats(docs, WORDS, match_words, with_text=False)
    return found.selectExpr("doc_id", "n_units as n_words", "n_removed", "kept_sha256")
