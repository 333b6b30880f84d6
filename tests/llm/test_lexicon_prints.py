"""Fingerprints of texts, their lexicon against a plain count and their likeness against shared terms."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import lexicon_prints as prints

# Texts made up for the test.
ODD = [(None, None), (1, ""), (2, " \n!"), (3, "One"), (3, "One"), (4, "ÉTÉ été"), (5, "été")]


def prose(seed: int, n: int = 300) -> list[str]:
    return [f"w{random.Random(seed * 1000 + i).randrange(3000)}" for i in range(n)]


def test_lexicon_equals_plain_count(spark):
    texts = [" ".join(prose(i)) + " Common" * 2 for i in range(200)] + ["common, rare-1"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    seen = Counter(t for text in texts for t in prints.terms(text))
    want = {xxhash.xxh64_intdigest(t) for t, n in seen.items() if max(2, 0.05 * 201) <= n <= 0.2 * 201}
    assert want and set(prints.lexicon(docs, (0.05, 0.2)).tolist()) == want
    assert len(prints.lexicon(docs.limit(0))) == 0


def test_odd_texts_have_defined_fingerprints(spark):
    rows = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, term string, n int")
    found = prints.add_fingerprints(rows, prints.lexicon(rows), {"text": "print"}, ["doc_id", "n"]).collect()
    got = [r["print"] for r in found]
    none = "0" * prints.LEXICONS * prints.DIGITS
    assert found[0].asDict().keys() == {"doc_id", "n", "print"}
    assert got[:3] == [none] * 3 and got[3] == got[4] != none and got[5] == got[6] != got[3]


def test_likeness_follows_shared_terms(spark):
    base = prose(1, 400)
    texts = [" ".join(base), " ".join(reversed(base)), " ".join(base[:360] + prose(2, 40)), " ".join(base[:200] + prose(3, 200)), " ".join(prose(4, 400))]
    none = np.zeros(0, np.uint64)
    pairs = spark.createDataFrame([(prints.fingerprint(texts[0], none), prints.fingerprint(t, none)) for t in texts], "a string, b string")
    same, turned, edited, half, other = (r[0] for r in pairs.select(prints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == turned == 1 and 1 > edited > 0.5 > half > other and other < 0.2


def test_very_long_text_is_whole():
    words = [f"w{i}" for i in range(300_000)]
    none = np.zeros(0, np.uint64)
    first = prints.fingerprint(" ".join(words), none)
    assert first == prints.fingerprint(" ".join(reversed(words)), none) != prints.fingerprint(" ".join(words[:150_000]), none)
