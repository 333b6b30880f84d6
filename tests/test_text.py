import pytest
from pyspark.sql import functions as F

from tessera.functions.text import line_words, whitespace_tokens, word_tokens
from tests.oracle import duck


def test_java_style_splitting(spark):
    cases = ["hello world", " lead", "trail  ", "a  b", "", "   ", "x\ny z\n\n", "Tab\there"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.w for r in df.select(line_words(F.col("t")).alias("w")).collect()]
    assert got[0] == ["hello", "world"]
    assert got[1] == ["", "lead"]
    assert got[2] == ["trail"]
    assert got[3] == ["a", "", "b"]
    assert got[4] == [""]
    assert got[5] == []
    assert got[6] == ["x", "y", "z", ""]
    assert got[7] == ["Tab\there"]


def test_tokenizers_match_mllib(spark):
    from pyspark.ml.feature import RegexTokenizer, Tokenizer

    # Plain words, words joined by marks, whitespace runs and accents.
    rows = [
        (0, "Seven Grey herons slept"),
        (1, "Rain fell On both banks all night"),
        (2, "salt;pepper;thyme"),
        (3, "  été\tÉTÉ \r\n x  "),
        (4, ""),
    ]
    df = spark.createDataFrame(rows, "id int, sentence string")
    ml_ws = Tokenizer(inputCol="sentence", outputCol="t").transform(df)
    ml_re = RegexTokenizer(inputCol="sentence", outputCol="t", pattern="\\W").transform(df)
    ours_ws = df.select("id", whitespace_tokens(F.col("sentence")).alias("t"))
    ours_re = df.select("id", word_tokens(F.col("sentence")).alias("t"))
    assert sorted((r.id, r.t) for r in ml_ws.select("id", "t").collect()) == sorted((r.id, r.t) for r in ours_ws.collect())
    assert sorted((r.id, r.t) for r in ml_re.select("id", "t").collect()) == sorted((r.id, r.t) for r in ours_re.collect())
    counts = {r.id: len(r.t) for r in ours_ws.collect()}
    assert [counts[i] for i in range(3)] == [4, 7, 1]
