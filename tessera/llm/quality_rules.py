"""Quality rules: a table of thresholds compiled into one projection.

Every metric is a Spark expression over the whole text, and every rule sets
bounds for one metric, so all rules run in a single pass without shuffles or
user functions.

Defined results: a null, empty or blank text has no words and fails; repeated
rows are judged alike; an empty table gives an empty result; further columns
are never looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, let, words
from tessera.sources.tables import read_table

WINDOW = 8
#: Function words of English, German, French and Spanish, then of other languages that
#: are written with the same letters: Italian, Portuguese, Dutch, Swedish, Danish and
#: Norwegian, Finnish, Hungarian, Indonesian, Swahili, Tagalog, Albanian.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by this "
    "der die das und in zu den mit von ist für auf nicht ein im dem "
    "le la les de des et un une en que qui pour dans sur par est "
    "el los las y del se una por con para su como lo "
    "il di che non della sono os do da em um uma não het een van dat niet och att det som är inte og er ikke til "
    "ja ei että az és hogy nem egy yang dan ini dengan untuk ya na wa kwa ni ang ng sa mga të dhe një"
).split()
#: Everything but letters that none of these languages uses.
KNOWN_LETTERS = "[\\P{L}A-Za-zÀ-ÿŐőŰűŒœŸ]+"
#: A text with more than one other letter in so many characters is in a language without
#: a list here, such as Russian, Greek or Polish. Its function words can't be counted.
OTHER_LETTERS = 50


@dataclass(frozen=True)
class Rule:
    """A text passes when its ``metric`` lies within the closed bounds."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: The limits kept for web text. They aim at markup, tables and lists of
#: names, and leave ordinary short prose alone.
RULES = (
    Rule("enough words", "words", least=20),
    Rule("few repeated passages", "repeated_word_ratio", most=0.30),
    Rule("usual word length", "mean_word_length", least=2, most=15),
    Rule("few symbols", "symbols_per_word", most=0.20),
    Rule("has function words", "words_per_stop_word", most=100),
    Rule("few repeated lines", "repeated_line_ratio", most=0.50),
)


def repeated_words(tokens: Column, width: int) -> Column:
    """Words inside windows of ``width`` words found at least twice in the text."""

    def of_windows(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

        covered = F.aggregate(
            F.sort_array(let(tagged, starts)),
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered["n"])

    def joined(step: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    # Hashes of 1, 2, 4, ... words, each from two of half the width.
    hashes, span = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while span < width:
        step = min(span, width - span)
        hashes = let(hashes, joined(step))
        span += step
    whole = let(hashes, lambda h: F.slice(h, 1, F.size(h) - width + 1))
    return F.when(F.size(tokens) > width, let(whole, of_windows)).otherwise(0).cast("long")


def text_metrics(docs: DataFrame, text: str = "text", stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with one struct column ``metrics`` more."""
    body = F.coalesce(F.col(text), F.lit(""))
    known = [*stop_words, *(w.capitalize() for w in stop_words)]
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = F.struct(words(body).alias("tokens"), lines.alias("lines"), body.alias("body"))

    def measures(c: Column) -> Column:
        t = c["tokens"]
        n, n_lines = F.size(t), F.size(c["lines"])
        per = lambda x, total: F.when(total > 0, x / total).otherwise(F.lit(0.0))
        chars = F.length(F.array_join(t, ""))
        symbols = F.length(F.regexp_replace(c["body"], F.lit("[^#*$%&|<>]+"), F.lit("")))
        dup_lines = n_lines - F.size(F.array_distinct(c["lines"]))
        repeat = repeated_words(t, WINDOW)
        stop = F.size(F.filter(t, lambda w: w.isin(*known)))
        others = F.length(F.regexp_replace(c["body"], F.lit(KNOWN_LETTERS), F.lit("")))
        per_stop = F.when(OTHER_LETTERS * others > chars, 0.0).otherwise(n / (stop + 1))
        return F.struct(
            n.cast("long").alias("words"), chars.cast("long").alias("word_chars"), symbols.cast("long").alias("symbols"),
            dup_lines.cast("long").alias("repeated_lines"), repeat.alias("repeated_words"), per(chars, n).alias("mean_word_length"),
            per(symbols, n).alias("symbols_per_word"), per_stop.alias("words_per_stop_word"),
            per(dup_lines, n_lines).alias("repeated_line_ratio"),
        )

    return docs.withColumn("metrics", let(counted, measures))


def passes(metrics: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression over ``metrics``."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.metric == "repeated_word_ratio":  # in whole numbers, so that the bound itself is exact
            verdict &= 100 * metrics["repeated_words"] <= round(100 * rule.most) * metrics["words"]
            continue
        if rule.least is not None:
            verdict &= metrics[rule.metric] >= rule.least
        if rule.most is not None:
            verdict &= metrics[rule.metric] <= rule.most
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns only."""
    judged = text_metrics(docs.select(F.struct("*").alias("row"), F.col("text")))
    return judged.where(passes(F.col("metrics"), rules)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    m = F.col("metrics")
    failed = (m["words"] < 20) | (100 * m["repeated_words"] > 30 * m["words"])
    return text_metrics(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", m["words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["symbols"].alias("n_symbols"),
        m["repeated_lines"].alias("n_dup_lines"), m["repeated_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & passes(m)).alias("kept"),
    )
