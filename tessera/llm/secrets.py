"""Secret scan: strong patterns, and weak ones that count only together.

Some findings are sure by themselves: assigned passwords and tokens, access
identifiers, long hexadecimal keys. Others look like plain text alone: a
40-character key, or an address. A credential has several parts that stand
close together, so the weak parts are joined by interval with the access
identifiers around them: a key is reported if an access identifier starts
within ``SCOPE`` code points of it, an endpoint if an identifier and a secret
both do. The join is a range window over a text's parts in the order of their
starts, so its work doesn't grow with the number of pairs.

All positions are code points, ends exclusive.

Defined results: null and empty texts hold no secrets; repeated rows get equal
findings; an empty table gives an empty result; other columns are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import let, row_key
from tessera.session import materialize
from tessera.sources.tables import read_table

ASSIGN = """((?i:password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
#: Weak parts: a key of 40 characters with digits and both cases, and an address.
KEY = "(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = "(?:https?|s3|jdbc:[a-z]+|postgres|mongodb)://[^\\s\"'<>]+"

KINDS = ("assign", "access", "hex", "key", "endpoint")
SCOPE = 400
REDACTED = "[secret]"


def found(text: Column, kind: int, pattern: str, least: int, group: int = 0) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters, as (start, kind, end)."""
    sizes = lambda strings: F.transform(strings, lambda s: F.length(s))

    def spans(matches: Column) -> Column:
        # What stands between the matches gives their places.
        gaps = sizes(F.split(text, pattern))
        both = F.arrays_zip(gaps.alias("gap"), sizes(matches).alias("long"), sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("value"))
        empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:int>>")
        walked = F.aggregate(
            F.slice(both, 1, F.size(matches)),
            F.struct(F.lit(0).alias("at"), empty.alias("out")),
            lambda a, m: F.struct(
                (a["at"] + m["gap"] + m["long"]).alias("at"),
                F.array_append(a["out"], F.struct(
                    (a["at"] + m["gap"]).alias("start"), F.lit(kind).alias("kind"), (a["at"] + m["gap"] + m["long"]).alias("end"), m["value"].alias("value")
                )).alias("out"),
            ),
        )["out"]
        return F.transform(F.filter(walked, lambda s: s["value"] >= least), lambda s: F.struct(s["start"], s["kind"], s["end"]))

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(none)


def parts(text: Column) -> tuple[Column, Column]:
    """Sure and weak findings of one text."""
    text = F.coalesce(text, F.lit(""))
    # Runs shorter than asked are left out by the expression where that can't change other matches.
    sure = F.concat(found(text, 0, ASSIGN, 6, 2), found(text, 1, ACCESS.replace("+", "{16,}"), 20), found(text, 2, HEX.replace("+", "{24,}"), 24))
    # Weak parts count only near an access identifier, so other texts needn't be searched.
    weak = F.when(text.rlike(ACCESS), F.concat(found(text, 3, KEY, 40), found(text, 4, ENDPOINT, 8))).otherwise(F.slice(sure, 1, 0))
    return F.sort_array(sure), weak


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text's ``key``, ``base`` findings and ``spans``, which adds the linked weak ones."""
    spark = docs.sparkSession
    sure, weak = parts(F.col("text"))
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), sure.alias("base"), weak.alias("weak"))
    rows = materialize(rows, spark, "secret-parts")
    near = Window.partitionBy("key").orderBy("part.start").rangeBetween(-SCOPE, SCOPE)
    kind = F.col("part.kind")
    complete = (F.max(kind == 1).over(near)) & ((kind == 3) | F.max(kind.isin(0, 2, 3)).over(near))
    linked = (
        rows.where(F.exists("base", lambda s: s["kind"] == 1) & (F.size("weak") > 0))
        .select("key", F.explode(F.concat("base", "weak")).alias("part")).distinct()
        .withColumn("complete", complete).where(F.col("complete") & (kind >= 3))
        .groupBy("key").agg(F.collect_list("part").alias("linked"))
    )
    spans = F.sort_array(F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.concat("base", "linked")))
    return rows.join(linked, "key", "left").select("doc_id", "key", "base", spans.alias("spans"))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every stretch covered by spans replaced by one marker."""
    ends = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    cut = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(
                F.concat(a["out"], F.array(text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit(REDACTED)))
            ).alias("out"),
        )),
        lambda a: F.concat(F.array_join(a["out"], ""), text.substr(a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in their texts replaced; n_chars follows the text."""
    hits = find_secrets(docs.select("doc_id", "text")).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key")).join(hits, "key", "left")
    clean = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("spans")))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("clean").cast("long"))}
    return rows.withColumn("clean", clean).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the sure findings and the places of all findings in every document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listing(F.col("base")), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"),
    )
