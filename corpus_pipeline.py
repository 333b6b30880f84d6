"""Prepares documents as training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read again as the next stage's documents, so a lost executor
repeats part of one stage at most. All stages but the last return the columns
of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import packing, quality_rules, secrets, simhash, source_mix
from tessera.session import materialize
from tessera.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a marker."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their weights."""
    return source_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents' pieces, placed in sequences of fixed length."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, "corpus")
    return docs
