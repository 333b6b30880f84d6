"""Mixing sources to target weights by entropy balancing.

The mix stays as near as possible to the input, measured by the relative
entropy of its words, while each source meets its target. The dual of that
problem is convex, and its solution tilts every document's rate by the
exponent of its source's multiplier. Newton's method finds the multipliers.
Documents enter the dual only through the summed size of their source, so an
iteration runs over one row per source, however many documents there are.

Rates become whole copies by systematic rounding: within blocks of a source,
documents are counted in the order of their sizes, and a copy is taken each
time the running rate passes a whole number. The error is then at most about
one document a block. Several starting points are tried and the nearest kept.

Defined results: a null text has size 0 and is never taken; documents without
a source form a source of their own, last in order; repeated rows are separate
documents; an empty table gives an empty mix; other columns are untouched.
Results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import row_key, word_total
from tessera.session import materialize, row_count_at_most
from tessera.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 10_000
STARTS = 16
#: Newton steps from a distance of one to the multiplier's last digit.
LAST_STEPS = 8
BROADCAST_SOURCES = 100_000


def targets(sources: DataFrame, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (with ``weight`` and ``source_size``) with their ``target`` words.

    The sum of the targets is ``share`` of all words, split by weight. A target
    stops at ``most`` times its source's size and passes the excess on.
    """
    cap = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while True:  # the capped sources only become more, so this ends
        full = cap <= level * F.col("weight")
        held, free, n = sources.agg(
            F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == before or not free:
            break
        before, level = n, max(level, (share * total - held) / free)
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def tilted_rate(size: Column, target: Column) -> Column:
    """exp(multiplier) after Newton steps on the dual ``size * exp(m) - target * m``.

    A step lowers a distant multiplier by almost one, so the number of steps
    follows from the distance, and the multiplier no longer changes at the end.
    """
    far = F.ceil(F.log(MOST_COPIES * size / target)).cast("int")
    steps = F.sequence(F.lit(1), F.greatest(far, F.lit(0)) + LAST_STEPS)
    m = F.aggregate(steps, F.lit(math.log(MOST_COPIES)), lambda m, _: m - 1 + target / size * F.exp(-m))
    return F.when((size > 0) & (target > 0), F.exp(m)).otherwise(0.0)


def numbered(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row with its source's plan and its place ``nth`` in its block."""
    if row_count_at_most(plan, BROADCAST_SOURCES):
        plan = F.broadcast(plan)
    rows = sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("block", F.pmod("key", "blocks"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("source", "block").orderBy("size", "key")))


def copies(start: Column) -> Column:
    passed = lambda n: F.floor(F.round(F.col("rate") * n + start, 9))
    return (passed(F.col("nth")) - passed(F.col("nth") - 1)).cast("int")


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: size, target, rate, blocks and best starting point.

    ``sized`` has source, size and key. Sources are in code point order, null
    last, and take the ``weights`` in turn.
    """
    spark = sized.sparkSession
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), spark, "sources")
    # One row a source: numbering them is the only step in a single task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), spark, "source-weights")
    plan = targets(sources).withColumns({
        "rate": tilted_rate(F.col("source_size"), F.col("target")),
        "blocks": F.ceil(F.col("rows") / BLOCK_ROWS),
    }).drop("rows", "weight")
    starts = [(j + 0.5) / STARTS for j in range(STARTS)]
    miss = [F.struct(F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.first("target")).alias("miss"), F.lit(u).alias("start")) for u in starts]
    best = numbered(sized, plan).groupBy("source").agg(F.least(*miss)["start"].alias("start"))
    both = plan.join(best.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return materialize(both, spark, "mix-plan")


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken."""
    rows = docs.select(F.struct("*").alias("row"), "source", word_total(F.col("text")).alias("size"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    plan = mix_plan(materialize(rows.drop("row"), docs.sparkSession, "sizes"))
    taken = numbered(rows, plan).withColumn("copies", copies(F.col("start"))).where("copies > 0 and size > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_total(F.col("text")).alias("size"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    sized = materialize(sized, spark, "sizes")
    return numbered(sized, mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (copies(F.col("start")) * F.col("size")).alias("taken")
    )
