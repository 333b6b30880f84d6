"""A trie of conversations, for finding beginnings that many of them share.

A node stands for a distinct sequence of first turns. What its conversations
have in common needs to be stored, read by a model or paid for only once.

Conversations may have very many turns, so the trie isn't built turn by turn but
by halves, as van Emde Boas laid out search trees. A trie is cut at half its
depth. The upper trie and the forest of lower ones below the cut are tries of
half the depth and treated alike, all at the same time; the name of the prefix
that ends at the cut tells the lower ones apart. Unrolled from the smallest
tries upwards, each round hangs the lower tries below their cuts, which doubles
the depth of all. Totals are grafted upwards through the same cuts: each round
adds a lower trie's total to everything above it. So rounds grow with the
logarithm of the longest conversation, and a round joins single turns, never
gathering a conversation or a node's members in one place.

Defined results: null roles and texts are empty; turns come in the order of
their number, null first, then of role and text, and repeated rows are repeated
turns; rows without a conv_id are left out; an empty table gives an empty result;
other columns are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_positions
from tessera.session import materialize

#: A node is busy if it has more than this part of all conversations' turns.
BUSY = 10_000


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), name and chars of every turn; turns of equal role and text have equal names."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    # The role's length keeps its end apart from the text's beginning.
    name = _digest(F.char_length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))
    rows = rows.withColumn("name", name).withColumn("chars", F.char_length("text").cast("long"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    placed = global_positions(conversations.sparkSession, rows, order, keep=["conv_id", "name", "chars"])
    first = placed.groupBy("conv_id").agg(F.min("pos").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("pos") - F.col("first") + 1).alias("depth"), "name", "chars")


def _half(width: int) -> Column:
    """Number of the half trie that a turn lies in, when tries of depth ``width`` are joined in pairs."""
    return F.floor(F.col("depth") / width)


def _hang_below_cuts(turns: DataFrame, width: int) -> DataFrame:
    """Names within tries of depth ``width`` to names within tries of twice that depth."""
    lower = _half(width) % 2 == 1
    cuts = turns.where(~lower & ((F.col("depth") + 1) % width == 0)).select("conv_id", F.col("depth").alias("cut"), F.col("name").alias("above"))
    hung = turns.withColumn("cut", F.when(lower, _half(width) * width - 1)).join(cuts, ["conv_id", "cut"], "left")
    return hung.select("conv_id", "depth", "chars", F.when(F.col("above").isNull(), F.col("name")).otherwise(_digest(F.col("above"), F.col("name"))).alias("name"))


def _graft_totals(turns: DataFrame, width: int, totals: list[str]) -> DataFrame:
    """Totals within tries of depth ``width`` to totals within tries of twice that depth."""
    upper = _half(width) % 2 == 0
    tops = turns.where(~upper & (F.col("depth") % width == 0)).select("conv_id", F.col("depth").alias("top"), *(F.col(t).alias(f"{t}_below") for t in totals))
    joined = turns.withColumn("top", F.when(upper, (_half(width) + 1) * width)).join(tops, ["conv_id", "top"], "left")
    return joined.select(*(c for c in turns.columns if c not in totals), *((F.col(t) + F.coalesce(f"{t}_below", F.lit(0))).alias(t) for t in totals))


def memberships(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For every conversation and depth the node it passes, as the node's smallest conv_id in ``node``.

    ``turns`` are numbered. Given ``conversations`` (conv_id), those without a turn are members of the root.
    """
    spark = turns.sparkSession
    everyone = (turns if conversations is None else conversations).select("conv_id").distinct()
    root = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), F.lit(b"").alias("name"))
    rows = materialize(root.unionByName(turns.select(root.columns)), spark, "turns")
    for width in widths(rows):
        rows = materialize(_hang_below_cuts(rows, width), spark, "hung-tries")
    key = ["depth", "name"]
    nodes = materialize(rows.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs")), spark, "nodes")
    # The members of a busy node stay where they are. There are fewer busy nodes than BUSY, as all nodes' members add up to the rows.
    busy = F.col("n_convs") * BUSY > rows.count()
    often = F.broadcast(nodes.where(busy))
    rest = rows.join(often, key, "left_anti").join(nodes.where(~busy), key)
    return materialize(rows.join(often, key).unionByName(rest).drop("name"), spark, "memberships")


def widths(rows: DataFrame) -> list[int]:
    """Depths of the tries that each round joins in pairs."""
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    return [1 << k for k in range(deepest.bit_length())]


def trie(members: DataFrame) -> DataFrame:
    """One row for every node of ``memberships``.

    A node is told by conv_id, its smallest member, and depth. Further columns: parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes below it, or itself) and saved_chars:
    what all nodes from here on save if their last turns' texts are kept once for all members.
    """
    spark = members.sparkSession
    above = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    own = members.where("conv_id = node").drop("node").join(above, ["conv_id", "depth"], "left")
    children = own.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(own.join(children, ["conv_id", "depth"], "left").fillna(0, "n_children"), spark, "nodes")
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    totals = ["n_leaves", "saved_chars"]
    # Each node's value stands in one conversation, so that nothing counts twice.
    rows = materialize(members.select("conv_id", "depth", "node").join(values, ["conv_id", "depth"], "left").fillna(0, totals), spark, "totals")
    for width in widths(rows):
        rows = materialize(_graft_totals(rows, width, totals), spark, "totals")
    summed = rows.groupBy(F.col("node").alias("conv_id"), "depth").agg(*(F.sum(t).alias(t) for t in totals))
    return nodes.drop("chars").join(summed, ["conv_id", "depth"])
