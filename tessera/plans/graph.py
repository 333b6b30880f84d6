"""Graph jobs over the ``links`` edge table (``src``, ``dst``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph
from tessera.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links", "src bigint, dst bigint")


def transitive_closure(spark: SparkSession, data_dir: str, max_rounds: int = 100) -> DataFrame:
    """Every ordered pair joined by a directed path; ``(v, v)`` only on cycles."""
    return graph.transitive_closure(_links(spark, data_dir), max_rounds)


TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM links),
tc(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT tc.src, e.dst FROM tc JOIN e ON tc.dst = e.src)
SELECT src, dst FROM tc
"""


def reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices each vertex with an outgoing edge can reach."""
    return graph.reach_counts(transitive_closure(spark, data_dir))


REACH_COUNTS_SQL = f"""
SELECT src AS vertex, CAST(count(*) AS BIGINT) AS reach FROM ({TRANSITIVE_CLOSURE_SQL}) GROUP BY src
"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph made undirected: edges and reversals, each pair once."""
    return graph.undirected(_links(spark, data_dir))


UNION_DISTINCT_SQL = """
SELECT src, dst FROM links UNION SELECT dst AS src, src AS dst FROM links
"""


def linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate groups of the graph, whatever the edges' direction."""
    return graph.linked_groups(_links(spark, data_dir))


LINKED_GROUPS_SQL = f"""
WITH RECURSIVE e AS ({UNION_DISTINCT_SQL}),
reached(vertex, other) AS (
  SELECT src, src FROM e
  UNION
  SELECT vertex, dst FROM reached JOIN e ON other = src),
g AS (SELECT vertex, min(other) AS group_id, count(*) AS size FROM reached GROUP BY vertex)
SELECT vertex, group_id, CAST(size AS BIGINT) AS size FROM g
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How important each vertex is, by the links that lead to it."""
    return graph.page_rank(_links(spark, data_dir))
