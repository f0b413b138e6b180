"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import stage_slim


def _neighbours(edges: DataFrame) -> DataFrame:
    """Per node u of edges (u, v) its least neighbour m, and how many are smaller and larger than u.

    Written, so that the join back can split a node with very many edges.
    """
    return stage_slim(edges.groupBy("u").agg(F.min("v").alias("m"), F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count_if(F.col("v") > F.col("u")).alias("larger")), "neighbours")


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns u, v: long); equal labels are connected.

    Alternates two steps until every node hangs on the least of its component alone: larger
    neighbours move to the least node around, then each node's smaller neighbours join its least
    one. Rounds grow with the logarithm of the largest component. The label is the least node of
    the component.
    """
    now = stage_slim(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = _neighbours(both)
        if around.where("smaller > 1 or smaller = 1 and larger > 0").isEmpty():
            return around.select(F.col("u").alias("node"), F.least("u", "m").alias("label"))
        large = both.join(around, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = stage_slim(large.distinct(), "edges")
        small = large.join(_neighbours(large), "u")
        small = small.select("u", F.col("m").alias("v")).unionByName(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        now = stage_slim(small.distinct(), "edges")
