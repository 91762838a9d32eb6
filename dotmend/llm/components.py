"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.llm.runtime import Scratch
from dotmend.operators.joins import lookup_join


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce ``(node, root)`` edges to one row per node, rooted at its component's minimum node.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris
    et al. (2014), which converge in few iterations even for long chains. Each step is an
    aggregation and a join that Spark can split across tasks, so there is no limit on node degree.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = scratch.store(oriented_edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return lookup_join(edges, min_roots, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_roots, ["node"], "inner")
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.where("is_leaf = 1 AND n > 1").count() == 0
