"""Connected components using union-find, with the forest stored as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from hangarcast.sources.workspace import Scratch

LINKS_PER_FILE = 50_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `id` and `component` (the smallest reachable id) for each node connected to another by an edge `(a, b)`.

    Edges are directed from the larger id to the smaller. Each iteration makes a node's smallest neighbour its parent,
    moves its remaining edges to the parents of both endpoints, and applies path halving. Iteration stops once every
    node points directly to a root; the iteration count is polylogarithmic in the size of the largest component (Liu
    and Tarjan, 2019). The edge count never grows, and a high-degree root causes skew only in joins that adaptive query
    execution can split. The result is valid only for the lifetime of `scratch`.
    """
    edges = edges.filter(col("a") != col("b"))
    forest = scratch.stage(
        edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    )
    num_files = forest.count() // LINKS_PER_FILE + 1
    while True:
        parents = scratch.stage(
            forest.groupBy("high").agg(F.min("low").alias("parent")).coalesce(num_files)
        )
        edges_with_parents = forest.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        is_tree_edge = col("low") == col("parent")
        src = when(is_tree_edge, col("high")).otherwise(col("parent"))
        dst = coalesce("above", "low")
        forest = scratch.stage(
            edges_with_parents.filter(src != dst)
            .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
            .agg(bool_or(~is_tree_edge | col("above").isNotNull()).alias("moved"))
            .coalesce(num_files)
        )
        if forest.filter("moved").isEmpty():
            members = forest.select(
                col("high").alias("id"), col("low").alias("component")
            )
            return members.union(
                forest.select("low", col("low").alias("component")).distinct()
            )
