"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize, materialize_with_metrics


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted. In each iteration, a node takes its smallest neighbour as its parent and
    jumps to its grandparent, while its other edges are rewired to the parents of their endpoints. Path halving keeps
    the iteration count low, and the loop ends when no edge changes. Both sides of every join are materialized, which
    lets Spark split the skewed partition of a very large component.
    """
    edges = _orient_edges(edge_list, *map(F.col, edge_list.columns))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        grandparents = parents.toDF("root", "above")
        joined = edges.join(parents, "node").join(grandparents, "root", "left")
        is_parent_edge = F.col("root") == F.col("parent")
        changed = (~is_parent_edge | F.col("above").isNotNull()).alias("moved")
        rewired_edges = _orient_edges(
            joined,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
            changed,
        )
        edges, totals = materialize_with_metrics(
            rewired_edges.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            "links",
            moved=F.count_if("moved"),
        )
        edges = edges.drop("moved")
        if not totals["moved"]:
            return edges


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_columns: Column
) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
        *extra_columns
    )
    return oriented.filter(F.col("node") != F.col("root"))
