"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink geometrically, the edge count never grows, and no step collects a node's adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from duebook.operators.keyed import join_lookup
from duebook.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map connected nodes to the smallest node in their component, as ``(node, root)``.

    ``pairs`` is an edge list with two columns of the same type. Roots have no row of their own.
    """
    left, right = (col(name) for name in pairs.columns)
    edges = materialize(
        pairs.filter(left != right)
        .select(greatest(left, right).alias("node"), least(left, right).alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges)).distinct(), superseding=[edges]
        )
    return edges


def _edge_struct(node: Column, root: Column) -> Column:
    return struct(node.alias("node"), root.alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = col("node")
    root = col("root")
    smallest = col("smallest")
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(root == smallest, node).otherwise(root)
    return join_lookup(edges, min_neighbours, ["node"]).select(
        child.alias("node"), smallest.alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    node, root = col("node"), col("root")
    assignments = edges.select(
        inline(array(_edge_struct(node, root), _edge_struct(root, root)))
    )
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("unsettled")
    )
    return conflict_flags.filter("unsettled").isEmpty()
