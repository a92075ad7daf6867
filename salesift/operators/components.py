"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path, and the number of edges never grows.
Each iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns, make_struct
from salesift.operators.skew import find_hot_keys, with_group_aggregates
from salesift.sources.scratch import iterate, materialize


def find_connected_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Return (node, root, size) for every node: its component's smallest node and node count.

    Nodes that share a non-null ``link_col`` value are connected. Each gets an edge to the smallest
    node with that value rather than to all others, so a value yields no more edges than it has rows.
    """
    members = materialize(
        memberships.select(node_col, link_col).distinct(), "memberships"
    )
    linked = with_group_aggregates(members.dropna(), [link_col], parent=F.min(node_col))
    edges = (
        linked.select(F.col(node_col).alias("child"), "parent")
        .filter("child != parent")
        .distinct()
    )
    edges = iterate(edges, _contract_stars, _is_star_forest, "edges")
    stars = with_group_aggregates(edges, ["parent"], size=F.count("*"))
    assignments = stars.select(
        F.explode(F.array("child", "parent")).alias(node_col),
        *alias_columns(root=F.col("parent"), size=F.col("size") + 1),
    )
    nodes = (
        members.select(node_col)
        .distinct()
        .join(assignments.distinct(), node_col, "left")
    )
    return nodes.withColumn("root", F.coalesce("root", node_col)).fillna({"size": 1})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    child, parent = F.col("child"), F.col("parent")
    bidirectional = F.array(
        make_struct(node=child, other=parent), make_struct(node=parent, other=child)
    )
    return edges.select(F.inline(bidirectional))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These connect each node's larger neighbors, then its smaller ones, to its neighborhood minimum.
    """
    neighbors = _symmetrize_edges(edges)
    hot_nodes = find_hot_keys(neighbors, ["node"])
    node = F.col("node")
    neighbor = F.col("other")
    min_neighbor = F.col("lowest")
    after_large_star = (
        with_group_aggregates(neighbors, ["node"], hot_nodes, lowest=F.min(neighbor))
        .filter(neighbor > node)
        .select(*alias_columns(node=neighbor, other=F.least(node, min_neighbor)))
    )
    return (
        with_group_aggregates(
            after_large_star, ["node"], hot_nodes, lowest=F.min(neighbor)
        )
        .select(
            *alias_columns(
                child=F.when(neighbor == min_neighbor, node).otherwise(neighbor),
                parent=min_neighbor,
            )
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            *alias_columns(
                degree=F.count("*"),
                has_parent=F.bool_or(F.col("other") < F.col("node")),
            )
        )
    )
    return nodes.filter(F.col("has_parent") & (F.col("degree") > 1)).isEmpty()
