"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (the smallest reachable id) for a two-column edge list.

    The smallest id in a component has no output row. Edges point from the larger id to the smaller, and a pass
    never increases the edge count. Each pass is materialized to shared storage, and even a chain of n nodes
    converges in about log(n) passes. High-degree nodes are salted to mitigate join skew.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) as node", "least(a, b) as parent").distinct(),
        "edges",
    )
    step = _small_star
    while any(status := _check_convergence(edges)):
        step = (
            _large_star
            if status.has_chain and (step is _small_star or not status.has_fork)
            else _small_star
        )
        previous_edges = edges
        edges = materialize(step(edges).distinct(), "edges")
        release(previous_edges)
    return edges.withColumnRenamed("parent", "component")


def _check_convergence(edges: DataFrame) -> Row:
    """Check whether any parent has a parent or any node has multiple parents. If neither, all components are stars."""
    return (
        edges.selectExpr("stack(2, node, 1, 0, parent, 0, 1) as (node, up, down)")
        .groupBy("node")
        .agg(F.sum("up").alias("n_parents"), F.sum("down").alias("n_children"))
        .selectExpr(
            "any(n_parents > 0 and n_children > 0) as has_chain",
            "any(n_parents > 1) as has_fork",
        )
        .first()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = skew_join(
        edges, _min_parents(edges).toDF("parent", "lowest"), "parent", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) as parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent and attach its other parents to that parent."""
    joined = skew_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    )
