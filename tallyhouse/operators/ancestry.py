"""Traverse parent-child hierarchies of arbitrary depth using pointer jumping.

Each iteration doubles the distance covered, so depth d takes about log2(d) joins, and is materialized to truncate
lineage. Handles missing parents, cycles, and skew from nodes with a large share of all nodes as descendants.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.scratch import materialize, release

# Up to this mean number of ancestors per node, the full transitive closure is cheaper than path decomposition.
SHALLOW_DEPTH = 16

_LINK = ("node", "ancestor", "steps")


def nearest_marked_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the nearest marked `ancestor` and its distance in `steps` for each node that has one.

    `nodes` has a unique `node`, its `parent`, and `is_marked`; it should be cheap to read twice.
    """
    parents = nodes.selectExpr("node as ancestor", "is_marked as has_arrived")
    pointers = skew_join(
        nodes.selectExpr("node", "parent as ancestor", "1 as steps"),
        parents,
        "ancestor",
    )
    resolved = []
    while True:
        pointers = materialize(pointers, "pointers")
        resolved.append(pointers.filter("has_arrived"))
        # Distances to a marked node are contiguous, so if an iteration resolves no nodes, no later one will.
        if resolved[-1].isEmpty():
            return union_all(resolved).select(*_LINK)
        pointers = _jump_pointers(
            pointers.filter("not has_arrived"), union_all([*resolved[:-1], pointers])
        )


def find_loops(edges: DataFrame) -> DataFrame:
    """Return each `node` in a cycle, the cycle's smallest node as `loop`, and the distance to it in `steps`.

    `edges` has a `node`, its direct `ancestor` and the distance in `steps`. For the smallest node itself, the
    result is the cycle length. Pointers that reach a root are dropped, and the rest eventually point into a cycle.
    """
    init_exprs = (
        "node",
        "ancestor",
        "bigint(steps) as steps",
        "struct(ancestor as node, bigint(steps) as steps) as lowest",
    )
    pointers = materialize(edges.selectExpr(*init_exprs), "pointers")
    n_previous = None
    n_remaining = pointers.count()
    n_hops = 1
    while n_remaining and (n_remaining != n_previous or n_hops < n_remaining):
        targets = pointers.selectExpr(
            "node as ancestor", "struct(ancestor, steps, lowest) as next"
        )
        next_pointers = skew_join(pointers, targets, "ancestor").selectExpr(
            "node",
            "next.ancestor",
            "steps + next.steps as steps",
            "least(lowest, struct(next.lowest.node as node, steps + next.lowest.steps as steps)) as lowest",
        )
        previous = pointers
        pointers = materialize(next_pointers, "pointers")
        release(previous)
        n_previous = n_remaining
        n_remaining = pointers.count()
        n_hops = 2 * n_hops
    cycle_nodes = pointers.join(
        pointers.selectExpr("ancestor as node").distinct(), "node"
    )
    return materialize(
        cycle_nodes.selectExpr("node", "lowest.node as loop", "lowest.steps"), "loops"
    )


def ancestor_paths(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a compact ancestor index with a few rows per node, regardless of the forest's depth.

    `edges` must be acyclic and list every `node` with its direct `ancestor` (null for roots) and the distance in
    `steps`. The forest is decomposed into vertical paths, which are single nodes if it is shallow. The first result
    has each node's `path` and its `height` on that path. The second has a row per path between a node and its root:
    the entry `ancestor`, the `steps` to it, and its `path` and `height`. Higher nodes on that path are also ancestors.
    """
    paths = materialize(edges.selectExpr("*", "node as path", "0 as height"), "paths")
    ancestors = _all_ancestors(paths, max_pairs=SHALLOW_DEPTH * paths.count())
    if ancestors is None:
        paths = materialize(_split_into_paths(paths.select(*_LINK)), "paths")
        ancestors = _all_ancestors(paths)
    entries = union_all(
        [paths.selectExpr("node", "node as ancestor", "0 as steps"), ancestors]
    )
    entries = skew_join(
        entries, paths.selectExpr("node as ancestor", "path", "height"), "ancestor"
    )
    return paths.select("node", "path", "height"), materialize(entries, "path-entries")


def _split_into_paths(edges: DataFrame) -> DataFrame:
    """Decompose into paths, about log(n) from any node to its root, and link each node to its first off-path ancestor."""
    assignments = _min_hash_descendants(edges)
    nodes = edges.join(assignments, "node")
    exit_edges = (
        skew_join(
            nodes,
            assignments.selectExpr("node as ancestor", "path as next_path"),
            "ancestor",
        )
        .filter("next_path != path")
        .selectExpr("path", "ancestor as beyond", "height + steps as beyond_height")
    )
    return skew_join(
        nodes, materialize(exit_edges, "path-exits"), "path", "left"
    ).selectExpr(
        "node",
        "path",
        "height",
        "beyond as ancestor",
        "beyond_height - height as steps",
    )


def _min_hash_descendants(edges: DataFrame) -> DataFrame:
    """For each node, return the lowest-hash node in its subtree as `path` and the distance to it as `height`.

    Nodes with the same `path` form a vertical chain. Moving toward the root, `path` changes only as often as
    the running minimum of a random sequence.
    """
    state = edges.selectExpr("*", "node as path", "0 as height")
    materialized = []
    while True:
        pointers = state.filter("ancestor is not null")
        current = state.selectExpr("node", "path", "height", "false as is_new")
        candidates = pointers.selectExpr(
            "ancestor as node", "path", "height + steps as height", "true as is_new"
        )
        state = materialize(
            union_all(
                [current, candidates, _jump_pointers(pointers, pointers.select(*_LINK))]
            )
            .groupBy("node")
            .agg(
                expr(
                    "min(struct(xxhash64(path), path, height, is_new)) filter (where path is not null) as best"
                ),
                F.max("ancestor").alias("ancestor"),
                F.max("steps").alias("steps"),
            )
            .select(*_LINK, "best.path", "best.height", "best.is_new"),
            "draws",
        )
        release(*materialized)
        materialized = [state]
        if state.filter("is_new").isEmpty():
            return state.select("node", "path", "height")


def _all_ancestors(edges: DataFrame, max_pairs: float = math.inf) -> DataFrame | None:
    """Return the transitive closure with minimum `steps` and no self-pairs, or None if it exceeds `max_pairs`."""
    closure = edges.select(*_LINK).filter("node != ancestor")
    n_pairs, materialized = closure.count(), []
    while n_pairs <= max_pairs:
        farthest = closure.groupBy("node").agg(
            F.max(struct("steps", "ancestor")).alias("end")
        )
        extended = union_all(
            [closure, _jump_pointers(farthest.select("node", "end.*"), closure)]
        ).filter("node != ancestor")
        closure = materialize(
            extended.groupBy("node", "ancestor").agg(F.min("steps").alias("steps")),
            "reach",
        )
        release(*materialized)
        n_previous = n_pairs
        n_pairs = closure.count()
        materialized = [closure]
        if n_pairs == n_previous:
            return closure
    release(*materialized)
    return None


def _jump_pointers(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor in `targets`, summing the steps."""
    first_hops = pointers.selectExpr(
        "node as start", "ancestor as node", "steps as climbed"
    )
    updates = {"node": col("start"), "steps": expr("climbed + steps")}
    return (
        skew_join(first_hops, targets, "node")
        .withColumns(updates)
        .select(*targets.columns)
    )
