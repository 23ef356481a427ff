"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree cell is split by its own random hyperplane through the origin, and vectors close to the hyperplane
go to both children. Hyperplanes are derived from cell ids, so no tree is stored or broadcast: Spark counts the
vectors per cell, and oversized cells are split further. Vectors are compared exactly within each leaf.

Replication across leaves grows with tree depth, so vectors are shuffled to branches (subtrees) instead. A task
expands a branch into leaves and finds the connected components of similar vectors in each. Only those vectors
are shuffled again for link counting, and a component fully contained in one leaf is sent only to that leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import splitmix64_mix
from tallyhouse.llm.expressions import hash128
from tallyhouse.llm.linking import (
    collapse_duplicates,
    expand_duplicates,
    link_within_groups,
)
from tallyhouse.operators.joins import estimated_bytes, skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.scratch import materialize, release

_N_PROJECTIONS = 1024
_MAX_BATCH_VALUES = 2**18
_COPIES_PER_WAVE = 2
# Rows take about twice their Parquet size in the post-shuffle sort.
_ROW_GROWTH = 2
# Tree levels from a branch to its leaves. With the defaults, a branch fits in a single Arrow batch.
_BRANCH_LEVELS = 4
# Find components at a slightly lower threshold so that rounding errors cannot drop a link from the count.
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a forest of `n_trees` trees with up to `leaf_size` vectors per leaf.

    A vector goes to both children if it is within `spill` standard deviations of the hyperplane. With the defaults,
    a split replicates 8% of the vectors and separates 1.3% of the pairs at cosine similarity 0.98. The chance that
    all trees miss such a pair is about one in ten million at depth 10, and one in ten thousand at depth 30.

    Branches and leaves are processed in waves. Each shuffles about two copies of the vectors, or `least_wave_bytes`
    if that is larger, so disk usage is independent of the replication factor. Waves do not affect the result.
    """

    n_trees: int = 8
    leaf_size: int = 512
    spill: float = 0.1
    seed: int = 0
    least_wave_bytes: int = 2**30

    @property
    def branch_size(self) -> int:
        """Maximum number of vectors in a cell that a single task expands into leaves."""
        return self.leaf_size * 2**_BRANCH_LEVELS

    def levels(self, n_members: Column | int) -> Column | int:
        """Return the number of levels needed for a cell's descendants to average half of `leaf_size`."""
        child_fraction = (1 + erf(self.spill / sqrt(2))) / 2
        base = 1 / child_fraction
        size_ratio = 2 * n_members / self.leaf_size
        return (
            F.ceil(F.log(base, size_ratio))
            if isinstance(n_members, Column)
            else ceil(log(size_ratio, base))
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return `n_links`, `component_id` (smallest connected id) and `kept` (id equals `component_id`) per integer id.

    Two vectors are linked if they have the same label, share a leaf, and have a double-precision cosine similarity
    of at least `min_cosine`. There are no false positives; see `ForestConfig` for the false negative rate.
    Identical vectors are always linked.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths are never linked. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the largest (label, vector). Other columns are ignored.
    """
    content = struct(col(label_col).alias("label"), col(vector_col).alias("vector"))
    rows = materialize(
        vectors.select(col(id_col).cast("long").alias("id"), content.alias("content"))
        .dropna(subset=["id"])
        .groupBy("id")
        .agg(F.max("content").alias("content"))
        .select("id", "content.*")
        .withColumn(
            "key",
            when(
                _is_comparable(col("label"), col("vector")), hash128("label", "vector")
            ),
        ),
        "vectors",
    )
    keys = materialize(rows.select("id", "key"), "keys")
    distinct = collapse_duplicates(rows)
    release(rows)
    branches, dense_leaves = _build_forest(distinct, forest)
    candidate_leaves = _find_candidate_leaves(
        branches, dense_leaves, forest, min_cosine
    )
    release(branches, dense_leaves)
    nodes = materialize(distinct.drop("key").join(candidate_leaves, "node"), "nodes")
    release(candidate_leaves)

    members = nodes.selectExpr(
        "node",
        "copies",
        "label",
        "vector",
        "size(vector) as n_values",
        "homes.cell as leaves",
        "inline(homes)",
    )
    n_waves = _count_waves(
        nodes, expr("aggregate(homes.n_blocks, 0L, (total, n) -> total + n)"), forest
    )
    linked = link_within_groups(
        members,
        ["label", "n_values", "cell"],
        partial(_compare_vectors, min_cosine),
        n_waves,
    )
    release(nodes)
    result = expand_duplicates(keys, distinct, linked, lit(True))
    return result.select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        expr("id = component_id as kept"),
    )


def _is_comparable(label: Column, vector: Column) -> Column:
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        label.isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & ~exists(vector, isnull)
    )


def _count_waves(nodes: DataFrame, copies: Column, forest: ForestConfig) -> int:
    """Return the number of shuffle waves, given each node's `copies`: one per branch, or per block of its leaves."""
    avg_copies = nodes.select(avg(copies)).first()[0] or 0
    bytes_per_copy = _ROW_GROWTH * estimated_bytes(nodes)
    return max(
        1,
        ceil(
            avg_copies
            * min(1 / _COPIES_PER_WAVE, bytes_per_copy / forest.least_wave_bytes)
        ),
    )


def _build_forest(
    nodes: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their branch assignments (`homes`), and the members of leaves larger than a branch.

    Each pass splits the oversized cells by several levels. A cell that retains over half of its ancestor's members
    is a dense cluster that hyperplanes cannot separate. It becomes a multi-block leaf and is compared exactly.
    """
    trees = explode(sequence(lit(1), lit(forest.n_trees)))
    root = xxhash64(lit(forest.seed), "tree", "label", size("vector"))
    # The roots of all trees have the same members, so they are counted as one cell.
    root_cols = {
        "cell": xxhash64("label", size("vector")),
        "came_from": lit(2**62),
        "levels_left": lit(0),
    }
    members = nodes.select("node", "label", "vector").withColumns(root_cols)
    oversized = _find_oversized_cells(members, forest)
    with_sizes = (
        skew_join(members, oversized, "cell", "left")
        .withColumn("tree", trees)
        .withColumn("cell", root)
    )
    vectors = nodes.select("node", "vector")
    to_split = with_sizes.filter("is_cut")
    pass_results = [with_sizes]
    intermediates = [oversized]
    while not oversized.filter("is_cut").isEmpty():
        members = _split_cells(to_split, forest)
        oversized = _find_oversized_cells(members, forest)
        with_sizes = skew_join(members, oversized, "cell", "left")
        to_split = with_sizes.filter("is_cut").join(vectors, "node")
        pass_results.append(with_sizes)
        intermediates += [oversized, members]

    assignments = union_all(pass_results).withColumn(
        "n_blocks", F.ceil(col("n_members") / forest.leaf_size)
    )
    dense_leaves = materialize(
        assignments.filter("not is_cut").select("node", "cell", "n_blocks"), "leaves"
    )
    by_node = assignments.filter("is_cut is null").groupBy("node")
    node_branches = by_node.agg(
        collect_list(struct("cell", "came_from", "levels_left")).alias("homes")
    )
    branches = materialize(vectors.join(node_branches, "node"), "branches")
    release(*intermediates)
    return branches, dense_leaves


def _find_oversized_cells(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return each `cell` larger than a branch, with `n_members` and whether to split it (`is_cut`)."""
    should_split = (F.max("levels_left") > 0) | (2 * count("*") <= F.max("came_from"))
    cells = members.groupBy("cell").agg(
        count("*").alias("n_members"), should_split.alias("is_cut")
    )
    return materialize(cells.filter(col("n_members") > forest.branch_size), "cells")


def _split_cells(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Split oversized cells into branches with `levels_left` levels remaining, and oversized branches into leaves."""
    is_branch = col("levels_left") > 0
    levels_to_branch = forest.levels(col("n_members")) - _BRANCH_LEVELS
    to_split = members.select(
        "node",
        "vector",
        "cell",
        when(is_branch, col("levels_left")).otherwise(levels_to_branch).alias("levels"),
        when(is_branch, col("came_from"))
        .otherwise(col("n_members"))
        .alias("came_from"),
        when(is_branch, 0).otherwise(_BRANCH_LEVELS).alias("levels_left"),
    )
    schema = "cell long, node long, came_from long, levels_left int"
    return materialize(
        to_split.mapInArrow(partial(_descend_batches, forest), schema), "members"
    )


def _find_candidate_leaves(
    branches: DataFrame,
    dense_leaves: DataFrame,
    forest: ForestConfig,
    min_cosine: float,
) -> DataFrame:
    """Return each candidate `node` with `homes`: the `cell` and `n_blocks` of leaves that cover all its neighbours."""

    def find_components(branch: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _branch_components(forest, min_cosine - _COSINE_TOLERANCE, branch)
        )

    members = branches.selectExpr(
        "node", "vector", "size(vector) as n_values", "inline(homes)"
    )
    schema = "node long, cell long, n_blocks long, family long, family_size long"
    n_waves = _count_waves(branches, size("homes"), forest)
    results = []
    for wave_index in range(n_waves):
        wave = members.filter(pmod("cell", lit(n_waves)) == wave_index)
        results.append(
            materialize(
                wave.groupBy("cell", "n_values").applyInArrow(find_components, schema),
                "families",
            )
        )
    by_node = (
        _drop_redundant_components(union_all(results))
        .unionByName(dense_leaves)
        .groupBy("node")
    )
    candidate_leaves = materialize(
        by_node.agg(collect_list(struct("cell", "n_blocks")).alias("homes")), "homes"
    )
    release(*results)
    return candidate_leaves


def _drop_redundant_components(members: DataFrame) -> DataFrame:
    """Drop components whose nodes all have their largest component in the same other leaf."""
    largest = F.max(struct("family_size", "cell")).over(Window.partitionBy("node"))
    members = members.withColumn("main_leaf", largest["cell"])
    group_cols = ["cell", "n_blocks", "family"]
    multi_leaf = (
        members.groupBy(group_cols)
        .agg(expr("min(main_leaf) != max(main_leaf) as is_parted"))
        .filter("is_parted")
    )
    retained = members.join(multi_leaf, group_cols, "left").filter(
        "cell = main_leaf or is_parted"
    )
    return retained.select("node", "cell", "n_blocks")


def _branch_components(
    forest: ForestConfig, min_cosine: float, branch: pa.Table
) -> Iterator[pa.Table]:
    """Yield the linked nodes of each leaf in a branch, with their block count and connected components."""
    cell, came_from, levels = (
        branch[name][0].as_py() for name in ("cell", "came_from", "levels_left")
    )
    for leaf, members in _iter_leaves(
        forest, branch.select(["node", "vector"]), cell, came_from, levels
    ):
        component_ids = _local_components(
            members["vector"].combine_chunks(), min_cosine, forest.leaf_size
        )
        component_sizes = np.bincount(component_ids)[component_ids]
        rows = np.flatnonzero(component_sizes > 1)
        yield pa.table(
            {
                "node": members["node"].take(rows),
                "cell": np.full(len(rows), leaf),
                "n_blocks": np.full(len(rows), ceil(len(rows) / forest.leaf_size)),
                "family": component_ids[rows],
                "family_size": component_sizes[rows],
            }
        )


def _iter_leaves(
    forest: ForestConfig, members: pa.Table, cell: int, came_from: int, levels: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the id and members of each leaf under a cell with `levels` remaining, splitting as in `_build_forest`."""
    n_members = len(members)
    if not levels and forest.leaf_size < n_members <= came_from // 2:
        came_from = n_members
        levels = forest.levels(n_members)
    if not levels:
        yield cell, members
        return
    columns = {
        "row": np.arange(n_members),
        "cell": np.full(n_members, cell),
        "levels": np.full(n_members, levels),
    }
    to_split = pa.table(columns).append_column("vector", members["vector"])
    descendants = pa.Table.from_batches(_descend_batches(forest, to_split.to_batches()))
    rows = descendants["row"].to_numpy()
    cells = descendants["cell"].to_numpy()
    for child in np.unique(cells):
        yield from _iter_leaves(
            forest, members.take(rows[cells == child]), child, came_from, 0
        )


def _local_components(
    vectors: pa.ListArray, min_cosine: float, block_size: int
) -> np.ndarray:
    """Return the smallest index in each vector's connected component, comparing two blocks at a time."""
    parents = np.arange(len(vectors))
    for left_start in range(0, len(vectors), block_size):
        block = _unit_vectors(vectors.slice(left_start, block_size))
        for right_start in range(left_start, len(vectors), block_size):
            other_block = (
                block
                if right_start == left_start
                else _unit_vectors(vectors.slice(right_start, block_size))
            )
            left, right = np.divmod(
                np.flatnonzero(block @ other_block.T >= min_cosine), len(other_block)
            )
            parents = _merge_components(parents, left_start + left, right_start + right)
    return parents


def _merge_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (parents[left] != parents[right]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[left], parents[right]),
            np.minimum(parents[left], parents[right]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _descend_batches(
    forest: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            directions = np.random.default_rng(forest.seed).standard_normal(
                (_N_PROJECTIONS, dim)
            )
            dim_batch = batch.filter(dims == dim)
            chunk_size = 1 + _MAX_BATCH_VALUES // dim
            for start in range(0, len(dim_batch), chunk_size):
                yield _descend(
                    dim_batch.slice(start, chunk_size), directions, forest.spill
                )


def _descend(
    members: pa.RecordBatch, directions: np.ndarray, spill: float
) -> pa.RecordBatch:
    """Route each member to the cells `levels` below its own. Extra columns other than `vector` pass through."""
    vectors, norms = _to_scaled_matrix(members["vector"])
    levels = members["levels"].to_numpy()
    rows, cells = np.arange(len(members)), members["cell"].to_numpy()
    for level in range(levels.max()):
        is_done = levels[rows] <= level
        projection = (
            np.einsum("ij,ij->i", vectors[rows], directions[cells % len(directions)])
            / norms[rows]
        )
        below = ~is_done & (projection < spill)
        above = ~is_done & (projection >= -spill)
        rows = np.concatenate([rows[is_done], rows[below], rows[above]])
        cells = np.concatenate(
            [
                cells[is_done],
                splitmix64_mix(cells[below] + 1),
                splitmix64_mix(cells[above] + 2),
            ]
        )
    passthrough_cols = [
        name
        for name in members.schema.names
        if name not in ("vector", "cell", "levels")
    ]
    return pa.record_batch(
        {"cell": cells} | {name: members[name].take(rows) for name in passthrough_cols}
    )


def _compare_vectors(
    min_cosine: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that meet `min_cosine`. A pair is reported only in its shared leaf with the lowest id."""
    vectors, norms = _to_scaled_matrix(tile["vector"].combine_chunks())
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    is_linked = (cosines >= min_cosine) & (left[:, None] != right)
    has_link = np.zeros(len(tile), bool)
    has_link[left[is_linked.any(axis=1)]] = has_link[right[is_linked.any(axis=0)]] = (
        True
    )

    leaves = tile["leaves"].combine_chunks()
    rows = leaves.value_parent_indices().to_numpy()
    cells = leaves.flatten().to_numpy()
    is_lower = has_link[rows] & (cells < tile["cell"][0].as_py())
    lower_leaves, columns = np.unique(cells[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(lower_leaves)), np.float32)
    membership[rows[is_lower], columns] = 1
    return is_linked & (membership[left] @ membership[right].T == 0)


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow, and their norms."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    values, norms = _to_scaled_matrix(vectors)
    return values / norms[:, None]
