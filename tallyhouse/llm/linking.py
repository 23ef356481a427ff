"""Shared near-duplicate logic: compute link counts and connected components from candidate groups.

Rows that are identical for comparison purposes are first collapsed into one node. A group that is too large
for one task is split into blocks, and each pair of blocks is compared as a tile. A tile returns one row per
linked node rather than per pair, so large near-duplicate clusters are compared without storing their edge list.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.scratch import materialize, release

# Takes a tile's nodes and the row indices of its two blocks; returns a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by non-null `key`, returning the smallest `id` as `node`, a `copies` count and the other columns."""
    first_values = [
        first(name).alias(name) for name in df.columns if name not in ("id", "key")
    ]
    grouped = df.dropna(subset=["key"]).groupBy("key")
    return materialize(
        grouped.agg(
            F.min("id").alias("node"), count("*").alias("copies"), *first_values
        ),
        "nodes",
    )


def link_within_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    compare: Comparison,
    n_passes: int = 1,
) -> DataFrame:
    """Compare all pairs within each group and return `n_links` and `component` for each linked `node`.

    `n_links` is the total `copies` of the node's neighbours. `component` is null for a component's smallest node.

    `members` has one row per group and node, with `node`, `copies`, the group's `n_blocks` and any columns that
    `compare` needs. If a pair occurs in several groups, `compare` must report it in only one.

    Tiles are compared in `n_passes` passes. Each rereads `members` and frees its shuffle data before the next.
    """
    tiles = _replicate_to_tiles(
        members, _assign_block("n_blocks"), _block_range(col("n_blocks"))
    )
    pass_id = pmod(xxhash64(*group_cols, "low", "high"), lit(n_passes))
    links = union_all(
        [
            _link_tiles(tiles.filter(pass_id == i), group_cols, compare)
            for i in range(n_passes)
        ]
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(
        connected_components(links.select("node", "root")), "node", "left"
    )


def connect_within_groups(
    members: DataFrame, group_col: str, compare: Comparison, block_fraction: Column
) -> DataFrame:
    """Return each linked `node` and its `component`, like `link_within_groups` but in linear time for dense clusters.

    The first pass compares each block with only its two neighbours, which connects most of a dense cluster.
    Further links within a group's largest component cannot change the result, so only the nodes outside it are
    then compared with every block. `block_fraction` is the fraction of a block that one member occupies.
    """
    adjacent_blocks = array_distinct(
        array(*(pmod(col("block") + offset, "n_blocks") for offset in (-1, 1)))
    )
    links = _link_tiles(
        _replicate_to_tiles(members, _assign_block("n_blocks"), adjacent_blocks),
        [group_col],
        compare,
    )
    components = connected_components(links.select("node", "root"))
    release(links)

    multi_block = members.filter("n_blocks > 1").join(components, "node", "left")
    multi_block = multi_block.withColumn("component", coalesce("component", "node"))
    disconnected = materialize(
        _find_disconnected_groups(multi_block, group_col, block_fraction), "groups"
    )
    if disconnected.isEmpty():
        return _with_roots(components)
    is_outlier = col("component") != col("largest")
    n_outlier_blocks = col("n_stray_blocks")
    block = when(is_outlier, _assign_block("n_stray_blocks")).otherwise(
        n_outlier_blocks + _assign_block("n_main_blocks")
    )
    paired_blocks = _block_range(
        n_outlier_blocks + when(is_outlier, col("n_main_blocks")).otherwise(0)
    )
    outlier_links = _link_tiles(
        _replicate_to_tiles(
            skew_join(multi_block, disconnected, group_col), block, paired_blocks
        ),
        [group_col],
        compare,
    )
    return _with_roots(
        connected_components(components.union(outlier_links.select("node", "root")))
    )


def expand_duplicates(
    df: DataFrame, nodes: DataFrame, linked_nodes: DataFrame, copies_are_linked: Column
) -> DataFrame:
    """Add `n_links` and `component_id` to `df`. `copies_are_linked` is true if a node's copies link to each other."""
    node_results = (
        nodes.select("key", "node", "copies", copies_are_linked.alias("copies_link"))
        .join(linked_nodes, "node", "left")
        .filter("n_links > 0 or component is not null or copies_link and copies > 1")
        .selectExpr(
            "key",
            "coalesce(n_links, 0) + if(copies_link, copies - 1, 0) as n_links",
            "coalesce(component, node) as component_id",
        )
    )
    # Null join keys would all land in one partition. Substitute the id, which avoids skew and matches no node.
    keyed = df.withColumn("key", coalesce("key", col("id").cast("string")))
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return skew_join(keyed, node_results, "key", "left").withColumns(defaults)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _block_range(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each member once per block in `paired_blocks`. Tiles are keyed by the block pair (`low`, `high`)."""
    return (
        members.withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks")
    )


def _link_tiles(
    tiles: DataFrame, group_cols: Sequence[str], compare: Comparison
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_linked = (
            compare(tile, left, right)
            if len(left) and len(right)
            else np.zeros((0, 0), bool)
        )
        left_idx, right_idx = np.nonzero(
            np.triu(is_linked, 1) if low == high else is_linked
        )
        return _summarise_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[left_idx],
            right[right_idx],
        )

    links = tiles.groupBy(*group_cols, "low", "high").applyInArrow(
        link_tile, "node long, n_links long, root long"
    )
    return materialize(links, "links")


def _find_disconnected_groups(
    members: DataFrame, group_col: str, block_fraction: Column
) -> DataFrame:
    """Return groups with multiple components, with the `largest` one and the block counts for it and the rest."""
    return (
        members.groupBy(group_col, "component")
        .agg(F.sum(block_fraction).alias("share"))
        .groupBy(group_col)
        .agg(
            F.max(struct("share", "component")).alias("main"),
            F.sum("share").alias("total"),
        )
        .filter("total > main.share")
        .selectExpr(
            group_col,
            "main.component as largest",
            "ceil(main.share) as n_main_blocks",
            "ceil(total - main.share) as n_stray_blocks",
        )
    )


def _with_roots(components: DataFrame) -> DataFrame:
    """Add each component's root (smallest node), whose copies are members even if they do not link to each other."""
    return components.union(
        components.selectExpr("component as node", "component").distinct()
    )


def _summarise_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Given row index pairs, return each linked node, its neighbours' total copies and its smallest reachable node."""
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    min_node = nodes.copy()
    np.minimum.at(min_node, parent, nodes)
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "root": min_node[parent[is_linked]],
        }
    )
