"""Near-duplicate text detection using an exact prefix-tree similarity join on word shingle sets.

1. `shingles.build_ranked_sets` sorts each set by ascending frequency and prunes documents with too little overlap.
2. The first common shingle of two similar sets appears in both prefixes. Each such shingle is assigned to a
   *pivot*, the lowest-id document with that shingle in its prefix, and a set is sent to the group of each pivot in
   its prefix. Near-duplicates share most pivots, so a set is shuffled to a few groups rather than once per shingle.
3. Within each group, the sets are indexed in a trie and joined in one traversal (`prefix_tree`). A pair is reported
   only by the pivot of its first common shingle, so every link is counted exactly once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    xxhash64,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.llm.batches import limit_arrow_batches, byte_view
from tallyhouse.llm.linking import (
    collapse_duplicates,
    connect_within_groups,
    expand_duplicates,
    link_within_groups,
)
from tallyhouse.llm.prefix_tree import PrefixTree
from tallyhouse.llm.shingles import BUCKET_POSTINGS, build_ranked_sets
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, release

_BLOCK_SHINGLES = 2**20
_PROBE_CELLS = 2**25


def near_duplicate_texts(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 512,
    bucket_postings: int = BUCKET_POSTINGS,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (smallest connected id) and `n_links` per integer id.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of `width` words, or the whole sequence if it is shorter. Two documents are linked if their
    Jaccard similarity is at least `min_percent` percent. The result is exact apart from collisions between 64-bit
    shingle hashes. `block_size` and `bucket_postings` limit the work per task and do not affect the result.

    Null or blank text has an empty set and no links. Rows that share an id are treated as one document with the
    union of their sets, and rows with a null id are dropped. Other columns are ignored.
    """
    sets, nodes = _build_sets_and_nodes(
        docs, width, min_percent, id_col, text_col, bucket_postings
    )
    candidates = materialize(_generate_candidates(nodes), "candidates")
    linked = link_within_groups(
        _attach_shingle_sets(candidates, nodes, block_size),
        ["pivot"],
        partial(_compare_blocks, min_percent),
    )
    release(candidates)
    return _expand_to_documents(sets, nodes, linked, min_percent).withColumnRenamed(
        "id", id_col
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 512,
    bucket_postings: int = BUCKET_POSTINGS,
) -> DataFrame:
    """Return the same result as `near_duplicate_texts`, including edge cases, but without `n_links`.

    Counting links in a near-duplicate cluster takes one comparison per pair, while connecting the cluster takes a
    constant number per member. Prefer this function when one cluster may cover a large part of the corpus.
    """
    sets, nodes = _build_sets_and_nodes(
        docs, width, min_percent, id_col, text_col, bucket_postings
    )
    candidates = materialize(_generate_candidates(nodes), "candidates")
    members = _attach_shingle_sets(candidates, nodes, block_size)
    block_fraction = greatest(
        lit(1 / block_size), least(col("n_shingles") / _BLOCK_SHINGLES, lit(1.0))
    )
    components = connect_within_groups(
        members, "pivot", partial(_compare_blocks, min_percent), block_fraction
    )
    release(candidates)
    result = _expand_to_documents(
        sets,
        nodes,
        components.withColumn("n_links", lit(None).cast("long")),
        min_percent,
    )
    return result.drop("n_links").withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the original rows for the smallest id in each component of `near_duplicate_groups`.

    Rows with the same id and text are deduplicated. Rows with a null id are excluded from near-duplicate matching.
    """
    components = near_duplicate_groups(docs, width, min_percent, id_col, text_col)
    duplicate_id, text_hash, join_key = (
        unique_column_name(docs, name) for name in ("copy_id", "version", "place")
    )
    duplicates = components.filter(col(id_col) != col("component_id")).select(
        col(id_col).alias(duplicate_id)
    )
    # Partition null-id rows by text hash to avoid skew. The join and the deduplication share a single shuffle.
    keyed_docs = docs.withColumn(text_hash, xxhash64(text_col)).withColumn(
        join_key, coalesce(id_col, text_hash)
    )
    is_duplicate = (col(join_key) == col(duplicate_id)) & col(id_col).isNotNull()
    retained_docs = keyed_docs.join(
        materialize(duplicates, "copies"), is_duplicate, "left_anti"
    )
    return retained_docs.dropDuplicates([join_key, id_col, text_hash]).drop(
        join_key, text_hash
    )


def _build_sets_and_nodes(
    docs: DataFrame,
    width: int,
    min_percent: int,
    id_col: str,
    text_col: str,
    bucket_postings: int,
) -> tuple[DataFrame, DataFrame]:
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    ).dropna(subset=["id"])
    with limit_arrow_batches(docs.sparkSession):
        sets = materialize(
            build_ranked_sets(texts, width, min_percent, bucket_postings), "sets"
        )
    return sets, collapse_duplicates(sets)


def _expand_to_documents(
    sets: DataFrame, nodes: DataFrame, linked: DataFrame, min_percent: int
) -> DataFrame:
    # Documents collapsed into one node have the same shared shingles, but each has its own unique ones.
    n_shared = (octet_length("ranks") / 8).cast("long")
    are_copies_linked = 100 * n_shared >= min_percent * (
        2 * col("n_shingles") - n_shared
    )
    result = expand_duplicates(
        sets.select("id", "n_shingles", "key"), nodes, linked, are_copies_linked
    )
    return result.select("id", "n_shingles", "component_id", "n_links")


def _generate_candidates(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and `pivot`, with the node's prefix ranks assigned to that pivot (`owns`)."""
    prefixes = nodes.select("node", "n_shingles", explode("prefix").alias("rank"))
    pivots = prefixes.groupBy("rank").agg(
        F.min("node").alias("pivot"), count("*").alias("n_nodes")
    )
    with_pivots = skew_join(
        prefixes, pivots.filter("n_nodes > 1").drop("n_nodes"), "rank"
    )
    return with_pivots.groupBy("node", "n_shingles", "pivot").agg(
        collect_list("rank").alias("owns")
    )


def _attach_shingle_sets(
    candidates: DataFrame, nodes: DataFrame, block_size: int
) -> DataFrame:
    """Join candidates to their full shingle sets and add the block count of each pivot group."""
    blocks_by_shingles = least(F.sum("n_shingles") / _BLOCK_SHINGLES, count("*"))
    n_blocks = ceil(greatest(count("*") / block_size, blocks_by_shingles))
    large_groups = (
        candidates.groupBy("pivot")
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    with_block_counts = skew_join(candidates, large_groups, "pivot", "left").fillna(
        {"n_blocks": 1}
    )
    return with_block_counts.join(nodes.select("node", "copies", "ranks"), "node")


def _compare_blocks(
    min_percent: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Reindex the tile's shingles from 0, then build a trie from the left block and probe it with the right."""
    offsets, data = byte_view(tile["ranks"].combine_chunks())
    ranks, elements = np.unique(data.view(np.int64), return_inverse=True)
    sets = np.split(elements, offsets[1:-1] // 8)
    sizes = tile["n_shingles"].to_numpy()
    is_owned = np.zeros(len(ranks), bool)
    is_owned[np.searchsorted(ranks, pc.list_flatten(tile["owns"]).to_numpy())] = True
    tree = PrefixTree([sets[row] for row in left], sizes[left])
    chunk_size = 1 + _PROBE_CELLS // len(ranks)
    chunks = [
        right[start : start + chunk_size] for start in range(0, len(right), chunk_size)
    ]
    return np.hstack(
        [
            tree.join([sets[row] for row in chunk], sizes[chunk], min_percent, is_owned)
            for chunk in chunks
        ]
    )
