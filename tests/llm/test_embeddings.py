from math import ceil, erf, log, sqrt

import numpy as np
import pytest

from tallyhouse.llm import embeddings, queries, sql
from tallyhouse.llm.batches import splitmix64_mix
from tallyhouse.llm.embeddings import ForestConfig, near_duplicate_vectors
from tallyhouse.llm.linking import link_within_groups
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import create_corpus_df, with_colliding_columns
from tests.llm.graphs import compute_degrees_and_components


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.embedding_duplicates(spark, corpus), sql.EMBEDDING_DUPLICATES, corpus
    )


def test_deep_trees_across_multiple_waves_match_brute_force_without_double_counting(
    spark, no_broadcast
):
    randn = np.random.default_rng(1).standard_normal
    unrelated = randn((1200, 32))
    borderline = unrelated[:600] + 0.2 * randn((600, 32))
    cluster = randn(32) + 0.13 * randn((600, 32))
    vectors = np.vstack([unrelated, borderline, cluster, cluster[[0] * 300]]).astype(
        np.float32
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    df = create_corpus_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], "embeddings"
    )
    actual = (
        near_duplicate_vectors(
            df, forest=ForestConfig(leaf_size=100, least_wave_bytes=2**21)
        )
        .drop("kept")
        .collect()
    )
    assert sorted(actual) == compute_degrees_and_components(
        unit_vectors @ unit_vectors.T >= 0.98
    )
    assert 200 < sum(row.n_links for row in actual if row.vec_id < 600) < 500


def test_cosine_threshold_is_inclusive_and_each_non_null_id_has_one_row(spark):
    rows = [
        (1, [1, 0], 1),
        (1, [1, 0], 1),
        (2, [4, 3], 1),
        (3, [4, -3.001], 1),
        (3, [1, 0], 0),
        (None, [1, 0], 1),
    ]
    vectors = with_colliding_columns(
        create_corpus_df(spark, rows, "embeddings"), "node", "vector", "kept"
    )
    result_df = near_duplicate_vectors(vectors, min_cosine=0.8)
    assert_same_rows(
        result_df.collect(), [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_link_counting_processes_only_matched_vectors_each_in_one_leaf(
    spark, monkeypatch
):
    randn = np.random.default_rng(2).standard_normal
    unrelated = randn((2000, 32))
    vectors = np.vstack(
        [unrelated, np.repeat(unrelated[:20], 9, axis=0) + 0.05 * randn((180, 32))]
    ).astype(np.float32)
    counted_nodes = []

    def spy_link_within_groups(members, *args):
        counted_nodes.extend(row.node for row in members.select("node").collect())
        return link_within_groups(members, *args)

    monkeypatch.setattr(embeddings, "link_within_groups", spy_link_within_groups)
    df = create_corpus_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], "embeddings"
    )
    result_df = near_duplicate_vectors(df, forest=ForestConfig(leaf_size=100))
    assert result_df.filter("n_links = 9").count() == 200
    assert sorted(counted_nodes) == [*range(20), *range(2000, 2180)]


@pytest.mark.parametrize("leaf_size", [12, 100])
def test_similar_vectors_link_only_within_reference_tree_leaves(spark, leaf_size):
    randn = np.random.default_rng(3).standard_normal
    dense_clusters = [randn(4) + 0.001 * randn((size, 4)) for size in (40, 250)]
    vectors = np.vstack([randn((600, 4)), 2 + randn((600, 4)), *dense_clusters]).astype(
        np.float32
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    forest = ForestConfig(n_trees=1, leaf_size=leaf_size)
    directions = np.random.default_rng(forest.seed).standard_normal((1024, 4))
    same_leaf = np.zeros((len(unit_vectors), len(unit_vectors)), bool)

    def build_tree(cell, indices, previous_size, levels):
        if not levels and leaf_size < len(indices) <= previous_size / 2:
            previous_size = len(indices)
            levels = ceil(
                log(2 * len(indices) / leaf_size, 2 / (1 + erf(forest.spill / sqrt(2))))
            )
        if not levels:
            same_leaf[np.ix_(indices, indices)] = True
            return
        projections, (left, right) = unit_vectors[indices] @ directions[
            cell % len(directions)
        ], splitmix64_mix(cell + np.array([1, 2]))
        build_tree(left, indices[projections < forest.spill], previous_size, levels - 1)
        build_tree(
            right, indices[projections >= -forest.spill], previous_size, levels - 1
        )

    build_tree(
        spark.sql(f"select xxhash64({forest.seed}, 1, 7, 4)").first()[0],
        np.arange(len(unit_vectors)),
        np.inf,
        0,
    )
    df = create_corpus_df(
        spark, [(n, vector, 7) for n, vector in enumerate(vectors)], "embeddings"
    )
    actual = near_duplicate_vectors(df, forest=forest).drop("kept").collect()
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    assert sorted(actual) == compute_degrees_and_components(is_similar & same_leaf)
    assert (is_similar & ~same_leaf).any()


def test_invalid_vectors_never_link_and_isolated_exact_duplicates_do(spark):
    invalid = [
        (None, 1),
        ([], 1),
        ([0, 0], 1),
        ([1, None], 1),
        ([1, float("nan")], 1),
        ([1, 0], None),
    ]
    cases = [([1, 0], 1), ([1, 0], 1), ([1, 0, 0], 1), ([1, 0], 2), *invalid, *invalid]
    result_df = near_duplicate_vectors(
        create_corpus_df(
            spark, [(n, *case) for n, case in enumerate(cases)], "embeddings"
        )
    )
    singletons = [(n, 0, n, True) for n in range(2, len(cases))]
    assert_same_rows(
        result_df.collect(), [(0, 1, 0, True), (1, 1, 0, False), *singletons]
    )
