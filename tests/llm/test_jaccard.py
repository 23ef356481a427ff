import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, sql
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_texts,
)
from tallyhouse.llm.prefix_tree import PrefixTree
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    apply_random_edits,
    create_corpus_df,
    generate_prose,
    with_colliding_columns,
)
from tests.llm.graphs import compute_degrees_and_components


def make_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    }


def make_overlapping_texts():
    """Return shuffled near-duplicates, sliding windows, texts with unique suffixes of growing length, and short texts."""
    passage = generate_prose(150, "passage")
    words = generate_prose(700, "chain").split()
    texts = [
        apply_random_edits(generate_prose(150, "family"), n % 5, n) for n in range(200)
    ]
    texts += [" ".join(words[start : start + 120]) for start in range(0, 500, 9)]
    texts += [
        " ".join([passage, *(f"tail{n}-{k}" for k in range(16 + n // 3))])
        for n in range(75)
    ]
    texts += [" ".join(f"{n:b}") for n in range(200, 330)]
    return [texts[n] for n in np.random.default_rng(0).permutation(len(texts))]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([30, 50, 80, 100]),
    st.sets(st.integers(0, 9), max_size=3),
)
def test_prefix_tree_does_not_prune_similar_pairs(members, percent, unowned_shingles):
    sets = [np.array(sorted(shingles)) for shingles, _ in members]
    sizes = np.array([len(shingles) + n_unshared for shingles, n_unshared in members])
    actual = PrefixTree(sets, sizes).join(
        sets, sizes, percent, ~np.isin(np.arange(10), list(unowned_shingles))
    )
    assert actual.tolist() == [
        [
            100 * len(a & b) >= percent * (len(a | b) + m + n)
            and min(a & b) not in unowned_shingles
            for b, n in members
        ]
        for a, m in members
    ]


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.text_duplicates(spark, corpus), sql.TEXT_DUPLICATES, corpus
    )


@pytest.mark.parametrize(
    ("width", "percent", "bucket_postings"), [(5, 80, 2000), (2, 55, 10**6)]
)
def test_small_blocks_and_buckets_match_brute_force(
    spark, no_broadcast, width, percent, bucket_postings
):
    texts = make_overlapping_texts()
    sets = [make_shingles(text, width) for text in texts]
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = np.array([[len(a & b) for b in sets] for a in sets])
    expected = compute_degrees_and_components(
        100 * overlaps >= percent * (sizes + sizes[:, None] - overlaps)
    )
    docs = create_corpus_df(spark, enumerate(texts))
    result_df = near_duplicate_texts(
        docs, width, percent, block_size=40, bucket_postings=bucket_postings
    )
    assert sorted(result_df.collect()) == [
        (doc_id, sizes[doc_id], root, n_links) for doc_id, n_links, root in expected
    ]
    groups = near_duplicate_groups(
        docs, width, percent, block_size=10, bucket_postings=bucket_postings
    )
    assert sorted(groups.collect()) == [
        (doc_id, sizes[doc_id], root) for doc_id, _, root in expected
    ]


def test_threshold_is_inclusive_and_rows_with_same_id_are_merged(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (2, "a b c d e"), (None, "a b c d")]
    rows += [(3, "p q r"), (3, "r s"), (4, "s r q p")]
    result_df = near_duplicate_texts(
        with_colliding_columns(create_corpus_df(spark, rows), "node"), width=1
    )
    assert sorted(result_df.collect()) == [
        (1, 4, 1, 1),
        (2, 5, 1, 1),
        (3, 4, 3, 1),
        (4, 4, 3, 1),
    ]


def test_deduplication_keeps_smallest_id_and_removes_duplicate_rows(spark):
    text = generate_prose(200, 1)
    expected = [
        (1, text),
        (3, generate_prose(200, 2)),
        (4, None),
        (5, None),
        (None, text),
    ]
    rows = drop_near_duplicates(
        with_colliding_columns(
            create_corpus_df(
                spark, [(2, apply_random_edits(text, 1, 1)), *expected, *expected]
            )
        )
    ).collect()
    assert_same_rows((row[:2] for row in rows), expected)
    assert_colliding_columns_preserved(rows)
