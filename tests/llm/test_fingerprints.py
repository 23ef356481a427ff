import re
from hashlib import sha256
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.fingerprints import (
    add_fingerprints,
    first_changed_paragraph,
    fingerprint_similarity,
    locate_edits,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    apply_random_edits,
    create_corpus_df,
    generate_prose,
    with_colliding_columns,
)

PARAGRAPHS = [f"paragraph {number}" for number in range(60_000)]


def digest(level, content):
    return sha256(f"{level}{content}".encode()).hexdigest()


def split_sentences(paragraph):
    terminators, sentences = ".!?", []
    for char in paragraph:
        current = sentences[-1] if sentences else ""
        n_terminators = len(current) - len(current.rstrip(terminators))
        if not sentences or (
            n_terminators == 50
            if char in terminators
            else n_terminators or len(current) == 200
        ):
            sentences.append("")
        sentences[-1] += char
    return sentences


def root_by_loops(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        paragraph_hash = digest("P", paragraph)
        sections[-1] += paragraph_hash
        if not paragraph or paragraph_hash[0] in "01":
            sections.append("")
    return digest("D", "".join(digest("S", section) for section in sections if section))


def test_root_hashes_match_reference_including_very_long_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\n\nb\n", "\n".join(PARAGRAPHS)]
    texts += [". ".join(PARAGRAPHS), "?!a😀" * 9, "a😀" * 999]
    trees = add_fingerprints(
        with_colliding_columns(
            create_corpus_df(spark, [(None, text) for text in texts]), "tree"
        )
    )
    rows = trees.withColumn("tree", col("tree.root")).collect()
    assert [row.tree for row in rows] == list(map(root_by_loops, texts))
    assert_colliding_columns_preserved(rows)


def test_similarity_and_first_changed_paragraph_match_direct_comparison(spark):
    text = generate_prose(900, 1)
    pairs = [(text, apply_random_edits(text, n, n)) for n in range(12)] + [
        (text, text[:n]) for n in range(0, len(text), 500)
    ]
    pairs += [
        ("\n".join(PARAGRAPHS[:n]), "\n".join(PARAGRAPHS[: n + step]))
        for n in range(2, 30)
        for step in (1, -1)
    ]
    pairs += [("", ""), ("a", "b"), ("a\nb", "b\na"), ("a", "a\na")]
    pairs += [
        ("a" * 200 + "." * 700, "a" * 200 + "." * 330 + "b"),
        ("a😀" * 999, "a😀" * 777 + "?!"),
    ]
    trees = add_fingerprints(
        add_fingerprints(spark.createDataFrame(pairs, "a string, b string"), "a", "a"),
        "b",
        "b",
    )
    result_df = trees.select(
        fingerprint_similarity(col("a"), col("b")),
        first_changed_paragraph(col("a"), col("b")),
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for pair, row in zip(pairs, result_df.collect()):
        left, right = (text.split("\n") for text in pair)
        leaves = [
            {leaf for paragraph in side for leaf in split_sentences(paragraph)}
            for side in (left, right)
        ]
        shared_length, *lengths = (
            sum(map(len, parts)) for parts in (set.intersection(*leaves), *leaves)
        )
        first_changed = next(
            (n for n, (a, b) in enumerate(zip_longest(left, right)) if a != b), None
        )
        assert row == (
            pytest.approx(
                1 if left == right else 2 * shared_length / (sum(lengths) + 1)
            ),
            first_changed,
        )


@pytest.mark.parametrize("separator", [". ", " "])
def test_similarity_detects_partial_overlap_within_single_paragraph(spark, separator):
    pair = [
        separator.join(parts)
        for parts in (PARAGRAPHS[100:400], PARAGRAPHS[100:300] + PARAGRAPHS[500:600])
    ]
    trees = add_fingerprints(
        add_fingerprints(spark.createDataFrame([pair], "a string, b string"), "a", "a"),
        "b",
        "b",
    )
    assert trees.select(fingerprint_similarity(col("a"), col("b"))).first()[
        0
    ] == pytest.approx(2 / 3, abs=0.05)


def test_locates_additions_in_new_version_and_removals_in_old_version(spark):
    old = PARAGRAPHS[:100]
    new = [*old[:10], "inserted", *old[10:50], "rewritten", *old[51:]]
    before = [
        (1, "\n".join(old)),
        (2, "unchanged"),
        (3, "gone"),
        (4, None),
        (None, "nameless"),
    ]
    after = [(1, "\n".join(new)), (1, "\n".join(new)), (2, "unchanged"), (4, "")]
    edits = locate_edits(
        *(
            add_fingerprints(with_colliding_columns(create_corpus_df(spark, rows)))
            for rows in (before, after)
        )
    )
    expected = [
        (1, "added", 10, 8),
        (1, "added", 51, 9),
        (1, "removed", 50, 12),
        (3, "removed", 0, 4),
    ]
    assert_same_rows(edits.drop("section").collect(), expected)


def test_empty_input_yields_no_fingerprints_or_edits(spark):
    trees = add_fingerprints(create_corpus_df(spark, []))
    assert trees.isEmpty() and locate_edits(trees, trees).isEmpty()
