import tracemalloc
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.normalizers import NFKC
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import queries
from tallyhouse.llm.batches import WordCache, word_batches
from tallyhouse.llm.tokens import Encoder, count_tokens, tokenizer_file
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_corpus_df,
    generate_prose,
    read_texts,
    with_colliding_columns,
)

TOKENIZERS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"   \n\t\r.'1aé漢😀▁ \u0085  　́\x1c",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_in_batches(encoder, texts, max_bytes):
    ids = [[] for _ in texts]
    for row_indices, chunks in encoder.batches(pa.array(texts, pa.string()), max_bytes):
        for row_index, chunk in zip(row_indices, chunks.to_pylist()):
            ids[row_index] += chunk
    return ids


def measure_cache_bytes(batches):
    """Return the Python and Arrow memory, in bytes, retained by a word-length cache after the last batch."""
    WordCache(100).apply(pc.binary_length, pa.array(["load lazy imports"]))
    word_cache = WordCache(2**20)
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for words in batches:
            assert word_cache.apply(pc.binary_length, words).equals(
                pc.binary_length(words)
            )
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_at_safe_boundaries_preserves_tokens(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_bytes(), name.endswith(".model"))
    assert encoder.cuts_safely

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        ),
        st.integers(1, 60),
    )
    def assert_matches_reference(texts, max_bytes):
        assert encode_in_batches(encoder, texts, max_bytes) == list(
            map(whole_text_encoder(name), texts)
        )

    assert_matches_reference()


def test_texts_are_not_split_when_tokens_span_spaces():
    model = BPE({"f": 0, " ": 1, "f ": 2, "?": 3}, [("f", " ")], unk_token="?")
    encoder = Encoder(Tokenizer(model).to_str().encode(), is_sentencepiece=False)
    assert not encoder.cuts_safely
    assert encode_in_batches(encoder, ["f f", None], 1) == [[2, 0], []]


def test_uncached_words_are_concatenated_for_byte_level_tokenizer():
    encoder = Encoder(
        Path(tokenizer_file(queries.TRAINING_TOKENIZER)).read_bytes(),
        is_sentencepiece=False,
    )
    encoder._library = tokenizer_spy = Mock(wraps=encoder._library)
    text = " ".join(
        f"déjà{number}, 漢{number}'s<|endoftext|>" for number in range(2500)
    )
    assert encode_in_batches(encoder, [text], 2**20) == [
        whole_text_encoder(queries.TRAINING_TOKENIZER)(text)
    ]
    assert (
        0
        < sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 100
    )


def test_malformed_bytes_do_not_shift_ids_between_words():
    # The invalid UTF-8 is synthetic test data.
    texts = [b"one \xff two", b" thr\xe2\x82 four \xf0\x9f\x98", b" four two one"]
    encoder = Encoder(
        Path(tokenizer_file(queries.TRAINING_TOKENIZER)).read_bytes(),
        is_sentencepiece=False,
    )
    [(row_indices, ids)] = encoder.batches(pa.array(texts))
    expected = [
        whole_text_encoder(queries.TRAINING_TOKENIZER)(text.decode("utf-8", "replace"))
        for text in texts
    ]
    assert [
        ids.filter(row_indices == row_index).flatten().to_pylist()
        for row_index in range(len(texts))
    ] == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", NFKC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", ByteLevel(add_prefix_space=True)
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)]),
        lambda tokenizer: tokenizer.add_tokens(["déjà", "é"]),
    ],
    ids=["normalizer", "prefix space", "stripping token", "added tokens"],
)
def test_byte_level_tokenizer_variants_match_reference_ids(change):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TRAINING_TOKENIZER))
    change(tokenizer)
    texts = ["ﬁne ½ <mask> déjà vu 雨 café", " vu <mask> ½ ﬁne", "café"]
    encoder = Encoder(tokenizer.to_str().encode(), is_sentencepiece=False)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_in_batches(encoder, texts, 100) == expected


def test_batches_are_balanced_by_bytes_regardless_of_text_length():
    texts = ["short"] * 500 + [generate_prose(20_000, 1)] + ["short"] * 500
    sizes = [
        sum(map(len, words.to_pylist()))
        for _, words in word_batches(pa.array(texts), 2000)
    ]
    assert sum(sizes) == sum(map(len, texts))
    assert all(1900 < size < 2100 for size in sizes[:-1])


def test_cache_computes_only_misses_and_evicts_when_full():
    misses = []
    word_cache = WordCache(compute_bytes=100, capacity=2)

    def to_upper(words):
        misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()])

    for words in ("aba", "bca", "a"):
        assert word_cache.apply(to_upper, pa.array(list(words))).to_pylist() == list(
            words.upper()
        )
    assert misses == list("abca")


def test_cache_reuses_entries_from_all_previous_batches_in_any_order():
    misses = []
    word_cache = WordCache(compute_bytes=2**16)

    def cast_to_int(words):
        misses.extend(words.to_pylist())
        return words.cast(pa.int64())

    for numbers in (
        range(3),
        range(5, 40_000),
        range(90_000, 0, -2),
        [7, 3, 7],
        range(90_000, -1, -1),
        [1],
    ):
        assert word_cache.apply(
            cast_to_int, pa.array(map(str, numbers))
        ).to_pylist() == list(numbers)
    assert len(misses) == len(set(misses)) == 90_001


def test_cache_has_low_memory_overhead_per_word():
    batches = [
        pa.array([f" {batch}{number:06}" for number in range(50_000)])
        for batch in range(4)
    ]
    assert measure_cache_bytes(batches) < 200_000 * 30


def test_cache_memory_is_bounded_for_text_without_spaces():
    batches = [
        pa.array([f"{batch}-{number}" + "漢" * 13_000 for number in range(100)])
        for batch in range(30)
    ]
    assert measure_cache_bytes(batches) < 50 * 2**20


def test_token_counts_match_reference_tokenizer(spark, corpus):
    encode = whole_text_encoder(queries.COUNTING_TOKENIZER)
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_texts(corpus).items()
    ]
    result_df = queries.token_counts(spark, corpus)
    assert_same_rows(
        result_df.collect(), [(*row, row[-1] > 4096) for row in expected_counts]
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_preserves_duplicates_null_ids_and_extra_columns(spark):
    docs = with_colliding_columns(
        create_corpus_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "n_tokens",
    )
    rows = count_tokens(docs, tokenizer_file(TOKENIZERS[1]), batch_bytes=64).collect()
    assert [row.n_tokens for row in rows] == [
        len(whole_text_encoder(TOKENIZERS[1])(t or "")) for t in EDGE_CASE_TEXTS * 2
    ]
    assert_colliding_columns_preserved(rows)
