import zlib
from collections import defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.batches import BATCH_BYTES
from tallyhouse.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tallyhouse.llm.tokens import tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    create_corpus_df,
    generate_prose,
    read_texts,
    with_colliding_columns,
)
from tests.llm.test_tokens import whole_text_encoder


def expected_pieces(text, capacity):
    ids = [*whole_text_encoder(queries.TRAINING_TOKENIZER)(text or ""), 0]
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(start, ids[start:end]) for start, end in zip([0, *ends], ends)]


def group_and_validate_sequences(rows, capacity):
    """Group pieces by sequence, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return list(sequences.values())


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins, loads = OpenBins(20, max_open_bins), []
    for length in lengths:
        offset = max((load for load in loads if load + length <= 20), default=0)
        assert bins.place(length)[1] == offset
        if offset:
            loads.remove(offset)
        loads = sorted(load for load in [*loads, offset + length] if load < 20)[
            :max_open_bins
        ]


def test_packs_every_token_once_with_near_optimal_sequence_count(spark, corpus):
    rows = queries.packed_sequences(spark, corpus).collect()
    expected = [
        (doc_id, piece_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in read_texts(corpus).items()
        for piece_index, (start, ids) in enumerate(expected_pieces(text, 2048))
    ]
    assert_same_rows((row[:5] for row in rows), expected)
    assert len(group_and_validate_sequences(rows, 2048)) <= ceil(
        1.01 * ceil(sum(row.length for row in rows) / 2048)
    )


def test_assembled_sequences_contain_token_ids_of_all_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(7, generate_prose(90, 1))] * 2
    pieces = tokenize_into_pieces(
        with_colliding_columns(create_corpus_df(spark, rows), "ids"),
        tokenizer_file(queries.TRAINING_TOKENIZER),
        32,
    )
    sequences = assemble_sequences(pack_pieces(pieces, 32)).collect()
    actual = [
        (doc_id, ids.tolist())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids)
            for doc_id, text in rows
            for _, ids in expected_pieces(text, 32)
        ],
    )


def test_packing_limits_arrow_batch_size_and_preserves_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"length": [1], "n_texts": [len(batch)], "n_bytes": [batch.nbytes]}
            )

    texts = spark.range(2000, numPartitions=1).selectExpr(
        "lpad(id, 10000, 'a') as text"
    )
    original_conf = spark.conf.getAll
    rows = pack_pieces(
        texts.mapInArrow(measure_batches, "length long, n_texts long, n_bytes long")
    ).collect()
    assert sum(row.n_texts for row in rows) == 2000
    assert max(row.n_bytes for row in rows) < 1.1 * BATCH_BYTES
    assert spark.conf.getAll == original_conf


def test_packing_is_independent_of_input_partitioning_and_separates_duplicates(spark):
    duplicated_df = spark.range(6000).selectExpr(
        "id % 3000 doc_id", "1 + pmod(hash(doc_id), 60) length"
    )
    pieces = with_colliding_columns(duplicated_df, "offset")
    first, second = (
        pack_pieces(pieces.repartition(n), 100, 200, 2000).collect() for n in (2, 5)
    )
    assert_same_rows(first, second)
    assert_colliding_columns_preserved(first)
    sequences = group_and_validate_sequences(first, 100)
    assert len(sequences) < 1.02 * sum(row.length for row in first) / 100
    assert (
        sum(
            len(sequence) - len({row.doc_id for row in sequence})
            for sequence in sequences
        )
        < 30
    )
