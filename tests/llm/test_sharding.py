import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, octet_length

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    SlotMap,
    assign_shards,
    number_within_shards,
    rebalance,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_corpus_df,
    read_texts,
    with_colliding_columns,
)


def rebalance_by_bytes(slot_map, df, n_shards):
    return rebalance(slot_map, df, octet_length("text"), n_shards)


def compute_byte_skew(df, slot_map):
    shard_sizes = [
        row[1]
        for row in assign_shards(df, slot_map)
        .groupBy("shard")
        .agg(F.sum(length("text")))
        .collect()
    ]
    assert len(shard_sizes) == slot_map.n_shards
    return max(shard_sizes) / min(shard_sizes)


def assert_contiguous_positions(shard_positions):
    sizes = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == sorted(
        (shard, n) for shard, size in sizes.items() for n in range(size)
    )


@pytest.fixture
def records(spark):
    return spark.range(30_000).selectExpr(
        "id doc_id", "repeat(string(id), int(1 + id % 9)) text"
    )


def test_each_document_is_assigned_once_and_identical_texts_share_a_shard(
    spark, corpus
):
    texts = read_texts(corpus)
    rows = queries.document_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    shard_sizes, size_by_text = [0] * 24, Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
        size_by_text[texts[row.doc_id]] += row.size
    assert max(shard_sizes) <= max(
        [1.02 * sum(shard_sizes) / 24, *(row.size for row in rows)]
    )
    text_shard_pairs = {
        (texts[row.doc_id], row.shard)
        for row in rows
        if size_by_text[texts[row.doc_id]] < sum(shard_sizes) / 48
    }
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))


def test_hot_key_is_spread_across_shards(records):
    records = records.withColumn(
        "text", expr("if(doc_id % 3 = 0, 'the same text each time', text)")
    )
    slot_map = rebalance_by_bytes(SlotMap.blank(), records, 24)
    assert len(slot_map.scattered) == 1 and compute_byte_skew(records, slot_map) < 1.01


def test_rebalance_minimizes_slot_movement(records):
    initial = rebalance_by_bytes(SlotMap.blank(n_slots=1000), records, 10)
    assert (
        rebalance_by_bytes(initial, records.filter("doc_id % 50 > 0"), 10).shard_of
        == initial.shard_of
    )
    scaled_up = rebalance_by_bytes(initial, records, 11)
    scaled_down = rebalance_by_bytes(initial, records, 9)
    assert {
        new for old, new in zip(initial.shard_of, scaled_up.shard_of) if old != new
    } == {10}
    assert {
        old for old, new in zip(initial.shard_of, scaled_down.shard_of) if old != new
    } == {9}
    assert (
        compute_byte_skew(records, scaled_up) < 1.1
        and compute_byte_skew(records, scaled_down) < 1.02
    )


def test_slot_map_versions_are_retained_and_never_overwritten(spark, records, tmp_path):
    first = rebalance_by_bytes(SlotMap.blank(), records, 3)
    second = rebalance_by_bytes(first, records, 4)
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path))
    assert (
        SlotMap.load(spark, str(tmp_path), 1),
        SlotMap.load(spark, str(tmp_path)),
    ) == (first, second)
    with pytest.raises(FileExistsError):
        second.save(spark, str(tmp_path))
    assert write_shards(records, second, str(tmp_path)).read().count() == 30_000
    assert len(list(tmp_path.glob("shards-v2/shard=*"))) == 4


def test_preserves_nulls_duplicates_and_extra_columns(spark):
    docs = with_colliding_columns(
        create_corpus_df(spark, [(None, None), (None, "a"), (1, "b"), (2, None)] * 3),
        "shard",
        "position",
    )
    slot_map = rebalance_by_bytes(SlotMap.blank(), docs, 2)
    rows = number_within_shards(assign_shards(docs, slot_map), slot_map).collect()
    assert len(rows) == 12
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert_colliding_columns_preserved(rows)
