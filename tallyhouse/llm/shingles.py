"""Build each document's set of word shingles, ranked in a global order from rarest to most frequent.

Most shingles occur in a single document. They contribute to its set size but not to any intersection, so only
their count is kept. Identifying them takes two shuffles: postings (a document id and a 64-bit shingle hash) are
partitioned by shingle, then postings of shared shingles are repartitioned by document with the shingle's rank.
Postings are shuffled in compressed blocks, at just over eight bytes per posting.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    byte_slices,
    positions_within_runs,
    release_unused_memory,
    run_starts,
    splitmix64_mix,
)
from tallyhouse.sources.scratch import materialize, release

BUCKET_POSTINGS = 2**21

# A shingle is hot if it would fill at least 1/N of a bucket, so there are at most N hot shingles per bucket.
_HOT_PER_BUCKET = 16
_MAX_BUCKETS = 2**20
# Rank bit layout, from high to low: frequency class, bucket, index within the bucket.
_CLASS_SHIFT = 56
_BUCKET_SHIFT = 32
_HOT_CLASS = 127
_POSTINGS_SCHEMA = "bucket int, is_ranked boolean, n_postings int, postings binary"
_SETS_SCHEMA = "id long, n_shingles long, key string, ranks binary, prefix array<long>"


def build_ranked_sets(
    texts: DataFrame,
    width: int,
    min_percent: int,
    bucket_postings: int = BUCKET_POSTINGS,
) -> DataFrame:
    """Convert `id` and `text` to one row per id, with `n_shingles` and the columns for a similarity join.

    `ranks` holds the ascending ranks of the document's shared shingles as packed 64-bit integers. Their `prefix`
    overlaps the prefix of every set that is at least `min_percent` similar. `key` is equal for sets with the same
    size and ranks. All three are null if the document shares too few shingles with the corpus to match any document.

    A first pass counts the postings and detects hot shingles, which are ranked map-side to avoid skewing a
    single bucket. Neither this nor the number of buckets affects set intersections.
    """
    spark = texts.sparkSession
    batch_counts = texts.mapInArrow(
        partial(_count_repeats, width), "shingle long, n long"
    )
    repeat_counts = materialize(
        batch_counts.groupBy("shingle").agg(F.sum("n").alias("n")), "repeats"
    )
    n_postings = sum(row.n for row in repeat_counts.where("shingle is null").collect())
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(n_postings / bucket_postings),
    )
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    hot_counts = (
        repeat_counts.dropna()
        .where(col("n") >= ceil(n_postings / n_buckets / _HOT_PER_BUCKET))
        .toArrow()
    )
    release(repeat_counts)
    hot_shingles = spark.sparkContext.broadcast(
        hot_counts.sort_by("n")["shingle"].to_numpy()
    )
    return (
        texts.mapInArrow(
            partial(_emit_postings, width, n_buckets, hot_shingles), _POSTINGS_SCHEMA
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_rank_bucket, n_buckets), _POSTINGS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_assemble_sets, min_percent), _SETS_SCHEMA)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count of each text, including duplicates, and a flat array of all shingle hashes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes.view(np.int64)[encoded.indices.to_numpy()[is_word]]
    n_words = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
    )

    padding = np.maximum(width - n_words, 0)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), padding), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.int64)
    for offset in range(width):
        window_hashes *= 0x2545F4914F6CDD1D
        window_hashes += padded[offset : offset + len(window_hashes)]
    n_shingles = np.where(n_words > 0, n_words + padding - width + 1, 0)
    text_starts = np.cumsum(n_words + padding) - n_words - padding
    return (
        n_shingles,
        window_hashes[
            np.repeat(text_starts, n_shingles) + positions_within_runs(n_shingles)
        ],
    )


def _hashed_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row_slice in byte_slices(batch["text"]):
            yield batch["id"][row_slice].to_numpy(), *hash_shingles(
                batch["text"][row_slice], width
            )


def _count_repeats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of shingles repeated within each batch, plus a null-shingle row with the batch total."""
    for _, _, hashes in _hashed_batches(width, batches):
        shingles, counts = _count_duplicates(hashes)
        yield pa.record_batch({"shingle": shingles, "n": counts})
        yield pa.record_batch({"shingle": pa.nulls(1, pa.int64()), "n": [len(hashes)]})


def _emit_postings(
    width: int,
    n_buckets: int,
    hot_shingles: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit bucketed postings for each row's distinct shingles. The set size n is encoded as the rank -1 - n."""
    hot_index = pd.Index(hot_shingles.value)
    for ids, n_shingles, hashes in _hashed_batches(width, batches):
        shingle_sets = [
            _distinct(row_hashes)
            for row_hashes in np.split(hashes, np.cumsum(n_shingles)[:-1])
        ]
        sizes = np.array([len(row_hashes) for row_hashes in shingle_sets])
        doc_ids, hashes = np.repeat(ids, sizes), np.concatenate(shingle_sets)
        positions = hot_index.get_indexer(hashes)
        is_hot = positions >= 0
        ranks = np.append(-1 - sizes, _HOT_CLASS << _CLASS_SHIFT | positions[is_hot])
        yield _pack_postings(
            np.append(ids, doc_ids[is_hot]), ranks, n_buckets, is_ranked=True
        )
        yield _pack_postings(
            doc_ids[~is_hot], hashes[~is_hot], n_buckets, is_ranked=False
        )


def _rank_bucket(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the shingles in one bucket and emit the ranks of shared shingles, bucketed by document."""
    unranked, bucket = [], 0
    for batch in batches:
        bucket = batch["bucket"][0].as_py()
        yield batch.filter(batch["is_ranked"])
        unranked.append(batch.filter(pc.invert(batch["is_ranked"])))
    doc_ids, hashes = _unpack_postings(unranked)
    shared_hashes, counts = _count_duplicates(hashes)
    frequency_class = (2 * np.log2(counts)).astype(np.int64)
    ranks = (
        frequency_class << _CLASS_SHIFT
        | bucket << _BUCKET_SHIFT
        | np.arange(len(shared_hashes))
    )
    positions = pd.Index(shared_hashes).get_indexer(hashes)
    yield _pack_postings(
        doc_ids[positions >= 0],
        ranks[positions[positions >= 0]],
        n_buckets,
        is_ranked=True,
    )


def _assemble_sets(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, values = _unpack_postings(batches)
    order = np.argsort(doc_ids)
    doc_ids = doc_ids[order]
    values = values[order]
    rows = []
    for start, end in pairwise([*run_starts(doc_ids), len(doc_ids)]):
        doc_values = values[start:end]
        sizes = -1 - doc_values[doc_values < 0]
        raw_ranks = doc_values[doc_values >= 0]
        ranks = _distinct(raw_ranks)
        # A shingle in two rows with the same id counts as shared, so its rank appears twice. Subtract the duplicates.
        size = int(sizes.sum()) - (len(raw_ranks) - len(ranks))
        prefix_length = len(ranks) - ceil(size * min_percent / 100) + 1
        rows.append({"id": doc_ids[start], "n_shingles": size})
        if size and prefix_length > 0:
            key = xxhash.xxh3_128_hexdigest(ranks, seed=size)
            rows[-1] |= {
                "key": key,
                "ranks": ranks.tobytes(),
                "prefix": ranks[:prefix_length],
            }
    field_types = {
        "key": pa.string(),
        "ranks": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
    yield pa.RecordBatch.from_pylist(
        rows, pa.schema({"id": pa.int64(), "n_shingles": pa.int64(), **field_types})
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _count_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur more than once, in ascending order, and their counts."""
    sorted_values = np.sort(values)
    duplicates, n_repeats = np.unique(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]], return_counts=True
    )
    return duplicates, n_repeats + 1


def _pack_postings(
    doc_ids: np.ndarray, values: np.ndarray, n_buckets: int, is_ranked: bool
) -> pa.RecordBatch:
    """Compress postings into one block per bucket, bucketing ranks by document id and hashes by shingle."""
    buckets = (
        (splitmix64_mix(doc_ids) if is_ranked else values).view(np.uint64) >> 32
    ) * n_buckets >> 32
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    doc_ids, values, buckets = doc_ids[order], values[order], buckets[order]
    bucket_starts = run_starts(buckets)
    id_deltas = np.diff(doc_ids, prepend=0)
    id_deltas[bucket_starts] = doc_ids[bucket_starts]
    bounds = np.append(bucket_starts, len(order))
    codec = pa.Codec("zstd", 1)
    # Use separate zstd frames so the incompressible hashes do not hurt compression of the small id deltas.
    blocks = [
        b"".join(
            codec.compress(column[start:end], asbytes=True)
            for column in (id_deltas, values)
        )
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts].astype(np.int32),
            "is_ranked": np.full(len(bucket_starts), is_ranked),
            "n_postings": np.diff(bounds).astype(np.int32),
            "postings": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_postings(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all posting blocks and return their document ids and values."""
    doc_ids = [np.empty(0, np.int64)]
    values = [np.empty(0, np.int64)]
    codec = pa.Codec("zstd")
    for batch in batches:
        for n_postings, block in zip(
            batch["n_postings"].to_pylist(), batch["postings"]
        ):
            decompressed = np.frombuffer(
                codec.decompress(block.as_buffer(), 16 * n_postings), np.int64
            )
            doc_ids.append(np.cumsum(decompressed[:n_postings]))
            values.append(decompressed[n_postings:].copy())
    release_unused_memory()
    return np.concatenate(doc_ids), np.concatenate(values)
