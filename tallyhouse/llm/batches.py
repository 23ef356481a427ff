"""Helpers for processing Arrow text columns within a task, in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.session import setting

BATCH_BYTES = 2**22

# WordCache fills a chunk to this many words before starting the next, so small batches do not fragment the cache.
_CHUNK_WORDS = 2**15


def limit_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about `BATCH_BYTES` for jobs run in this context.

    Without the limit, Spark sends much larger batches of text and holds off-heap copies of them on the executor.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def release_unused_memory() -> None:
    """Release freed pages from Arrow's pool. Otherwise workers retain them across stages and numpy cannot use them."""
    pa.default_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that lazily caches `factory(*args)`. The arguments are broadcast and must be bounded in size.

    A Python worker reuses a broadcast value across the tasks of a stage, so `factory` runs once per worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and the contiguous bytes of all values. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of `data` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start, consumed_bytes = 0, 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
        consumed_bytes = end_offsets[stop - 1]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def word_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split texts at safe boundaries and yield (text index per word, words) in batches of about `max_bytes`.

    A safe boundary precedes a space that follows a non-whitespace character and does not end its text. No
    subword token spans such a boundary. Words keep their leading spaces, so the split is lossless, and a
    long text continues in the next batch.
    """
    offsets, data = byte_view(texts)
    batch_start = 0
    for window_start in range(0, len(data), max_bytes):
        window = data[window_start : window_start + max_bytes]
        spaces = np.flatnonzero(window == ord(" "))
        text_ends = (
            offsets[(offsets > window_start) & (offsets <= window_start + len(window))]
            - window_start
        )
        is_boundary = np.zeros(len(window) + 1, bool)
        is_boundary[spaces] = _follows_non_whitespace(data, window_start + spaces)
        is_boundary[text_ends - 1] = False
        is_boundary[text_ends] = True
        is_boundary[0] &= batch_start < window_start
        boundaries = np.append(batch_start, window_start + np.flatnonzero(is_boundary))
        batch_start = boundaries[-1]
        if len(boundaries) > 1:
            n_words = np.diff(np.searchsorted(boundaries[:-1], offsets))
            yield np.repeat(np.arange(len(texts)), n_words), binary_array(
                boundaries, data
            )


def join_words(words: pa.Array, max_words: int) -> pa.Array:
    """Concatenate words across safe boundaries into spans of at most `max_words`. Words must be non-empty."""
    offsets, data = byte_view(words)
    starts = offsets[:-1]
    is_joined = (
        (data[starts] == ord(" "))
        & _follows_non_whitespace(data, starts)
        & (np.diff(offsets) > 1)
    )
    is_joined[::max_words] = False
    return binary_array(np.append(starts[~is_joined], offsets[-1]), data)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions known to follow a non-whitespace character.

    In UTF-8, all non-ASCII whitespace and the word marker U+2581 have a lead byte of C2 or E1 to E3.
    """
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


class WordCache:
    """Cache of an expensive function's results for about `capacity` recent words, since most words in text repeat.

    Words and values are stored in chunked Arrow arrays, which are never copied in full. A dict of Python
    objects would use several times the memory. Text without spaces produces long words, so the cache is
    also limited to about `max_bytes`.
    """

    def __init__(
        self, compute_bytes: int, capacity: int = 750_000, max_bytes: int = 40 * 2**20
    ):
        self._compute_bytes = compute_bytes
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._chunks: list[pa.Table] = []

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return `compute(words)`, computing only cache misses, in batches of at most `compute_bytes`."""
        values, indices = self.look_up(compute, words)
        return values.take(indices)

    def look_up(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the dictionary-encoded result of `apply`: a value per distinct word, and each word's value index."""
        if self._is_full():
            self._chunks = []
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        hit_indices, values = self._recall(distinct_words)
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        release_unused_memory()
        if len(miss_indices):
            misses = distinct_words.take(miss_indices)
            values.append(
                pa.concat_arrays(
                    [
                        compute(misses[s])
                        for s in byte_slices(misses, self._compute_bytes)
                    ]
                )
            )
            self._remember(pa.table({"word": misses, "value": values[-1]}))
        value_indices = np.empty(len(distinct_words), np.int32)
        value_indices[np.append(hit_indices, miss_indices)] = np.arange(
            len(distinct_words)
        )
        return pa.concat_arrays(values), value_indices[encoded.indices.to_numpy()]

    def _is_full(self) -> bool:
        n_words = sum(map(len, self._chunks))
        n_bytes = sum(chunk.nbytes for chunk in self._chunks)
        return n_words > self._capacity or n_bytes > self._max_bytes

    def _recall(self, distinct_words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of the cache hits in `distinct_words`, and their cached values in the same order."""
        if not self._chunks:
            return np.empty(0, np.int32), []
        cached = pa.concat_tables(self._chunks)
        indices = pc.index_in(cached["word"], distinct_words)
        return (
            indices.drop_null().to_numpy(),
            cached["value"].filter(indices.is_valid()).chunks,
        )

    def _remember(self, chunk: pa.Table) -> None:
        if self._chunks and len(self._chunks[-1]) < _CHUNK_WORDS:
            chunk = pa.concat_tables([self._chunks.pop(), chunk]).combine_chunks()
        self._chunks.append(chunk)
