"""Pack documents into training sequences using bounded-space online best-fit bin packing.

`tokenize_into_pieces` tokenizes and splits documents, `pack_pieces` assigns each piece a sequence and offset,
and `assemble_sequences` concatenates the token ids.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    binary_array,
    limit_arrow_batches,
    byte_slices,
    positions_within_runs,
)
from tallyhouse.llm.tokens import Encoder, broadcast_encoder
from tallyhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split into pieces of at most `capacity` tokens, without a shuffle.

    Only documents longer than `capacity` are split; the first piece holds the remainder and the others are full.
    Each output row has the document id, a zero-based `piece` index, `start` (the token offset in the document),
    `length`, and `ids` as little-endian unsigned 32-bit integers.

    A null or empty text produces only `eos_id`. Each input row produces its own pieces, even if its id is null or
    duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for chunk in byte_slices(texts):
                doc_indices, pieces = _split_into_pieces(
                    *_encode_documents(get_encoder(), texts[chunk], eos_id), capacity
                )
                yield pa.record_batch(
                    {id_col: doc_ids[chunk].take(doc_indices), **pieces}
                )

    texts = docs.select(id_col, text_col)
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema[0], *piece_schema])
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 2048,
    pieces_per_partition: int = 2**15,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece. `length` must be between 1 and `capacity`.

    Pieces are hash-partitioned into partitions of about `pieces_per_partition` rows. Each partition streams
    through one task that keeps at most `open_bins` sequences open. Pieces are processed in waves of about
    `open_bins` rows, each sorted longest first, so short pieces arrive while there are still gaps to fill.
    Duplicate pieces go to different waves to avoid packing them next to each other. The result depends only on
    the rows, not on their order or the cluster.

    All columns are shuffled with each piece, so drop `ids` first if only the layout is needed. Existing
    `sequence_id` and `offset` columns are overwritten. Empty input produces empty output.
    """
    with limit_arrow_batches(pieces.sparkSession):
        materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_pieces = materialized.count()
    n_partitions = max(1, ceil(n_pieces / pieces_per_partition))
    n_waves = max(1, ceil(n_pieces / n_partitions / open_bins))
    duplicate_rank = row_number().over(
        Window.partitionBy("lane", "draw").orderBy("length")
    )
    sorted_pieces = (
        materialized.select("length", struct("*").alias("row"))
        .withColumn("draw", xxhash64("row"))
        .withColumn("lane", pmod("draw", lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "lane")
        .withColumn("wave", pmod(shiftright("draw", 32) + duplicate_rank, lit(n_waves)))
        .sortWithinPartitions("wave", desc("length"), "draw")
        .select("length", "row")
    )
    schema = StructType(
        [*sorted_pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed = sorted_pieces.mapInArrow(
        partial(_pack_partition, capacity, open_bins), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with `n_tokens`, the concatenated `ids`, and its pieces' `doc_ids` and `offsets`.

    `ids` uses the same binary encoding as `tokenize_into_pieces`.
    """
    pieces = sort_array(
        collect_list(struct("offset", col(id_col).alias("doc_id"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


class OpenBins:
    """Track up to `max_open` open sequences, indexed by a bitset where bit n is set if any has n tokens free."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = max_open
        self._next_id = first_id
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bits = 0
        self._n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence, or a new one if none fits, and return (sequence id, offset).

        If this exceeds the limit on open sequences, the fullest one is closed.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        if candidate_bits := self._bits >> length:
            free_tokens = length + _lowest_bit(candidate_bits)
            sequence_id = self._take(free_tokens)
        else:
            free_tokens = self._capacity
            sequence_id = self._next_id
            self._next_id += 1
        if free_tokens > length:
            self._put(sequence_id, free_tokens - length)
        if self._n_open > self._limit:
            self._take(_lowest_bit(self._bits))
        return sequence_id, self._capacity - free_tokens

    def _put(self, sequence_id: int, free_tokens: int) -> None:
        self._by_free[free_tokens].append(sequence_id)
        self._bits |= 1 << free_tokens
        self._n_open += 1

    def _take(self, free_tokens: int) -> int:
        sequence_id = self._by_free[free_tokens].pop()
        if not self._by_free[free_tokens]:
            self._bits ^= 1 << free_tokens
        self._n_open -= 1
        return sequence_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pack_partition(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 32)
    for batch in batches:
        sequence_ids, offsets = zip(*map(bins.place, batch["length"].to_pylist()))
        packed = batch.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
        yield packed.append_column("offset", pa.array(offsets, pa.int64()))


def _encode_documents(
    encoder: Encoder, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document token counts and a flat array of token ids, both including each document's `eos_id`."""
    lengths = np.zeros(len(texts), np.int64)
    id_chunks = [np.empty(0, ID_TYPE)]
    for doc_indices, token_ids in encoder.batches(texts):
        np.add.at(
            lengths, doc_indices, token_ids.value_lengths().to_numpy().astype(np.int64)
        )
        id_chunks.append(token_ids.flatten().to_numpy())
    return lengths + 1, np.insert(
        np.concatenate(id_chunks, dtype=ID_TYPE), np.cumsum(lengths), eos_id
    )


def _split_into_pieces(
    lengths: np.ndarray, token_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split tokenized documents into pieces, returning each piece's document index and the piece columns."""
    n_pieces = (lengths + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_indices = positions_within_runs(n_pieces)
    end = lengths[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    start = np.maximum(end - capacity, 0)
    id_bytes = binary_array(
        np.append(0, np.cumsum(end - start)) * ID_TYPE.itemsize, token_ids
    ).cast(pa.binary())
    return doc_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": id_bytes,
    }
