"""Token counting with a pretrained tokenizer: a Hugging Face `.json` file or a SentencePiece `.model` file."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    WordCache,
    byte_slices,
    byte_view,
    join_words,
    cache_per_worker,
    word_batches,
)

# The tokenizer libraries use on the order of a hundred bytes of memory per input byte.
_ENCODE_BYTES = 2**14
# Words joined per input string. Per-string overhead in `tokenizers` exceeds the cost of encoding a word.
_JOINED_WORDS = 128
# Covers whitespace, punctuation and scripts at positions where splitting a text could change its tokenization.
_PROBE_TEXT = " It's  one of the 1,024 tests:\n\n\tdéjà vu   and　 漢字 ▁ <s> <|endoftext|> of the end . "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text, without adding special tokens.

    Texts are encoded without a shuffle, in batches of about `batch_bytes`, and only the counts are returned to
    Spark. Long texts are split at safe boundaries and counted across several batches.

    Null or empty texts have 0 tokens. Each row is counted independently, including duplicates. Other columns
    pass through unchanged, including nulls; an existing `n_tokens` column is overwritten.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_indices, token_ids in get_encoder().batches(texts, batch_bytes):
            np.add.at(
                counts,
                row_indices,
                token_ids.value_lengths().to_numpy().astype(np.int64),
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_col))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get the `Encoder`. The file only needs to exist on the driver."""
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file")
    return cache_per_worker(spark, Encoder, path.read_bytes(), path.suffix == ".model")


class Encoder:
    """A tokenizer wrapper that caches the encodings of repeated words.

    Results are exact as long as no token spans a safe boundary, which is checked against a probe text. If the
    check fails, the encoder falls back to encoding whole texts.
    """

    def __init__(self, model: bytes, is_sentencepiece: bool):
        self._is_sentencepiece = is_sentencepiece
        if is_sentencepiece:
            self._library = SentencePieceProcessor(model_proto=model)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(model)
            self._library.no_truncation()
            self._library.no_padding()
        self._token_bytes = None if is_sentencepiece else _token_bytes(self._library)
        self._memo = WordCache(_ENCODE_BYTES)
        probe = self._prepare(pa.array([_PROBE_TEXT, _PROBE_TEXT.strip()]))
        [(_, words)] = word_batches(probe)
        self.cuts_safely = (
            self._encode(words).flatten().equals(self._encode(probe).flatten())
        )

    def batches(
        self, texts: pa.Array, max_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Encode consecutive text spans in batches, yielding each span's row index and token ids."""
        texts = self._prepare(texts)
        if self.cuts_safely:
            for row_indices, words in word_batches(texts, max_bytes):
                yield row_indices, self._memo.apply(self._encode_words, words)
        else:
            for row_slice in byte_slices(texts, _ENCODE_BYTES):
                yield np.arange(row_slice.start, row_slice.stop), self._encode(
                    texts[row_slice]
                )

    def _prepare(self, texts: pa.Array) -> pa.Array:
        """Cast to non-null binary. For SentencePiece, prepend its implicit space so all words are handled uniformly."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        return (
            pc.binary_join_element_wise(b"", texts, b" ")
            if self._is_sentencepiece
            else texts
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. If token byte lengths are known, concatenate the words and split the ids by byte offset.

        Falls back to encoding each word separately if token and word boundaries do not align, e.g. on malformed UTF-8.
        """
        if self._token_bytes is not None:
            token_ids = self._encode(join_words(words, _JOINED_WORDS)).flatten()
            token_offsets = np.append(
                0, np.cumsum(self._token_bytes[token_ids.to_numpy()])
            )
            word_offsets, _ = byte_view(words)
            list_offsets = np.searchsorted(token_offsets, word_offsets)
            if list_offsets[-1] == len(token_ids) and np.array_equal(
                token_offsets[list_offsets], word_offsets
            ):
                return pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), token_ids
                )
        return self._encode(words)

    def _encode(self, spans: pa.Array) -> pa.ListArray:
        strings = [
            raw.decode("utf-8", "replace")
            for raw in spans.to_numpy(zero_copy_only=False)
        ]
        if self._is_sentencepiece:
            token_ids = self._library.encode(
                [string[1:] for string in strings], num_threads=1
            )
        else:
            token_ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return pa.array(token_ids, pa.list_(pa.uint32()))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length per token id of a byte-level BPE, or None if the tokenizer may not preserve bytes."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    preserves_bytes = (
        tokenizer.normalizer is None
        and (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        and (
            isinstance(model, BPE)
            and not model.continuing_subword_prefix
            and not model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and all(char in vocabulary for char in ByteLevel.alphabet())
    )
    if not preserves_bytes:
        return None
    byte_lengths = np.zeros(max([*vocabulary.values(), *added_tokens]) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths
