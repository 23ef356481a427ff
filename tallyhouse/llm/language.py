"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own probability for every piece. A text's likelihood under a language is summed over all
possible segmentations, so no language is tied to a segmentation that favours another. An additional uniform
background model represents all languages not seen in training.
"""

from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.llm.batches import (
    BATCH_BYTES,
    WordCache,
    byte_slices,
    cache_per_worker,
    run_starts,
    word_batches,
)
from tallyhouse.llm.lattice import Lattice, Vocabulary

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"
_LATTICE_BYTES = 2**16
_MAX_CACHED_VALUES = 3_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. `log_probs` has one row per piece of `Vocabulary(pieces)` and one column per language."""

    pieces: list[bytes]
    languages: list[str]
    log_probs: np.ndarray


def read_pieces(path: str) -> list[bytes]:
    """Read the subword pieces from a `.tiktoken` rank file."""
    return [b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines()]


def fit_languages(
    labelled: DataFrame,
    pieces: list[bytes],
    sample_bytes: int = 2**20,
    iterations: int = 4,
    smoothing: float = 0.01,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation maximisation, using one task per language.

    Each language is trained on a bounded sample: its distinct texts, untruncated and in hash order, until they
    total `sample_bytes`. A `smoothing` fraction of the probability mass is spread uniformly over all pieces.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows remain, the
    model has no languages. To bound the model size, more than `MAX_LANGUAGES` labels raise `ValueError`.
    """
    get_vocabulary = cache_per_worker(labelled.sparkSession, Vocabulary, pieces)

    def fit(sample: pa.Table) -> pa.Table:
        log_probs = _fit_language(
            get_vocabulary(),
            sample["text"].combine_chunks().sort(),
            iterations,
            smoothing,
        )
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "log_probs": [log_probs.astype(np.float32).tobytes()],
            }
        )

    texts = labelled.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample = _sample_texts(
        texts.filter(col("lang").isNotNull() & col("text").rlike(_LETTER)), sample_bytes
    )
    fitted = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit, "lang string, log_probs binary")
        .collect()
    )
    log_probs = np.array(
        [np.frombuffer(row.log_probs, np.float32) for row in fitted]
    ).T.copy()
    return LanguageModel(pieces, [row.lang for row in fitted], log_probs)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its posterior from 0 to 1.

    The prior is uniform over all languages plus an unknown one, so noise or text in an unseen script gets the
    closest language with a score near 0. Ties are broken alphabetically. No shuffle is required.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has no languages.
    Each row is classified from its text alone. Other columns pass through; existing `lang_pred` and `score`
    columns are overwritten.
    """
    pred_col = unique_column_name(docs, "found")
    scored = docs.withColumn(
        pred_col, _predict_language(docs.sparkSession, model, col(text_col))
    )
    return scored.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Keep the original rows for which `identify_language` predicts a language with a score of at least `min_score`."""
    pred_col = unique_column_name(docs, "found")
    scored = docs.withColumn(
        pred_col, _predict_language(docs.sparkSession, model, col(text_col))
    )
    return scored.filter(
        (col(pred_col).lang_pred != UNDETERMINED) & (col(pred_col).score >= min_score)
    ).drop(pred_col)


def _sample_texts(texts: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample texts per language. A first pass sets a hash threshold so only about twice the sample is shuffled."""
    hashed = texts.withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "n_bytes": octet_length("text")}
    )
    distinct_bytes = avg("n_bytes") * approx_count_distinct("draw")
    threshold = greatest(F.min("draw"), 2 * sample_bytes / distinct_bytes).alias(
        "highest_draw"
    )
    thresholds = (
        hashed.groupBy("lang").agg(threshold).limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    running_bytes = F.sum("n_bytes").over(Window.partitionBy("lang").orderBy("draw"))
    return (
        hashed.join(broadcast(texts.sparkSession.createDataFrame(thresholds)), "lang")
        .filter("draw <= highest_draw")
        .distinct()
        .withColumn("bytes_before", running_bytes - col("n_bytes"))
        .filter(col("bytes_before") < sample_bytes)
        .select("lang", "text")
    )


def _fit_language(
    vocabulary: Vocabulary, texts: pa.Array, iterations: int, smoothing: float
) -> np.ndarray:
    words, counts = (
        pa.concat_arrays([words for _, words in word_batches(texts)])
        .value_counts()
        .flatten()
    )
    word_indices, words = vocabulary.cut_apart(words, _LATTICE_BYTES)
    counts = counts.to_numpy()[word_indices]
    batches = [
        (Lattice(vocabulary, words[batch]), counts[batch])
        for batch in byte_slices(words, _LATTICE_BYTES)
    ]
    uniform = np.full(len(vocabulary.pieces), 1 / len(vocabulary.pieces))
    log_probs = np.log(uniform)
    for _ in range(iterations):
        expected = sum(
            lattice.expected_counts(log_probs, word_counts)
            for lattice, word_counts in batches
        )
        log_probs = np.log(
            (1 - smoothing) * expected / expected.sum() + smoothing * uniform
        )
    return log_probs


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    background_log_probs = np.full_like(
        model.log_probs[:, :1], -np.log(len(model.log_probs))
    )
    get_scorer = cache_per_worker(
        spark,
        TextScorer,
        model.pieces,
        np.hstack([model.log_probs, background_log_probs]),
    )
    labels = [*model.languages, UNDETERMINED]

    @arrow_udf("lang_pred string, score double")
    def likeliest_language(texts: pa.Array) -> pa.Array:
        log_likelihoods = get_scorer().log_likelihoods(texts)
        known_scores = log_likelihoods[:, :-1]
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        posterior = likelihood_ratios[:, :-1].max(axis=1) / likelihood_ratios.sum(
            axis=1
        )
        has_letter = texts.is_valid().to_numpy(zero_copy_only=False)
        predictions = pa.array(labels).take(
            np.where(has_letter, known_scores.argmax(axis=1), len(labels) - 1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(posterior * has_letter)], ["lang_pred", "score"]
        )

    return likeliest_language(when(text.rlike(_LETTER), text))


class TextScorer:
    """Scores texts from cached word scores. Pieces never span words, so a text's likelihood factorises by word."""

    def __init__(self, pieces: list[bytes], log_probs: np.ndarray):
        self._vocabulary = Vocabulary(pieces)
        self._log_probs = log_probs
        self._n_languages = log_probs.shape[1]
        # Each word stores one score per language, so shrink the batches and cache as the language count grows.
        width = max(4, self._n_languages)
        self._batch_bytes = 4 * BATCH_BYTES // width
        self._lattice_bytes = 4 * _LATTICE_BYTES // width
        self._memo = WordCache(self._lattice_bytes, _MAX_CACHED_VALUES // width)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        totals = np.zeros((len(texts), self._n_languages))
        for rows, words in word_batches(texts, self._batch_bytes):
            scores, indices = self._memo.look_up(self._score_words, words)
            by_language = scores.flatten().to_numpy().reshape(len(scores), -1).T
            starts = run_starts(rows)
            totals[rows[starts]] += np.column_stack(
                [np.add.reduceat(values[indices], starts) for values in by_language]
            )
        return totals

    def _score_words(self, words: pa.Array) -> pa.Array:
        word_indices, chunks = self._vocabulary.cut_apart(words, self._lattice_bytes)
        lattices = (
            Lattice(self._vocabulary, chunks[batch])
            for batch in byte_slices(chunks, self._lattice_bytes)
        )
        chunk_scores = np.vstack(
            [lattice.log_likelihoods(self._log_probs) for lattice in lattices]
        )
        scores = np.add.reduceat(chunk_scores, run_starts(word_indices))
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), self._n_languages)
