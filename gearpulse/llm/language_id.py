"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte
n-grams separates the languages with that bit set from the rest. The predicted language is the one
whose codeword is nearest to the predicted bits. Decoding is loss-weighted (Escalera et al., 2010):
each bit is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED, random_uniform
from gearpulse.llm.columns import extract_struct_fields, pack, unpack
from gearpulse.llm.execution import ScratchSpace, set_default_arrow_batch_size

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 4000

# These limits cap a model at 80 classifiers with 2**17 weights each, a 42 MB broadcast.
MAX_LANGUAGES = 256
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS

# Byte mask and odd hash multiplier for each n-gram length from two to four.
NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256))
CHUNK_BYTES = 2**14

# Probability mass spread uniformly across buckets to account for unseen n-grams.
SMOOTHING = 0.05

# Pseudo-count of zero-weight n-grams added to each text, which lowers confidence for short texts.
NEUTRAL_NGRAMS = 30

# Target per-bit log-odds for a typical text, and the rate at which the score decays with distance.
TYPICAL_LOG_ODDS = 4.0
SCORE_SHARPNESS = 16.0


class LanguageModel(NamedTuple):
    """Codewords (+1/-1), per-bit n-gram weights and per-language decoding weights (``trust``)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    The classifiers are fitted on about ``rows_per_language`` full texts per language, sampled by a
    hash of the text and deduplicated. Rows with a null language or no letters are ignored; if no
    rows remain, the model has no languages.
    """
    spark = labelled.sparkSession
    set_default_arrow_batch_size(spark)
    with ScratchSpace(spark) as scratch:
        sample = scratch.store(_sample_per_language(labelled, rows_per_language, seed))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        codewords = make_codewords(len(languages), seed)
        if not languages:
            return LanguageModel(
                [], codewords, np.zeros((BUCKETS, 1), np.float32), codewords
            )
        label_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        train_df = sample.select(label_index.alias("language"), "text")
        weights = _compute_bit_weights(
            _count_ngrams(train_df, len(languages)), codewords
        )
        accuracy, margin = _evaluate_bit_classifiers(train_df, weights, codewords)
    weights *= TYPICAL_LOG_ODDS / np.maximum(np.median(margin, axis=0), 1e-3)
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_gap: float = 0.05,
    max_distance: float = 0.4,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, using only each row's full text.

    Distances range from 0 to 1 and equal 0.5 when no bit is informative. A text is ambiguous if the
    distances to its two nearest codewords differ by less than ``min_gap``, or if the smallest
    distance exceeds ``max_distance``. Ties resolve to the language that sorts first.

    Null texts and texts without letters are labelled ``und`` and ambiguous with score 0, as are all
    texts if the model has no languages. Rows of any length are scored independently, so duplicates
    get the same prediction. Empty input returns an empty result.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            LanguageModel(*broadcast_model.value), texts, min_gap, max_distance
        )

    predicted = pack(docs, predict(_readable_text()).alias("prediction"))
    return unpack(
        predicted,
        **extract_struct_fields("prediction", "lang_pred", "score", "ambiguous"),
    )


def filter_identified_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows whose language is undetermined or ambiguous, and leave the others unchanged."""
    return unpack(
        identify_languages(pack(docs, F.col("text")), model).filter("NOT ambiguous")
    )


def make_codewords(n_languages: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Return an exhaustive code for up to seven languages, or else the best of 200 random codes."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= 7:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(codes, key=lambda code: np.triu(code @ code.T, 1).max())


def codeword_distances(
    log_odds: np.ndarray, codewords: np.ndarray, decoding_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted probability of a bit mismatch for each text and language."""
    return (1 - np.tanh(log_odds / 2) @ (codewords * decoding_weights).T) / 2


def _readable_text() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))


def _sample_per_language(
    labelled: DataFrame, rows_per_language: int, seed: int
) -> DataFrame:
    df = labelled.select(F.col("lang").cast("string"), "text").dropna(subset="lang")
    counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    fractions = (
        F.when(F.col("lang") == lang, rows_per_language / count)
        for lang, count in counts
    )
    sample = df.filter(
        random_uniform(["text"], "language", seed) < F.coalesce(*fractions, F.lit(0.0))
    )
    return sample.withColumn("text", _readable_text()).dropna().distinct()


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams of the text's lowercased letters, in chunks."""
    letters = b" %b   " % b" ".join(
        text.lower().encode().translate(LETTERS_ONLY).split()
    )
    four_grams = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    for start in range(0, len(four_grams), CHUNK_BYTES):
        ngrams = four_grams[start : start + CHUNK_BYTES].copy() & NGRAM_MASKS
        yield (ngrams * NGRAM_MULTIPLIERS >> 32 - BUCKET_BITS).ravel()


def _count_ngrams(train_df: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_languages, BUCKETS), np.int64)
        for batch in batches:
            for language, text in zip(*batch.to_pydict().values()):
                for buckets in _ngram_buckets(text):
                    np.add.at(counts[language], buckets, 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})

    totals = (
        train_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((n_languages, BUCKETS), np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return the log ratio of mean n-gram probabilities between each bit's +1 and -1 languages."""
    ngram_probs = counts / counts.sum(axis=1, keepdims=True)

    def class_log_probs(class_mask: np.ndarray) -> np.ndarray:
        language_weights = (class_mask / np.maximum(class_mask.sum(axis=0), 1)).astype(
            np.float32
        )
        return np.log(
            ngram_probs.T @ language_weights + np.float32(SMOOTHING / BUCKETS)
        )

    return class_log_probs(codewords > 0) - class_log_probs(codewords < 0)


def _compute_margins(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight for each text and bit."""
    margins = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(len(NGRAM_MASKS) * CHUNK_BYTES, np.float32)
    for margin, text in zip(margins, texts):
        n_ngrams = NEUTRAL_NGRAMS
        for buckets in _ngram_buckets(text):
            margin += ones[: len(buckets)] @ weights.take(buckets, axis=0)
            n_ngrams += len(buckets)
        margin /= n_ngrams
    return margins


def _evaluate_bit_classifiers(
    train_df: DataFrame, weights: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed accuracy and mean absolute margin for each language and bit."""
    broadcast_weights = train_df.sparkSession.sparkContext.broadcast(weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            margins = (
                _compute_margins(batch["text"].to_pylist(), broadcast_weights.value)
                * codewords[languages]
            )
            flat_indices = np.arange(codewords.size).reshape(codewords.shape)[languages]
            yield pa.record_batch(
                {"cell": flat_indices.ravel(), "margin": margins.ravel()}
            )

    metrics = (
        train_df.mapInArrow(score_partition, "cell long, margin double")
        .groupBy("cell")
        .agg(
            (F.count_if(F.col("margin") > 0) + 1) / (F.count("*") + 2),
            F.avg(F.abs("margin")),
        )
        .toArrow()
        .sort_by("cell")
    )
    return tuple(
        column.to_numpy().reshape(codewords.shape) for column in metrics.columns[1:]
    )


def _predict_languages(
    model: LanguageModel, texts: pa.Array, min_gap: float, max_distance: float
) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    ambiguous = np.ones(len(texts), bool)
    if model.languages:
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        log_odds = _compute_margins(texts.drop_null().to_pylist(), model.weights)
        distances = codeword_distances(log_odds, model.codewords, model.trust)
        gaps = distances - distances.min(axis=1, keepdims=True)
        labels[is_valid] = np.array(model.languages, object)[distances.argmin(axis=1)]
        scores[is_valid] = 1 / np.exp(-SCORE_SHARPNESS * gaps).sum(axis=1)
        is_near_tie = (gaps < min_gap).sum(axis=1) > 1
        ambiguous[is_valid] = is_near_tie | (distances.min(axis=1) > max_distance)
    columns = [pa.array(labels, pa.string()), scores.round(6), ambiguous]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])
