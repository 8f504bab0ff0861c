"""Text quality filtering with heuristic rules and a supervised classifier.

The classifier is a logistic regression on hashed n-grams: word unigrams, word bigrams and UTF-8
byte trigrams. Its margins are calibrated into probabilities on held-out rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    concat_ranges,
    segment_sums,
)
from grinboard.llm.exchange import pack, unpack
from grinboard.llm.logistic import Calibration, fit_logistic
from grinboard.llm.sampling import sample_by_labels
from grinboard.llm.texts import (
    WHITESPACE_WORDS,
    WHITE_SPACE,
    TextBatch,
    WordBatch,
    byte_ngrams,
    map_text_batches,
    with_text_results,
)

SAMPLE_BYTES_PER_CLASS = 2 << 20
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_BUCKET_BITS = 18
_CHAR_NGRAM_SIZE = 3
_FOLDS = 3
_L2_PENALTY = 1e-6
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_score double"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with one coefficient per hash bucket (2 MB for any training set)."""

    coefficients: np.ndarray
    intercept: float
    calibration: Calibration

    def probability(self, texts: TextBatch, words: WordBatch) -> np.ndarray:
        mean_coefficients = (
            segment_sums(self.coefficients[buckets], sizes_to_offsets(counts))
            / np.maximum(counts, 1)
            for buckets, counts in _hash_ngrams(texts, words)
        )
        return self.calibration.probability(sum(mean_coefficients) + self.intercept)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, class_bytes: int = SAMPLE_BYTES_PER_CLASS
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on at most ``class_bytes`` of text per class.

    Fits one regression per fold of a 3-fold split, averages them, and calibrates on the
    out-of-fold margins. Null labels are ignored. If either class is missing, every text gets the
    same score, which is 0.5 when there are no labels at all.
    """
    sample_df = sample_by_labels(documents, labels, "quality", class_bytes)
    schema = "label int, digest long, weight double, buckets binary, values binary"
    features = map_text_batches(sample_df, _build_sparse_features, schema).toArrow()
    features = features.sort_by([("label", "ascending"), ("digest", "ascending")])
    classes = features["label"].to_numpy()
    weights = features["weight"].to_numpy()
    buckets, offsets = unpack(features["buckets"], np.int32)
    values, _ = unpack(features["values"], np.float32)
    row_indices = np.repeat(np.arange(len(features)), np.diff(offsets))

    coefficients = np.zeros(1 << _BUCKET_BITS)
    intercept = 0.0
    margins = np.zeros(len(features))
    for fold in range(_FOLDS if len(set(classes)) == 2 else 0):
        train_mask = np.arange(len(features)) % _FOLDS != fold
        entry_mask = train_mask[row_indices]
        balanced_weights = train_mask / np.bincount(classes)[classes]
        matrix = (
            row_indices[entry_mask],
            buckets[entry_mask].astype(np.int64),
            values[entry_mask],
            len(coefficients),
        )
        fold_coefs, fold_intercept = fit_logistic(
            *matrix, classes, balanced_weights, _L2_PENALTY
        )
        margins[~train_mask] = (
            segment_sums(values * fold_coefs[buckets], offsets)[~train_mask]
            + fold_intercept
        )
        coefficients = coefficients + fold_coefs / _FOLDS
        intercept = intercept + fold_intercept / _FOLDS
    return QualityModel(
        coefficients, intercept, Calibration.fit(margins, classes, weights)
    )


def evaluate_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, computed over the full ``text``, and filter flags to every row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by a repeated 8-gram) and ``quality_score``.
    ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` flags the
    remaining texts whose score is at or above the threshold.

    Null text is treated as empty and therefore fails. Duplicate rows get identical results.
    Existing columns with these names are overwritten and all others pass through. Empty input
    produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    metrics_df = with_text_results(
        documents,
        lambda texts: _compute_metrics(texts, broadcast_model.value),
        _METRICS_SCHEMA,
    )
    fails_rules = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    is_kept = ~fails_rules & (col("quality_score") >= thresholds.min_score)
    return metrics_df.withColumns({"base_failed": fails_rules, "kept": is_kept})


def filter_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    wrapped_df = documents.select("text", struct("*").alias("original"))
    return (
        evaluate_quality(wrapped_df, model, thresholds)
        .filter("kept")
        .select("original.*")
    )


def _compute_metrics(texts: TextBatch, model: QualityModel) -> list:
    words = texts.words(WHITESPACE_WORDS)
    return [
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts.values
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts.values],
        [_count_duplicate_lines(text) for text in texts.values],
        _count_repeated_words(words),
        model.probability(texts, words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts, hashes = words.grams(REPEAT_WINDOW)
    _, ngram_ids = distinct(
        hashes + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA
    )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return segment_sums(newly_covered, np.searchsorted(starts, words.bounds))


def _hash_ngrams(
    texts: TextBatch, words: WordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n-gram type, the hash bucket of every occurrence and the count per text."""
    trigram_counts = np.maximum(texts.sizes - _CHAR_NGRAM_SIZE + 1, 0)
    trigram_hashes = (
        byte_ngrams(texts.data, _CHAR_NGRAM_SIZE)[
            concat_ranges(texts.bounds[:-1], trigram_counts)
        ]
        * GOLDEN_GAMMA
    )
    for hashes, counts in (
        (words.hashes, words.counts),
        (words.grams(2)[1], np.maximum(words.counts - 1, 0)),
        (trigram_hashes, trigram_counts),
    ):
        yield (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), counts


def _build_sparse_features(texts: TextBatch, rows: pa.RecordBatch) -> list:
    """Encode each text as a sparse vector of relative hash bucket frequencies."""
    flat_indices, frequencies = [], []
    for buckets, counts in _hash_ngrams(texts, texts.words(WHITESPACE_WORDS)):
        flat_indices.append(
            np.repeat(np.arange(len(texts)) << _BUCKET_BITS, counts) + buckets
        )
        frequencies.append(np.repeat(1 / np.maximum(counts, 1), counts))
    flat_indices, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    values = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << _BUCKET_BITS)
    buckets = (flat_indices % (1 << _BUCKET_BITS)).astype(np.int32)
    packed = pack(buckets, offsets), pack(values, offsets)
    return [rows["label"], rows["digest"], rows["weight"], *packed]
