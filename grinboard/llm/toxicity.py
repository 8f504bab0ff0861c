"""Toxicity scoring with two Kneser-Ney language models, for toxic and non-toxic text.

A text's margin is its per-word log-likelihood ratio under the two models. Margins are calibrated
into probabilities on held-out texts.

Most words are used alike in both classes, and estimating them separately would only add noise. The
vocabulary therefore contains only *discriminative* features: those several times more frequent in
toxic texts, by a statistically significant amount. A word backs off from the bigram it ends to its
unigram, then to progressively shorter stems, and finally to the out-of-vocabulary (OOV) symbol.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lookup_sorted,
    mix64,
    run_start_mask,
    segment_sums,
)
from grinboard.llm.exchange import partition_into_packets, unpack
from grinboard.llm.frames import word_count
from grinboard.llm.kneser_ney import ClassBigramModels
from grinboard.llm.logistic import Calibration
from grinboard.llm.sampling import sample_by_labels
from grinboard.llm.texts import (
    ALPHANUMERIC_WORDS,
    TextBatch,
    WordBatch,
    hash_spans,
    map_groups,
    map_text_batches,
    with_text_results,
)

SAMPLE_BYTES_PER_CLASS = 8 << 20

# Added to each text's word count, so that one ambiguous word cannot dominate a very short text.
_PRIOR_WORDS = 30
# Margins grow only logarithmically beyond this; otherwise outliers would flatten the calibration.
_MARGIN_UNIT = 0.03
_STEM_BYTES = (4, 5, 7)
_MIN_TOXIC_RATE_RATIO = 4
_FOLDS = 4
_NUM_PARTITIONS = 16
_OOV_SYMBOL = 0
_PREFILTER_SHIFT = np.uint64(44)


class _Vocabulary:
    """The sorted hashes of the selected features. Their symbol ids start at 1."""

    def __init__(self, feature_hashes: np.ndarray):
        self.expressions = np.sort(feature_hashes)
        self._sieve = np.zeros(1 << 64 - int(_PREFILTER_SHIFT), bool)
        self._sieve[feature_hashes >> _PREFILTER_SHIFT] = True

    def bigrams(
        self, words: WordBatch, features: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each word."""
        symbols = np.full(len(words.starts), _OOV_SYMBOL)
        symbol_ids = np.arange(1, len(self.expressions) + 1)
        for hashes in features:
            candidates = np.flatnonzero(
                self._sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
            )
            matches = lookup_sorted(
                self.expressions, symbol_ids, hashes[candidates], _OOV_SYMBOL
            )
            symbols[candidates[matches != _OOV_SYMBOL]] = matches[
                matches != _OOV_SYMBOL
            ]
        return (
            np.where(run_start_mask(words.owners), _OOV_SYMBOL, np.roll(symbols, 1)),
            symbols,
        )


@dataclass(frozen=True)
class _LikelihoodRatioModel:
    vocabulary: _Vocabulary
    models: ClassBigramModels

    def margins(self, words: WordBatch, features: list[np.ndarray]) -> np.ndarray:
        contexts, symbols = self.vocabulary.bigrams(words, features)
        # Most bigrams are (OOV, OOV), so prepend that bigram to the rest and look it up only once.
        in_vocab = np.flatnonzero(contexts + symbols)
        bigrams = (
            np.append(_OOV_SYMBOL, values[in_vocab]) for values in (contexts, symbols)
        )
        non_toxic_logp, toxic_logp = np.log(self.models.probabilities(*bigrams)).T
        log_ratios = np.full(len(symbols), toxic_logp[0] - non_toxic_logp[0])
        log_ratios[in_vocab] = (toxic_logp - non_toxic_logp)[1:]
        mean_log_ratios = segment_sums(log_ratios, words.bounds) / (
            words.counts + _PRIOR_WORDS
        )
        return np.arcsinh(mean_log_ratios / _MARGIN_UNIT)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. Its size is bounded by one bigram per sampled word."""

    contrast: _LikelihoodRatioModel
    calibration: Calibration

    def probability(self, texts: TextBatch) -> np.ndarray:
        words = texts.words(ALPHANUMERIC_WORDS)
        return self.calibration.probability(
            self.contrast.margins(words, _extract_word_features(words))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Train a classifier for ``labels.toxic``, sampling at most ``bytes_per_class`` of each class.

    The final model is trained on the full sample and calibrated on out-of-fold margins from 4-fold
    cross-validation. Null labels are ignored. Unless both classes are present, every text gets the
    same score, which is 0.5 if there are no labels at all.
    """
    sample = sample_by_labels(documents, labels, "toxic", bytes_per_class)
    sample = sample.withColumn("fold", pmod("digest", lit(_FOLDS)))
    *fold_models, full_model = _train_likelihood_ratio_models(
        sample, _build_vocabularies(sample)
    )

    def score_out_of_fold(texts: TextBatch, rows: pa.RecordBatch) -> list:
        words = texts.words(ALPHANUMERIC_WORDS)
        features = _extract_word_features(words)
        margins = [model.margins(words, features) for model in fold_models]
        return [
            np.choose(rows["fold"].to_numpy(), margins),
            rows["label"],
            rows["weight"],
        ]

    margins_df = map_text_batches(
        sample, score_out_of_fold, "margin double, label int, weight double"
    )
    sorted_margins = margins_df.toArrow().sort_by(
        [("label", "ascending"), ("margin", "ascending")]
    )
    return ToxicityModel(
        full_model, Calibration.fit(*(column.to_numpy() for column in sorted_margins))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, and a ``predicted`` label.

    ``predicted`` is 1 if ``score >= threshold`` and 0 otherwise. A null or empty text provides no
    evidence and is scored with a margin of 0. Duplicate rows get the same score. Existing ``score``
    and ``predicted`` columns are replaced and all others pass through. Empty input produces empty
    output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = with_text_results(
        documents,
        lambda texts: [broadcast_model.value.probability(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_word_features(words: WordBatch) -> list[np.ndarray]:
    """Return each word's stem, unigram and bigram hashes, from least to most specific."""
    stems = [
        hash_spans(
            words.data, words.starts, np.minimum(words.starts + size, words.ends)
        )
        + np.uint64(size)
        for size in _STEM_BYTES
    ]
    previous_hashes = np.roll(words.hashes, 1) * ~run_start_mask(words.owners)
    return [*stems, words.hashes, mix64(previous_hashes * GOLDEN_GAMMA + words.hashes)]


def _build_vocabularies(sample: DataFrame) -> list[_Vocabulary]:
    """Build a vocabulary with each fold held out, followed by one for the full sample."""
    word_counts = np.zeros((_FOLDS, 2))
    for fold, label, count in (
        sample.groupBy("fold", "label").agg(F.sum(word_count())).collect()
    ):
        word_counts[fold, label] = count
    occurrences = map_text_batches(
        sample, _emit_feature_occurrences, "part long, keys binary, cells binary"
    )
    selected = map_groups(
        occurrences.groupBy("part"),
        partial(_select_features, word_counts),
        "view int, expression long",
    ).toArrow()
    splits = selected["view"].to_numpy()
    hashes = selected["expression"].to_numpy()
    return [
        _Vocabulary(hashes[splits == split].view(np.uint64))
        for split in range(_FOLDS + 1)
    ]


def _emit_feature_occurrences(texts: TextBatch, rows: pa.RecordBatch) -> list:
    """Emit each text's feature hashes, tagged with its (fold, label) stratum.

    Unigrams and bigrams count once per text; a stem counts once per distinct word that has it.
    """
    words = texts.words(ALPHANUMERIC_WORDS)
    *word_features, bigrams = _extract_word_features(words)

    def find_distinct_per_text(hashes: np.ndarray) -> np.ndarray:
        return np.unique(
            hashes + words.owners.view(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]

    word_indices = find_distinct_per_text(words.hashes)
    bigram_indices = find_distinct_per_text(bigrams)
    keys = np.concatenate(
        [*(hashes[word_indices] for hashes in word_features), bigrams[bigram_indices]]
    )
    text_indices = words.owners[
        np.concatenate([*[word_indices] * len(word_features), bigram_indices])
    ]
    strata = (rows["fold"].to_numpy() * 2 + rows["label"].to_numpy()).astype(np.uint8)
    order = np.argsort(keys)
    return partition_into_packets(
        keys[order], _NUM_PARTITIONS, [keys[order], strata[text_indices[order]]]
    )


def _select_features(words: np.ndarray, received: pa.Table) -> list:
    keys, key_indices = distinct(unpack(received["keys"], np.uint64)[0])
    is_repeated = np.bincount(key_indices) > 1
    bins = (np.cumsum(is_repeated) - 1)[key_indices] * words.size + unpack(
        received["cells"], np.uint8
    )[0]
    counts = np.bincount(
        bins[is_repeated[key_indices]], minlength=is_repeated.sum() * words.size
    )
    counts = counts.reshape(-1, _FOLDS, 2)
    train_masks = [np.arange(_FOLDS) != split for split in range(_FOLDS + 1)]
    splits, feature_indices = np.nonzero(
        [
            _is_toxic_feature(counts[:, mask].sum(axis=1), words[mask].sum(axis=0))
            for mask in train_masks
        ]
    )
    return [splits, keys[is_repeated][feature_indices].view(np.int64)]


def _is_toxic_feature(feature_counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return whether each feature has a much higher rate in toxic texts and passes a BIC test."""

    def log_likelihood(counts: np.ndarray, exposure) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1) / np.maximum(exposure, 1))

    pooled = log_likelihood(feature_counts.sum(axis=1), words.sum())
    gain = log_likelihood(feature_counts, words).sum(axis=1) - pooled
    exceeds_rate_ratio = (
        feature_counts[:, 1] * words[0]
        > _MIN_TOXIC_RATE_RATIO * feature_counts[:, 0] * words[1]
    )
    return exceeds_rate_ratio & (gain > math.log(words.sum() + 1) / 2)


def _train_likelihood_ratio_models(
    sample: DataFrame, vocabularies: list[_Vocabulary]
) -> list[_LikelihoodRatioModel]:
    """Train one model per vocabulary, on the same split that the vocabulary was built from."""

    def count_bigrams(texts: TextBatch, rows: pa.RecordBatch) -> list:
        words = texts.words(ALPHANUMERIC_WORDS)
        features = _extract_word_features(words)
        results = []
        folds, labels = (
            rows[name].to_numpy()[words.owners] for name in ("fold", "label")
        )
        for split, vocabulary in enumerate(vocabularies):
            shape = (len(vocabulary.expressions) + 1,) * 2 + (2,)
            flat_indices = np.ravel_multi_index(
                (*vocabulary.bigrams(words, features), labels), shape
            )
            flat_indices, counts = np.unique(
                flat_indices[folds != split], return_counts=True
            )
            results.append(
                [
                    np.full(len(flat_indices), split),
                    *np.unravel_index(flat_indices, shape),
                    counts,
                ]
            )
        return list(np.concatenate(results, axis=1))

    schema_ddl = "view int, context long, symbol long, label int, count long"
    table = (
        map_text_batches(sample, count_bigrams, schema_ddl)
        .groupBy("view", "context", "symbol")
        .agg(
            *(F.sum(when(col("label") == k, col("count")).otherwise(0)) for k in (0, 1))
        )
        .toArrow()
    )
    rows = np.column_stack([column.to_numpy() for column in table])
    ratio_models = []
    for split, vocabulary in enumerate(vocabularies):
        split_rows = rows[rows[:, 0] == split]
        class_models = ClassBigramModels(
            split_rows[:, 1],
            split_rows[:, 2],
            split_rows[:, 3:],
            len(vocabulary.expressions) + 1,
        )
        ratio_models.append(_LikelihoodRatioModel(vocabulary, class_models))
    return ratio_models
