"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

Every n-gram in the training data is counted, without pruning. The model is a table with one row per
hash range, holding a filter of quantised counts and the exact word counts. A small model is
broadcast. A larger one stays distributed, and lookup keys are shuffled to its partitions. Both
strategies produce the same scores.

Texts are tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending one
end-of-sequence (EOS) token.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    lookup_sorted,
    mix64,
    segment_sums,
)
from grinboard.llm.bloom import LogQuantizer, build_filter, probe_levels
from grinboard.llm.exchange import (
    BLOCK_BYTES,
    sum_by_key,
    prepend_block_id,
    group_into_blocks,
    pack,
    partition_into_packets,
    partition_for_keys,
    unpack,
)
from grinboard.llm.frames import byte_count, estimate_num_partitions, materialize_step
from grinboard.llm.texts import (
    LOWERCASE_WHITESPACE_WORDS,
    TextBatch,
    map_cogroups,
    map_groups,
    map_text_batches,
)
from grinboard.options import require_at_least

BROADCAST_BYTES = 128 << 20

_PIECE_BYTES = 24 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Nearly all words are rare enough for their count to fit in a byte.
_PARTITION_DTYPES = {
    "cells": np.uint64,
    "rare_words": np.uint64,
    "rare_counts": np.uint8,
    "common_words": np.uint64,
    "common_counts": np.int64,
}
_PARTITION_SCHEMA = "part long, tokens long, vocabulary long" + "".join(
    f", {n} binary" for n in _PARTITION_DTYPES
)
_EOS_HASH = GOLDEN_GAMMA
# Unigram keys are odd and higher-order n-gram keys are even.
_TOKEN_BIT = np.uint64(1)
# Higher-order keys keep 48 bits. Even with a trillion n-grams, hash collisions are rarer than Bloom
# filter false positives.
_NGRAM_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty 2002), which requires only counts.

    N-gram counts are smoothed with ``prior_tokens`` pseudo-counts from the next lower order. That
    order also gets a fixed interpolation weight, ``lower_share``, which limits the impact of false
    positives.
    """

    prior_tokens: float = 1000.0
    lower_share: float = 0.2

    def probability(
        self, count: np.ndarray, context_count: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        smoothed = (count + self.prior_tokens * lower) / (
            context_count + self.prior_tokens
        )
        return (1 - self.lower_share) * smoothed + self.lower_share * lower


@dataclass(frozen=True)
class ModelMetadata:
    """Model parameters and statistics that tasks need in addition to the model table."""

    order: int
    base: float
    parts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    table: DataFrame
    shape: ModelMetadata
    size_bytes: int


def train_language_model(
    documents: DataFrame,
    order: int = 2,
    base: float = 2.0,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count the n-grams in ``text`` up to ``order``, and quantise the counts to powers of ``base``.

    A null text is treated as empty and contributes one EOS token. Duplicate rows are all counted.
    """
    require_at_least(1, order=order, block_bytes=block_bytes)
    quantizer = LogQuantizer(base)
    num_partitions = estimate_num_partitions(
        documents, (byte_count() + 1) * order, 3 * block_bytes
    )

    def count_ngrams(texts: TextBatch, _) -> list:
        ngrams = _NgramBatch(texts, order)
        key_indices = np.concatenate(
            [idx[is_valid] for idx, is_valid in zip(ngrams.places, ngrams.whole)]
        )
        counts = np.bincount(key_indices, minlength=len(ngrams.keys)).astype(np.uint32)
        keys = ngrams.keys[counts > 0]
        return partition_into_packets(keys, num_partitions, [keys, counts[counts > 0]])

    schema = "part long, keys binary, counts binary"
    counts_df = map_text_batches(
        documents.select("text"), count_ngrams, schema, block_bytes // 2
    )
    model_df = materialize_step(
        map_groups(
            counts_df.groupBy("part"),
            partial(_build_partition, quantizer),
            _PARTITION_SCHEMA,
        )
    )
    size = sum(F.sum(length(name)) for name in _PARTITION_DTYPES)
    totals = model_df.agg(F.sum("tokens"), F.sum("vocabulary"), size).first()
    num_tokens, vocab_size, size_bytes = (total or 0 for total in totals)
    return LanguageModel(
        model_df,
        ModelMetadata(order, base, num_partitions, num_tokens, vocab_size),
        size_bytes,
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document's full text, returning one row per input row, including duplicates.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability under exact word counts, add-one smoothed) and ``score`` (under the model).
    A null text is treated as empty and has one token. Both scores are 0 if the model was trained on
    no texts. Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces empty
    output.
    """
    documents = documents.select(col("doc_id").cast("long"), "text")
    if model.size_bytes <= broadcast_bytes:
        return _score_by_broadcast(documents, model, smoothing)
    return _score_by_shuffle(documents, model, smoothing, block_bytes)


def _score_by_broadcast(
    documents: DataFrame, model: LanguageModel, smoothing: Smoothing
) -> DataFrame:
    metadata = model.shape
    sc = documents.sparkSession.sparkContext
    # Collect and broadcast the model in chunks so the Python driver never holds all of it at once.
    step = metadata.parts * _PIECE_BYTES // max(model.size_bytes, 1) + 1
    starts = range(0, metadata.parts, step)
    chunk_dfs = (
        model.table.filter(col("part").between(start, start + step - 1))
        for start in starts
    )
    chunks = [
        sc.broadcast(_ModelPartitions(df.toArrow(), metadata.parts)) for df in chunk_dfs
    ]

    def score_batch(texts: TextBatch, rows: pa.RecordBatch) -> list:
        ngrams = _NgramBatch(texts, metadata.order)
        splits = np.searchsorted(
            partition_for_keys(ngrams.keys, metadata.parts), starts[1:]
        )
        lookups = (
            chunk.value.read(keys)
            for chunk, keys in zip(chunks, np.split(ngrams.keys, splits))
        )
        levels, counts = map(np.concatenate, zip(*lookups))
        return [
            rows["doc_id"],
            *_compute_scores(ngrams, levels, counts, metadata, smoothing),
        ]

    return map_text_batches(documents, score_batch, _SCORES_SCHEMA)


def _score_by_shuffle(
    documents: DataFrame, model: LanguageModel, smoothing: Smoothing, block_bytes: int
) -> DataFrame:
    metadata = model.shape
    blocks = group_into_blocks(
        documents, estimate_num_partitions(documents, byte_count() + 1, block_bytes)
    )

    def build_requests(rows: pa.Table) -> list:
        keys = _NgramBatch(TextBatch(rows["text"].to_pylist()), metadata.order).keys
        return prepend_block_id(
            rows, partition_into_packets(keys, metadata.parts, [keys])
        )

    def lookup_keys(requests: pa.Table, partition: pa.Table) -> list:
        keys, offsets = unpack(requests["keys"], np.uint64)
        levels, counts = _ModelPartitions(partition, metadata.parts).read(keys)
        return [
            requests["block"],
            requests["part"],
            pack(levels, offsets),
            pack(counts, offsets),
        ]

    def score_block(rows: pa.Table, responses: pa.Table) -> list:
        ngrams = _NgramBatch(TextBatch(rows["text"].to_pylist()), metadata.order)
        responses = responses.sort_by("part")
        levels, _ = unpack(responses["levels"], np.uint8)
        counts, _ = unpack(responses["counts"], np.int64)
        return [
            rows["doc_id"],
            *_compute_scores(ngrams, levels, counts, metadata, smoothing),
        ]

    requests = map_groups(
        blocks, build_requests, "block long, part long, keys binary"
    ).groupBy("part")
    schema = "block long, part long, levels binary, counts binary"
    responses = map_cogroups(requests, model.table.groupBy("part"), lookup_keys, schema)
    return map_cogroups(blocks, responses.groupBy("block"), score_block, _SCORES_SCHEMA)


class _NgramBatch:
    """The n-grams ending at each token of a batch, for each order.

    ``places`` holds indices into the distinct ``keys``. Each text starts with an EOS token as its
    context, and ``whole`` is false for n-grams that would extend back beyond that token.
    """

    def __init__(self, texts: TextBatch, order: int):
        words = texts.words(LOWERCASE_WHITESPACE_WORDS)
        tokens = np.insert(words.hashes, words.bounds[1:], _EOS_HASH) | _TOKEN_BIT
        self.bounds = sizes_to_offsets(words.counts + 1)
        positions = np.arange(len(tokens)) - np.repeat(
            self.bounds[:-1], words.counts + 1
        )
        self.whole = [
            positions + 1 >= context_length for context_length in range(order)
        ]
        ngrams = [tokens]
        for is_valid in self.whole[1:]:
            ngrams.append(
                (mix64(np.roll(ngrams[-1], 1) * GOLDEN_GAMMA + tokens) & _NGRAM_MASK)
                * is_valid
            )
        self.keys, inverse = distinct(np.concatenate(ngrams))
        self.places = inverse.reshape(order, -1)


class _ModelPartitions:
    """Some or all partitions of a model table, decoded for lookups."""

    def __init__(self, rows: pa.Table, num_partitions: int):
        order = np.argsort(rows["part"].to_numpy())
        rows = pa.concat_tables([rows[:0], *(rows.slice(idx, 1) for idx in order)])
        self.parts = num_partitions
        self.numbers = rows["part"].to_numpy()
        cells, *vocab_columns = (
            unpack(rows[name], dtype) for name, dtype in _PARTITION_DTYPES.items()
        )
        self.cells, self.bounds = cells
        rare_words, rare_counts, common_words, common_counts = (
            values for values, _ in vocab_columns
        )
        self.vocabularies = [(rare_words, rare_counts), (common_words, common_counts)]

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the quantisation level of each key and the exact count of each unigram."""
        levels = np.zeros(len(keys), np.uint8)
        counts = np.zeros(len(keys), np.int64)
        rows = lookup_sorted(
            self.numbers,
            np.arange(len(self.numbers)),
            partition_for_keys(keys, self.parts),
            -1,
        )
        has_partition, rows = rows >= 0, rows[rows >= 0]
        sizes = np.diff(self.bounds)[rows]
        levels[has_partition] = probe_levels(
            self.cells, keys[has_partition], self.bounds[rows], sizes
        )
        unigram_idx = np.flatnonzero(keys & _TOKEN_BIT)
        counts[unigram_idx] = sum(
            lookup_sorted(*vocab, keys[unigram_idx]) for vocab in self.vocabularies
        )
        return levels, counts


def _build_partition(scale: LogQuantizer, received: pa.Table) -> list:
    keys, counts = sum_by_key(
        unpack(received["keys"], np.uint64)[0], unpack(received["counts"], np.uint32)[0]
    )
    cells = build_filter(keys, scale.level(counts))
    is_unigram = keys & _TOKEN_BIT != 0
    words = keys[is_unigram]
    counts = counts[is_unigram]
    is_rare = counts <= np.iinfo(np.uint8).max
    arrays = (
        cells,
        words[is_rare],
        counts[is_rare].astype(np.uint8),
        words[~is_rare],
        counts[~is_rare],
    )
    packed_columns = (pack(array, [0, len(array)]) for array in arrays)
    return [received["part"][:1], [counts.sum()], [len(words)], *packed_columns]


def _compute_scores(
    ngrams: _NgramBatch,
    levels: np.ndarray,
    counts: np.ndarray,
    metadata: ModelMetadata,
    smoothing: Smoothing,
) -> list:
    denominator = metadata.tokens + metadata.vocabulary + 1
    estimates = LogQuantizer(metadata.base).expected_count(levels)
    ngram_counts = estimates[ngrams.places[0]]
    probability = (ngram_counts + 1) / denominator
    for key_indices, is_valid in zip(ngrams.places[1:], ngrams.whole[1:]):
        context_counts = np.roll(ngram_counts, 1) * is_valid
        # Cap each count at those of its prefix and suffix, which suppresses most false positives.
        ngram_counts = np.minimum(
            estimates[key_indices], np.minimum(context_counts, ngram_counts)
        )
        probability = smoothing.probability(ngram_counts, context_counts, probability)
    exact_counts = counts[ngrams.places[0]]
    return [
        np.diff(ngrams.bounds),
        segment_sums(exact_counts > 0, ngrams.bounds),
        segment_sums(np.log10((exact_counts + 1) / denominator), ngrams.bounds),
        segment_sums(np.log10(np.minimum(probability, 1)), ngrams.bounds),
    ]
