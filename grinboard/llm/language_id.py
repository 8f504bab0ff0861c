"""Identify languages using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are bit-sliced: each slot holds one bit per language. ANDing an n-gram's slots therefore gives a
bitmask of the languages that contain it. Hits are counted per language and corrected for each
filter's false positive rate, and the language with the highest count is predicted.

N-grams are extracted from the UTF-8 bytes of the words, with A-Z lowercased and single spaces
around each word. Digits and ASCII punctuation are treated only as word delimiters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, when

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from grinboard.llm.sampling import sample_by_column
from grinboard.llm.texts import (
    TextBatch,
    byte_ngrams,
    map_text_batches,
    with_text_results,
    build_translation_table,
)
from grinboard.workspace import materialize

UNDETERMINED = "und"
SAMPLE_BYTES_PER_LANGUAGE = 2 << 20
MAX_FILTER_BYTES = 128 << 20

_GRAM_BYTES = (3, 5)
_NGRAM_BYTES = 2
_LETTER_WORDS = build_translation_table(
    (code for code in range(128) if not chr(code).isalpha()), True
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, ordered from most to least frequent language.

    Language ``i`` is bit ``i % 8`` in row ``i // 8`` of ``slots``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: TextBatch) -> np.ndarray:
        """Estimate the fraction of n-grams that match, for each language and text."""
        hits = np.zeros((len(self.languages), len(texts)))
        total = np.zeros(len(texts))
        for hashes, counts in _hash_ngrams(texts):
            probes, offsets = _probe_slots(
                hashes, self.slots.shape[1]
            ), sizes_to_offsets(counts)
            for lang_id in range(len(self.languages)):
                if lang_id % 8 == 0:
                    masks = np.bitwise_and.reduce(
                        [self.slots[lang_id // 8][idx] for idx in probes]
                    )
                hits[lang_id] += segment_sums(masks & (1 << lang_id % 8) != 0, offsets)
            total += counts
        fp_rates = self.false_positive_rates[:, None]
        return (hits - fp_rates * total) / np.maximum((1 - fp_rates) * total, 1e-9)


def train_language_filters(
    documents: DataFrame,
    bytes_per_language: int = SAMPLE_BYTES_PER_LANGUAGE,
    min_frequency_ratio: float = 0.3,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Train on a sample of up to ``bytes_per_language`` of ``text`` for each non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency_ratio`` times its maximum over all languages. This keeps quotations and
    mislabelled documents from polluting the filters.

    Raises ``ValueError`` if the filters, with ``2 ** slot_bits`` slots each, would be too large to
    broadcast. The default supports up to 1,024 languages.
    """
    slots = 1 << slot_bits
    documents = documents.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    max_languages = MAX_FILTER_BYTES // slots * 8
    ranked_df = documents.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(row.lang for row in ranked_df.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"filters of {slots} slots can hold at most {max_languages} languages"
        )

    sample_df = sample_by_column(documents, "lang", bytes_per_language)
    schema = "language int, gram long, count long, slots array<long>"
    batch_counts_df = map_text_batches(
        sample_df, partial(_count_ngrams, languages, slots), schema, 4 << 20
    )
    counts_df = materialize(
        batch_counts_df.groupBy("language", "gram", "slots").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    bits = (
        counts_df.join(broadcast(totals_df), "language")
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= min_frequency_ratio * col("highest"))
        .select("language", explode("slots").alias("slot"))
        .groupBy(expr("language DIV 8").alias("row"), expr("slot DIV 8").alias("cell"))
        .agg(
            expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8)))").alias(
                "bits"
            )
        )
        .toArrow()
    )
    cells = np.zeros((-(-len(languages) // 8), slots // 8), "<i8")
    cells[bits["row"].to_numpy(), bits["cell"].to_numpy()] = bits["bits"].to_numpy()
    bit_slices = cells.view(np.uint8)
    fill_ratios = [
        (bit_slices[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))
    ]
    return LanguageFilters(languages, bit_slices, np.array(fill_ratios) ** _NGRAM_BYTES)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` in [0, 1] for each full ``text``.

    The score is the fraction of the text's n-grams that are characteristic of that language. Ties
    are broken by most training documents, then by name. The result is ``und`` with a score of 0 if
    the text is null or has no letters, or if the filters contain no languages. Duplicate rows get
    the same prediction. Existing columns with either output name are replaced; all others pass
    through. Empty input produces empty output.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: TextBatch) -> list:
        if not broadcast_filters.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        scores = broadcast_filters.value.shares(texts)
        return [
            pa.array(broadcast_filters.value.languages).take(scores.argmax(0)),
            scores.max(0).clip(0, 1),
        ]

    has_letter = col("text").rlike(r"\p{L}")
    return with_text_results(
        documents, predict, "lang_pred string, score double"
    ).withColumns(
        {
            "lang_pred": when(has_letter, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter, col("score")).otherwise(0.0),
        }
    )


def _hash_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the batch's n-gram hashes and the n-gram count per text."""
    padded = TextBatch(
        [
            b" ".join([b"", *t.translate(_LETTER_WORDS).split(), b""])
            for t in texts.values
        ]
    )
    for width in _GRAM_BYTES:
        counts = np.maximum(padded.sizes - width + 1, 0)
        in_bounds = np.ones(padded.bounds[-1], bool)
        in_bounds[
            concat_ranges(padded.bounds[:-1] + counts, padded.sizes + 1 - counts)
        ] = False
        yield byte_ngrams(padded.data, width)[in_bounds] * GOLDEN_GAMMA, counts


def _probe_slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """Derive each probe's slot indices from successive hash bits, most significant first."""
    bits = slots.bit_length() - 1
    signed = hashes.view(np.int64)
    return [
        (signed >> 64 - probe * bits) & (slots - 1)
        for probe in range(1, _NGRAM_BYTES + 1)
    ]


def _count_ngrams(
    languages: tuple[str, ...], slots: int, texts: TextBatch, rows: pa.RecordBatch
) -> list:
    texts_by_language: dict[int, list[bytes]] = {}
    for label, text in zip(rows["label"].to_pylist(), texts.values):
        texts_by_language.setdefault(languages.index(label), []).append(text)
    ngram_counts = [
        np.unique(
            np.concatenate(
                [hashes for hashes, _ in _hash_ngrams(TextBatch(lang_texts))]
            ),
            return_counts=True,
        )
        for lang_texts in texts_by_language.values()
    ]
    hashes, counts = (np.concatenate(arrays) for arrays in zip(*ngram_counts))
    lang_ids = np.repeat(
        list(texts_by_language), [len(lang_hashes) for lang_hashes, _ in ngram_counts]
    )
    probes = np.column_stack(_probe_slots(hashes, slots)).ravel()
    slot_lists = pa.ListArray.from_arrays(
        np.arange(len(hashes) + 1) * _NGRAM_BYTES, probes
    )
    return [lang_ids, hashes.view(np.int64), counts, slot_lists]
