"""Word shingle sets and the Jaccard distance between them."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from grinboard.llm.arrays import (
    sizes_to_offsets,
    distinct,
    ngram_hashes,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from grinboard.llm.texts import LOWERCASE_WHITESPACE_WORDS, TextBatch
from grinboard.options import require_at_least


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: Jaccard similarity >= ``threshold`` on shingles of ``words`` words."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        require_at_least(1, words=self.words)
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def radius(self) -> float:
        """Maximum Jaccard distance of a match, padded so derived bounds are never too tight."""
        return 1 - self.threshold + 1e-6

    def least_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for a match per union size, in exact arithmetic."""
        numerator, denominator = self._ratio
        return -(-union_sizes * numerator // denominator)

    def novelty(self, unique_counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the fraction of a match's allowed difference taken up by a set's unique shingles.

        No other set contains those shingles, so the values for two matching sets sum to at most 1.
        """
        return (
            unique_counts
            / np.maximum(sizes - unique_counts, 1)
            * (self.threshold / self.radius)
        )


class ShingleSets:
    """Shingle sets of a batch. Set ``i`` is ``members[bounds[i]:bounds[i + 1]]``, indexing ``keys``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words has a single shingle of all its words, and a text with no words has none.
    """

    def __init__(self, texts: TextBatch, width: int):
        words = texts.words(LOWERCASE_WHITESPACE_WORDS)
        starts, full_width_hashes = words.grams(width)
        text_indices = [words.owners[starts]]
        hashes = [full_width_hashes]
        for n_words in range(1, width):
            short_indices = np.flatnonzero(words.counts == n_words)
            word_hashes = words.hashes[
                concat_ranges(words.bounds[short_indices], words.counts[short_indices])
            ]
            text_indices.append(short_indices)
            hashes.append(ngram_hashes(word_hashes, n_words)[::n_words])
        self.keys, key_indices = distinct(np.concatenate(hashes))
        entries = np.sort(np.concatenate(text_indices) << 32 | key_indices)
        entries = entries[run_start_mask(entries)]
        self.members = entries & 0xFFFFFFFF
        self.bounds = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
        self.sizes = np.diff(self.bounds)
        self._marks = np.zeros(len(self.keys), bool)

    def compare(
        self, pivots: np.ndarray, candidates: np.ndarray, similarity: JaccardSimilarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a match mask, with pivots as rows, candidates as columns."""
        sizes = self.sizes[candidates]
        members = self.members[concat_ranges(self.bounds[candidates], sizes)]
        offsets = sizes_to_offsets(sizes)
        intersection_sizes = np.empty((len(pivots), len(candidates)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_members = self.members[self.bounds[pivot] : self.bounds[pivot + 1]]
            self._marks[pivot_members] = True
            intersection_sizes[row] = segment_sums(self._marks[members], offsets)
            self._marks[pivot_members] = False
        union_sizes = self.sizes[pivots, None] + sizes - intersection_sizes
        return (
            1 - intersection_sizes / union_sizes,
            intersection_sizes >= similarity.least_overlap(union_sizes),
        )
