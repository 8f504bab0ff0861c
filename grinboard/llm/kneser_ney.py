"""Per-class interpolated Kneser-Ney bigram models with a shared final backoff.

Each class's bigram counts are discounted and interpolated with its continuation counts: the number
of distinct contexts each symbol follows. These are in turn interpolated with the continuation
counts pooled over all classes, so events that are rare in one class use the shared distribution.
"""

import numpy as np

from grinboard.llm.arrays import lookup_sorted

DISCOUNT = 0.75


class ClassBigramModels:
    """Models built from distinct bigrams of ids below ``vocab_size`` and their per-class counts."""

    def __init__(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray,
        vocab_size: int,
    ):
        order = np.argsort(contexts * vocab_size + targets)
        self._symbols = vocab_size
        self._pairs = (contexts * vocab_size + targets)[order]
        self._counts = counts[order]

        def sum_by_symbol(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(keys, column, vocab_size) for column in values.T]
            )

        def smooth_unigrams(continuations: np.ndarray, backoff) -> np.ndarray:
            num_types = np.count_nonzero(continuations, axis=0)
            return _interpolate(
                continuations, continuations.sum(axis=0), num_types, backoff
            )

        pooled = smooth_unigrams(
            np.bincount(targets, minlength=vocab_size)[:, None], 1 / vocab_size
        )
        self._backoff = smooth_unigrams(sum_by_symbol(targets, counts > 0), pooled)
        self._totals = sum_by_symbol(contexts, counts)
        self._kinds = sum_by_symbol(contexts, counts > 0)

    def probabilities(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return P(target | context) for each bigram, with one column per class."""
        counts = lookup_sorted(
            self._pairs, self._counts, contexts * self._symbols + targets
        )
        totals = self._totals[contexts]
        num_types = self._kinds[contexts]
        return _interpolate(counts, totals, num_types, self._backoff[targets])


def _interpolate(
    counts: np.ndarray, totals: np.ndarray, num_types: np.ndarray, backoff
) -> np.ndarray:
    discounted = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * num_types * backoff
    return np.where(totals > 0, discounted / np.maximum(totals, 1), backoff)
