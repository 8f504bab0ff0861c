"""The log-frequency Bloom filter of Talbot and Osborne (EMNLP 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until a probe misses. It never underestimates
the level, and overestimates it by d levels with a probability of about ``0.02 ** d``.
"""

import numpy as np

from grinboard.llm.arrays import GOLDEN_GAMMA, mix64

BITS_PER_ENTRY = 10

_BITS_PER_PROBE = 5


class LogQuantizer:
    """Log-scale quantizer: level ``q`` covers counts from ``base ** (q - 1)`` to the next level."""

    def __init__(self, base: float):
        if base < 1.2:
            raise ValueError(
                "the base must be at least 1.2, so that a level fits in a byte"
            )
        powers = base ** np.arange(int(60 / np.log2(base)))
        self._floors = np.unique(np.ceil(powers)).astype(np.int64)
        self._middles = np.append(0, (self._floors[:-1] + self._floors[1:] - 1) / 2)

    def level(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors, counts, "right")

    def expected_count(self, levels: np.ndarray) -> np.ndarray:
        return self._middles.take(levels, mode="clip")


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized to store each key at its level, and return its 64-bit blocks."""
    blocks = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level] + GOLDEN_GAMMA
        levels = levels[levels > level]
        np.bitwise_or.at(blocks, *_cell_and_bits(keys, np.uint64(len(blocks))))
    return blocks


def probe_levels(
    blocks: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its filter, which spans ``sizes`` blocks from ``offsets``."""
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    sizes = sizes.astype(np.uint64)
    while len(active_idx):
        keys = keys + GOLDEN_GAMMA
        block_idx, bitmask = _cell_and_bits(keys, sizes)
        hits = np.flatnonzero(blocks[offsets + block_idx] & bitmask == bitmask)
        active_idx = active_idx[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        sizes = sizes[hits]
        levels[active_idx] += 1
    return levels


def _cell_and_bits(
    entries: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each entry to a single block index and bitmask, so a probe needs one memory read."""
    hashes = mix64(entries)
    block_idx = (hashes >> np.uint64(32)) * sizes >> np.uint64(32)
    bitmask = np.zeros(len(entries), np.uint64)
    for _ in range(_BITS_PER_PROBE):
        bitmask |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return block_idx.view(np.int64), bitmask
