"""Small NumPy helpers for the work inside one task."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count].copy()
    for shift in range(1, width):
        grams *= GOLDEN_GAMMA
        grams += hashes[shift : shift + count]
    return mix64(grams)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds; the last bound is their end."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and the place of each given one among them."""
    # Sorting values is several times faster than sorting indices, so the indices ride along in the
    # low bits. What that leaves out of order costs the stable sort next to nothing.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    order = (tagged & low).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    heads = run_start_mask(ordered)
    places = np.empty(len(hashes), np.int64)
    places[order] = np.cumsum(heads) - 1
    return ordered[heads], places


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default=0
) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``, or ``default``."""
    if len(keys) == 0:
        return np.full((len(wanted), *values.shape[1:]), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = values[places]
    found[keys[places] != wanted] = default
    return found
