"""NumPy helpers for hashing and for ragged arrays (many short lists stored in one flat array)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each window of `ngram_size` 64-bit hashes into one, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, ngram_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + count]
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) of chunks whose sizes, excluding the last item, sum to under `limit`."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def find_sorted_matches(
    sorted_hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the hashed `keys` found in `sorted_hashes`, and first-match positions."""
    mask = np.uint64((1 << (16 * len(sorted_hashes)).bit_length()) - 1)
    prefilter = np.zeros(int(mask) + 1, bool)
    prefilter[sorted_hashes & mask] = True
    candidates = np.flatnonzero(prefilter[(keys & mask).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, keys[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]
