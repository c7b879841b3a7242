"""Longest common prefix (LCP) arrays from a Burrows-Wheeler transform (BWT), capped at a threshold.

See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from forecourt.llm.arrays import concat_ranges, run_offsets

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT of `data` followed by a sentinel smaller than any byte.

    Suffixes are sorted by prefix doubling; each pass re-sorts only those that are still tied.
    """
    size = len(data) + 1
    symbols = np.zeros(size + _SYMBOLS_PER_KEY, np.uint16)
    symbols[: size - 1] = data.astype(np.uint16) + 1
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | symbols[shift : shift + size]

    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        runs = run_offsets(keys[order])
        sizes = np.diff(runs)
        ranks[reordered] = np.repeat(tied[runs[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes, symbols[:size][suffixes - 1]


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `threshold`.

    Suffixes with a common prefix form a suffix array interval. A backward search step for each BWT
    symbol in that interval gives the intervals of prefixes one symbol longer. In breadth-first
    order, the first interval to end at an index determines its LCP value, so values are found in
    increasing order and the search can stop at the threshold.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    runs = run_offsets(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order[1:]], next_occurrence[order[:-1]] = order[:-1], order[1:]
    prev_occurrence[order[runs[:-1]]], next_occurrence[order[runs[1:] - 1]] = -1, size

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(threshold):
        sizes = stops - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, sizes)]
        # Intervals of equal-length prefixes are disjoint, so sorting aligns their starts and stops.
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp[stops] == threshold
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:-1]


def min_label_per_substring(
    data: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """Return, per position, the minimum label over all occurrences of its next `length` bytes."""
    suffixes, bwt = transform(data)
    starts = np.flatnonzero(compute_lcp_array(bwt, length)[1:] < length)
    min_labels = np.minimum.reduceat(labels[suffixes[1:]], starts)
    result = np.empty_like(labels)
    result[suffixes[1:]] = np.repeat(min_labels, np.diff(starts, append=len(data)))
    return result
