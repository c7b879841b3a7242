"""Word shingles and their PartEnum signatures, based on Arasu, Ganti and Kaushik (2006).

Similar sets have similar sizes, so sets are grouped into size bands. Within a band, a Jaccard
similarity threshold implies a Hamming distance (symmetric difference size) of at most k. The
shingle hash space is split into more than k / 2 partitions, so two matching sets differ by at most
one element in some partition. Each partition is split into three parts, and each pair of parts
yields a signature: the hash of the set's elements in those parts. The signature that excludes the
differing part is the same for both sets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    ngram_hashes,
)
from forecourt.llm.texts import Words

_PARTS = 3
# Minimum Hamming distance within a partition when 0, 1, 2 or 3 of its signatures differ.
_DIFFERENCE_LOWER_BOUNDS = np.array([0, 1, 1, 2])
# Extra partitions let a set skip its most frequent signatures, such as empty ones.
_PARTITION_HEADROOM = 1.25


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    A text shorter than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = Words.of(texts)
    lengths = words.lengths
    starts = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    counts = np.where(lengths > 0, np.diff(starts) - shingle_size + 1, 0)
    shingles = mix64(
        ngram_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = np.ones(len(shingles) + 1, bool)
    distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets] = True
    return shingles[distinct_mask[:-1]], lengths_to_offsets(distinct_mask[:-1])[offsets]


def _band_upper_bounds(max_size: int, threshold_pct: int) -> np.ndarray:
    """Return each band's maximum set size. A set's larger matches are in its band or the next."""
    upper_bounds = [1]
    while upper_bounds[-1] < max_size * 100 // threshold_pct:
        upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(threshold_pct, 80))
    return np.array(upper_bounds)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. Each set has one entry per band that could contain a match.

    Entry i belongs to set `sets[i]`, has `lengths[i]` of the `hashes`, and differs from any match
    in that band by at most `allowances[i]` elements.
    """

    sets: np.ndarray
    lengths: np.ndarray
    allowances: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls,
        shingles: np.ndarray,
        offsets: np.ndarray,
        mask: np.ndarray,
        threshold_pct: int,
    ) -> "Signatures":
        """Compute signatures of the non-empty sets in `mask`, for similarity >= `threshold_pct`."""
        sizes = np.diff(offsets)
        max_match_sizes = sizes * 100 // threshold_pct
        upper_bounds = _band_upper_bounds(int(sizes.max(initial=0)), threshold_pct)
        selected = np.flatnonzero(mask & (sizes > 0))
        base_bands = np.searchsorted(upper_bounds, sizes[selected])
        needs_next_band = max_match_sizes[selected] > upper_bounds[base_bands]
        sets = np.r_[selected, selected[needs_next_band]]
        bands = np.r_[base_bands, base_bands[needs_next_band] + 1]

        def get_max_distance(combined_sizes: np.ndarray) -> np.ndarray:
            return combined_sizes * (100 - threshold_pct) // (100 + threshold_pct)

        min_partitions = get_max_distance(2 * upper_bounds[bands]) // 2 + 1
        lengths = _PARTS * np.ceil(min_partitions * _PARTITION_HEADROOM).astype(
            np.int64
        )
        elements = shingles[concat_ranges(offsets[sets], sizes[sets])]
        part_indices = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            lengths, sizes[sets]
        ) >> 31
        part_indices += np.repeat(lengths_to_offsets(lengths)[:-1], sizes[sets])
        part_sums = np.zeros(lengths.sum(), np.uint64)
        np.add.at(part_sums, part_indices, elements)
        partition_sums = sum(part_sums[part::_PARTS] for part in range(_PARTS))
        hashes = (
            np.repeat(partition_sums, _PARTS)
            - part_sums
            + mix64(concat_ranges(bands << 40, lengths))
        )
        max_distances = get_max_distance(
            sizes[sets] + np.minimum(max_match_sizes[sets], upper_bounds[bands])
        )
        return cls(sets, lengths, max_distances, hashes)

    def owners(self) -> np.ndarray:
        """Return the set index for each signature."""
        return np.repeat(self.sets, self.lengths)

    def rarest(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the signatures to probe for matches, using prefix filtering.

        `keys` identify the signatures and `counts` are their corpus frequencies. Two matching sets
        differ on every signature rarer than their rarest shared one. Each entry is therefore
        scanned in ascending frequency order until the distance lower bound implied by the preceding
        signatures exceeds the entry's maximum distance.
        """
        singleton_counts = sum(
            (counts[part::_PARTS] == 1).view(np.int8) for part in range(_PARTS)
        )
        min_distances = list_sums(
            _DIFFERENCE_LOWER_BOUNDS[singleton_counts],
            lengths_to_offsets(self.lengths // _PARTS),
        )
        candidates = np.flatnonzero(min_distances <= self.allowances)
        lengths = self.lengths[candidates]
        indices = concat_ranges(lengths_to_offsets(self.lengths)[candidates], lengths)
        entries = parent_indices(lengths)
        order = np.lexsort((keys[indices], counts[indices], entries))
        bound_increments = np.empty(len(order), np.int64)
        partition_order = np.argsort(order // _PARTS, kind="stable")
        bound_increments[partition_order.reshape(-1, _PARTS)] = np.diff(
            _DIFFERENCE_LOWER_BOUNDS
        )
        prefix_bounds = lengths_to_offsets(bound_increments)
        prefix_bounds = prefix_bounds[:-1] - np.repeat(
            prefix_bounds[lengths_to_offsets(lengths)[:-1]], lengths
        )
        prefix_indices = indices[
            order[prefix_bounds <= self.allowances[candidates][entries]]
        ]
        return prefix_indices[counts[prefix_indices] > 1]
