"""A counting quotient filter, based on Pandey, Bender, Johnson and Patro (2017).

A fingerprint's high bits, its quotient, select a home slot; only the remainder is stored. The
remainders of one quotient form a sorted run, which starts at the home slot or right after the
previous run. Fingerprints are therefore stored in order, so filters of any size can be merged
losslessly like sorted lists.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_HEADER_FORMAT = "<BBI"
_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints.

    `occupied` flags the quotients that have a run, and `run_ends` the last slot of each run. A
    count above one follows its remainder, lowest digit first, in slots flagged by `counters`.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter that fits sorted, distinct fingerprints of 2 to 63 bits."""
        quotient_bits = min(
            max(int(len(counts) / _MAX_LOAD_FACTOR).bit_length(), 1), bits - 1
        )
        remainder_bits = bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        home_slots = fingerprints >> remainder_bits
        n_digits = np.where(counts > 1, -(-np.frexp(counts)[1] // remainder_bits), 0)
        offsets = lengths_to_offsets(n_digits + 1)[:-1]
        positions = offsets + np.maximum.accumulate(home_slots - offsets)

        size = max(1 << quotient_bits, (positions + n_digits + 1).max(initial=0))
        occupied, run_ends, counters = np.zeros((3, size), bool)
        slots = np.zeros(size, np.min_scalar_type(mask))
        occupied[home_slots] = True
        run_ends[(positions + n_digits)[run_offsets(home_slots)[1:] - 1]] = True
        counters[concat_ranges(positions + 1, n_digits)] = True
        slots[positions] = fingerprints & mask
        slots[counters] = (
            np.repeat(counts, n_digits) >> remainder_bits * concat_ranges(0, n_digits)
            & mask
        )
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct fingerprints and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.r_[0, stops][:-1])
        used_slots = concat_ranges(starts, stops - starts)
        values = self.slots[used_slots].astype(np.int64)
        is_digit = self.counters[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        n_digits = np.diff(np.r_[entry_starts, len(used_slots)]) - 1
        shifted_digits = values[is_digit] << self.remainder_bits * concat_ranges(
            0, n_digits
        )
        quotients = np.repeat(home_slots, stops - starts)[entry_starts]
        counts = np.maximum(list_sums(shifted_digits, lengths_to_offsets(n_digits)), 1)
        return quotients << self.remainder_bits | values[entry_starts], counts

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters with the same fingerprint width, summing the counts per fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        runs = run_offsets(fingerprints[order])
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[runs[:-1]]], list_sums(counts[order], runs), bits
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter for a shuffle: a header, the slots and three flag bits per slot."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        return header + self.slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by `to_bytes`."""
        quotient_bits, remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        body = data[struct.calcsize(_HEADER_FORMAT) :]
        slots = np.frombuffer(body, np.min_scalar_type(2**remainder_bits - 1), size)
        packed = np.frombuffer(body, np.uint8, offset=slots.nbytes)
        flags = np.unpackbits(packed, count=3 * size).view(bool).reshape(3, size)
        return cls(quotient_bits, remainder_bits, *flags, slots)
