"""Detect benchmark items that have leaked into documents, verbatim or with minor edits.

An item that allows k edits is split into k + 1 pieces. Each edit affects at most one piece, so any
passage within k edits contains at least one piece unchanged. Pieces are looked up at every word of
every document, and the text around each hit is verified with Myers' bit-parallel algorithm (1999).

An edit inserts, deletes or replaces one word. Case and ASCII punctuation are ignored. Documents
are never shuffled: the benchmark is sent to the executors in groups of bounded size.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from forecourt.llm.arrays import (
    parent_indices,
    find_sorted_matches,
    concat_ranges,
    ngram_hashes,
)
from forecourt.llm.tables import store
from forecourt.llm.texts import (
    Words,
    to_binary_array,
    to_byte_buffers,
    select_id_and_text,
    map_blocks,
)

_LEAKS_SCHEMA = "leaks array<struct<distance: int, item_id: bigint, item_words: int>>"


def substring_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Each column of the distance matrix is stored as two bit vectors, for its +1 and -1 deltas.
    """
    match_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        equal = match_masks.get(symbol, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[list(string.punctuation.encode())] = ord(" ")
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    return Words.of(to_binary_array(byte_map[data], offsets))


class _PieceIndex:
    """Word hashes of the benchmark items, with their pieces indexed by length and hash."""

    def __init__(self, item_ids: list, texts: pa.Array, error_percent: int):
        words = _normalize_words(texts)
        self.item_ids = item_ids
        self.hashes = words.hashes()
        self.offsets = words.offsets
        self.sizes = words.lengths
        self.budgets = self.sizes * error_percent // 100
        piece_counts = np.where(self.sizes > 0, self.budgets + 1, 0)
        items = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        starts = piece_idx * self.sizes[items] // piece_counts[items]
        lengths = (piece_idx + 1) * self.sizes[items] // piece_counts[items] - starts
        self.pieces = {}
        for length in np.unique(lengths).tolist():
            item = items[lengths == length]
            start = starts[lengths == length]
            keys = ngram_hashes(self.hashes, length)[self.offsets[item] + start]
            order = np.argsort(keys)
            self.pieces[length] = keys[order], item[order], start[order]

    def _windows(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield (row, item, start, stop) for the windows around hits, merging any that overlap."""
        hits = [np.empty((3, 0), np.int64)]
        for length, (keys, items, starts) in self.pieces.items():
            positions, first = find_sorted_matches(keys, ngram_hashes(hashes, length))
            n_matches = np.searchsorted(keys, keys[first], side="right") - first
            positions = np.repeat(positions, n_matches)
            piece = concat_ranges(first, n_matches)
            row = np.searchsorted(offsets, positions, side="right") - 1
            hits.append(np.stack([row, items[piece], positions - starts[piece]]))
        hits = np.hstack(hits)
        row, item, origin = hits[:, np.lexsort(hits[::-1])]
        start = np.maximum(origin - self.budgets[item], offsets[row])
        stop = np.minimum(
            origin + self.sizes[item] + self.budgets[item], offsets[row + 1]
        )
        is_boundary = np.ones(len(row) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(row) != 0) | (np.diff(item) != 0) | (start[1:] > stop[:-1])
        )
        for first, end in pairwise(np.flatnonzero(is_boundary)):
            yield row[first], item[first], start[first], stop[end - 1]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, per text, (distance, id, word count) for each item within its edit limit."""
        words = _normalize_words(texts)
        hashes = words.hashes()
        min_distances = [{} for _ in range(len(texts))]
        for row, item, start, stop in self._windows(hashes, words.offsets):
            pattern = self.hashes[self.offsets[item] : self.offsets[item + 1]]
            distance = substring_distance(pattern.tolist(), hashes[start:stop].tolist())
            if distance <= min_distances[row].get(item, self.budgets[item]):
                min_distances[row][item] = distance
        return [
            [
                (distance, self.item_ids[item], self.sizes[item])
                for item, distance in found.items()
            ]
            for found in min_distances
        ]


def _scan_for_leaks(
    texts: DataFrame, items: DataFrame, error_percent: int
) -> DataFrame:
    """Replace each row's `text` with the `leaks` found for one group of benchmark items."""
    table = items.toArrow()
    index = _PieceIndex(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), error_percent
    )
    return map_blocks(
        texts,
        lambda block: [
            *block.drop_columns("text").columns,
            index.search(block["text"]),
        ],
        ", ".join([*map(" ".join, texts.drop("text").dtypes), _LEAKS_SCHEMA]),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 25,
    group_bytes: int = 16 << 20
) -> DataFrame:
    """Return each row's `doc_id` and `leaks` as (distance, item_id, item_words), closest first.

    `benchmark` has `item_id` and `text`. An item has leaked if a passage differs from it by at most
    `error_percent` of its words, rounded down. The corpus is read once per `group_bytes` of items.

    Items without words never match, and duplicate items count once. The output has one row per row
    of `docs`, even if its id is null or duplicated.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts = select_id_and_text(docs)
    items = benchmark.select(col("item_id").cast("bigint"), "text").filter(
        col("text") != ""
    )
    items = items.distinct()
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 16)).first()
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    if n_groups == 1:
        return _scan_for_leaks(texts, items, error_percent).withColumn(
            "leaks", sort_array("leaks")
        )

    indexed = store(texts.withColumn("row", monotonically_increasing_id()), "texts")
    group_col = pmod(xxhash64("item_id", "text"), lit(n_groups))
    scans = [
        store(
            _scan_for_leaks(
                indexed, items.filter(group_col == group_id), error_percent
            ),
            "leaks",
        )
        for group_id in range(n_groups)
    ]
    leaks = sort_array(flatten(collect_list("leaks"))).alias("leaks")
    return (
        reduce(DataFrame.union, scans).groupBy("row", "doc_id").agg(leaks).drop("row")
    )
