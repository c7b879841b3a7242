"""Remove substrings that already occur in an earlier document.

A corpus is too large to suffix-sort on one machine, so the index is partitioned by content. Each
window of the minimum length has an anchor (minimizer), the smallest hash of its shorter substrings,
so equal windows have equal anchors. Consecutive windows with the same anchor form a segment.

1. Count anchors across the corpus. A segment with a unique anchor contains no duplicates.
2. Shuffle the other segments by anchor, deduplicating identical ones along the way. Segments with a
   hot anchor are split into single windows and partitioned by a hash of their full content.
3. Build a Burrows-Wheeler transform over the segments that share an anchor, and use its common
   prefixes to find the earliest document containing each window.
4. Send the windows found in an earlier document back to their source shard, which removes them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from forecourt.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    chunk_bounds,
    concat_ranges,
    run_offsets,
    mix64,
)
from forecourt.llm.burrows_wheeler import min_label_per_substring
from forecourt.llm.parcels import Outbox, Routing, build_records, unpack, unpack_texts
from forecourt.llm.shards import Shard, ShardedCorpus, lookup_key_counts
from forecourt.llm.texts import to_binary_array, to_byte_buffers

_ANCHOR_BYTES = 24
_HASH_CHUNK_SIZE = 1 << 15
_INDEX_CHUNK_SIZE = 1 << 17
_NO_DOCUMENT = np.iinfo(np.int64).max

# `start` is a byte offset into the document's shard. A segment that is already known to be a
# duplicate is sent with empty text.
_SEGMENT_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("start", "i4"), ("size", "i4")]
)
_SPAN_DTYPE = np.dtype([("start", "i4"), ("size", "i4")])


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of every full window in `data`."""
    width = min(_ANCHOR_BYTES, window)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words64 = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    words64 &= np.uint64(256 ** min(width, 8) - 1)
    words64 *= np.uint64(0x9E3779B97F4A7C15)
    words64 ^= words64 >> np.uint64(32)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for shift in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes += words64[shift : shift + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    covered = 1
    while step := min(covered, window - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_segments(segments: np.ndarray, window: int, max_windows: int) -> np.ndarray:
    """Split segments into chunks of at most `max_windows` windows."""
    n_chunks = (segments["size"] - window) // max_windows + 1
    chunks = segments.take(parent_indices(n_chunks))
    offsets = concat_ranges(0, n_chunks) * max_windows
    chunks["start"] += offsets
    chunks["size"] = np.minimum(chunks["size"] - offsets, window + max_windows - 1)
    return chunks


def _build_segments(shard: Shard, window: int) -> np.ndarray:
    """Return all of a shard's segments, in order. Any two windows of a segment overlap."""
    data, offsets = to_byte_buffers(shard.texts)
    anchor_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        hashes = _compute_anchors(
            data[start : start + _HASH_CHUNK_SIZE + window - 1], window
        )
        run_starts = run_offsets(hashes)[:-1]
        anchor_starts.append(start + run_starts)
        anchors.append(hashes[run_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)
    run_starts = run_offsets(anchors)[:-1]
    anchor_starts = anchor_starts[run_starts]
    anchors = anchors[run_starts]

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(
        np.concatenate([anchor_starts, offsets, start_limits]), kind="stable"
    )
    starts = bounds[:-1][np.diff(bounds) > 0]
    n_windows = np.diff(bounds)[np.diff(bounds) > 0]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_valid = (starts < start_limits[rows]) & shard.has_id[rows]
    starts = starts[is_valid]
    segments = build_records(
        _SEGMENT_DTYPE,
        key=shard.routing.keys(
            anchors[np.searchsorted(anchor_starts, starts, side="right") - 1]
        ),
        doc_id=shard.doc_ids[rows[is_valid]],
        start=starts,
        size=n_windows[is_valid] + window - 1,
    )
    return _split_segments(segments, window, window)


def _segment_texts(segments: np.ndarray, data: np.ndarray) -> pa.Array:
    max_size = segments["size"].max(initial=1)
    padded = np.concatenate([data, np.zeros(max_size, np.uint8)])
    rows = sliding_window_view(padded, max_size)[segments["start"]]
    mask = np.arange(max_size, dtype=np.int32) < segments["size"][:, None]
    return to_binary_array(rows[mask], lengths_to_offsets(segments["size"]))


def _deduplicate_segments(
    segments: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum document id of each, and each segment's text index."""
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, text_ids, segments["doc_id"].copy())
    return encoded.dictionary, min_doc_ids, text_ids


def _send_candidate_segments(
    shard: Shard, replies: pa.Table, window: int, crowd: int
) -> Outbox:
    """Route the segments that may contain duplicates to the shards that index them."""
    data, _ = to_byte_buffers(shard.texts)

    def flag_duplicates(segments: np.ndarray) -> np.ndarray:
        _, min_doc_ids, text_ids = _deduplicate_segments(
            segments, _segment_texts(segments, data)
        )
        return segments["doc_id"] > min_doc_ids[text_ids]

    segments = _build_segments(shard, window)
    counts, _ = lookup_key_counts(replies, segments["key"].copy())
    hot_segments = segments[counts > crowd]
    is_hot_duplicate = flag_duplicates(hot_segments)
    hot_windows = _split_segments(hot_segments[~is_hot_duplicate], window, 1)
    hashes = np.zeros(len(hot_windows), np.uint64)
    for shift, factor in enumerate(mix64(np.arange(window))):
        hashes += data[hot_windows["start"] + shift] * factor
    hot_windows["key"] = shard.routing.keys(hashes)

    candidates = np.concatenate(
        [segments[(counts > 1) & (counts <= crowd)], hot_windows]
    )
    outgoing = np.concatenate([candidates, hot_segments[is_hot_duplicate]])
    is_duplicate = np.concatenate(
        [flag_duplicates(candidates), is_hot_duplicate[is_hot_duplicate]]
    )
    payload_spans = build_records(
        _SPAN_DTYPE,
        start=outgoing["start"],
        size=np.where(is_duplicate, 0, outgoing["size"]),
    )
    receivers = np.where(
        is_duplicate, shard.number, shard.routing.of_keys(outgoing["key"])
    )
    return Outbox(outgoing, receivers, _segment_texts(payload_spans, data))


def _batch_shared_key_groups(
    keys: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of non-empty texts that share a key, in batches that never split a key."""
    order = np.argsort(keys)
    order = order[sizes[order] > 0]
    group_sizes = np.diff(run_offsets(keys[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    group_offsets = run_offsets(keys[order])
    for start, stop in chunk_bounds(
        list_sums(sizes[order], group_offsets), _INDEX_CHUNK_SIZE
    ):
        yield order[group_offsets[start] : group_offsets[stop]]


def _find_duplicate_spans(parcels: pa.Table, routing: Routing, window: int) -> Outbox:
    """Find the spans that occur in an earlier document and route them to their source shards."""
    segments = unpack(parcels, _SEGMENT_DTYPE)
    texts, min_doc_ids, text_ids = _deduplicate_segments(
        segments, unpack_texts(parcels)
    )
    keys = np.empty(len(texts), np.uint64)
    sizes = np.diff(to_byte_buffers(texts)[1])
    keys[text_ids] = segments["key"]

    match_starts, match_ends = np.zeros((2, len(texts)), np.int64)
    for batch in _batch_shared_key_groups(keys, sizes):
        data, offsets = to_byte_buffers(texts.take(batch))
        n_windows = sizes[batch] - window + 1
        starts = concat_ranges(offsets[:-1], n_windows)
        parents = parent_indices(n_windows)
        labels = np.full(len(data), _NO_DOCUMENT)
        labels[starts] = min_doc_ids[batch][parents]
        is_duplicate = (
            min_label_per_substring(data, labels, window)[starts] < labels[starts]
        )
        parents, positions = (
            parents[is_duplicate],
            (starts - offsets[parents])[is_duplicate],
        )
        runs = run_offsets(parents)
        matched = batch[parents[runs[:-1]]]
        match_starts[matched], match_ends[matched] = (
            positions[runs[:-1]],
            positions[runs[1:] - 1] + window,
        )

    is_full_match = (sizes[text_ids] == 0) | (
        segments["doc_id"] > min_doc_ids[text_ids]
    )
    start = np.where(is_full_match, 0, match_starts[text_ids])
    end = np.where(is_full_match, segments["size"], match_ends[text_ids])
    spans = build_records(
        _SPAN_DTYPE, start=segments["start"] + start, size=end - start
    )
    return Outbox(
        spans[end > start], routing.of_documents(segments["doc_id"][end > start])
    )


def _remove_spans(shard: Shard, parcels: pa.Table) -> list:
    """Merge overlapping or adjacent spans and remove them from each document."""
    data, offsets = to_byte_buffers(shard.texts)
    spans = unpack(parcels, _SPAN_DTYPE)
    spans = spans.take(np.argsort(spans["start"]))
    starts = spans["start"]
    max_ends = np.maximum.accumulate(spans["start"] + spans["size"])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (np.diff(rows) > 0)
    starts = starts[is_boundary[:-1]]
    stops = max_ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    runs = np.searchsorted(rows, np.arange(len(offsets)))
    bounds = [starts - offsets[rows], stops - offsets[rows]]
    removed = pa.ListArray.from_arrays(
        runs, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    kept_offsets = offsets - lengths_to_offsets(stops - starts)[runs]
    return [
        shard.id_column(),
        np.diff(offsets),
        removed,
        to_binary_array(kept_bytes, kept_offsets),
    ]


def remove_duplicate_substrings(
    docs: DataFrame, *, min_bytes: int = 50, crowd: int = 20_000
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans as (start, end) and `kept` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of length `min_bytes` that also
    occurs in a document with a smaller id. A span boundary may fall inside a character, so `kept`
    is binary. `crowd` is the skew threshold: an anchor with more segments than this is split, which
    bounds task memory without changing the result.

    Duplicates within a document, or between rows with the same id, are not removed. Rows with a
    null id are excluded from matching and kept intact.
    """
    if min_bytes < 1 or crowd < 1:
        raise ValueError("min_bytes and crowd must be positive")
    corpus = ShardedCorpus(docs)
    routing = corpus.routing
    key_counts = corpus.tally(
        lambda shard: (_build_segments(shard, min_bytes)["key"].copy(), None)
    )
    segments = corpus.respond(
        key_counts,
        lambda shard, replies: _send_candidate_segments(
            shard, replies, min_bytes, crowd
        ),
    )
    spans = corpus.relay(
        segments, lambda parcels: _find_duplicate_spans(parcels, routing, min_bytes)
    )
    removed_ddl = "removed array<struct<start: bigint, end: bigint>>"
    return corpus.receive(
        spans,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, {removed_ddl}, kept binary",
    )
