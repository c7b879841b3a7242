"""Test the Burrows-Wheeler transform and substring deduplication against brute-force results."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.burrows_wheeler import compute_lcp_array, transform
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    prose,
    apply_random_edits,
)
from tests.support import to_multiset


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 12)
)
def test_lcp_array_is_correct_up_to_threshold(text, threshold):
    suffix_array, bwt = transform(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text) + 1), key=lambda offset: text[offset:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_lcp_array(bwt, threshold).tolist() == [
        0,
        *(min(n, threshold) for n in lcp_lengths),
    ]


def compute_expected_removals(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[offset : offset + window_size], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1 if doc_id is not None else 0):
            removal_mask[offset : offset + window_size] |= (
                first_doc_ids[data[offset : offset + window_size]] < doc_id
            )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def collect_removals(df):
    return to_multiset(
        (doc_id, size, tuple(map(tuple, ranges)), bytes(retained))
        for doc_id, size, ranges, retained in df.collect()
    )


@pytest.mark.parametrize(
    ("min_bytes", "crowd"), [(50, 20_000), (50, 3), (27, 20_000), (5, 50)]
)
def test_removed_bytes_match_sliding_window_reference(spark, min_bytes, crowd):
    rng = random.Random(10)
    original = prose(rng, 300, "bb")
    line = prose(rng, 40)
    texts = (
        make_edge_case_texts(rng) * 2
        + [original] * 40
        + [apply_random_edits(rng, original, 25) for _ in range(30)]
    )
    texts += [
        f"{prose(rng, 9)}{line[:size]}{prose(rng, 9)}"
        for size in range(20, 70)
        for _ in range(3)
    ]
    texts += ["ab" * size for size in (24, 25, 26, 300)] + [
        "q" * 49,
        "q" * 49,
        "q" * 50,
        "q" * 51,
    ]
    texts += ["".join(rng.choices("01", [30, 1], k=400)) for _ in range(20)]
    doc_ids = rng.sample(range(-(2**61), 2**61), len(texts))
    rows = [
        *zip(doc_ids, texts),
        (None, original),
        (-(2**63), line * 2),
        (-(2**63), line * 2),
        (2**63 - 1, line),
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents(spark, rows), min_bytes=min_bytes, crowd=crowd
    )
    assert collect_removals(deduplicated_df) == to_multiset(
        compute_expected_removals(rows, min_bytes)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(random.Random(11), 30)[:80]
    rows = list(enumerate([text[:40], text[40:]] * 30 + [text, None]))
    assert all(
        not row.removed
        for row in remove_duplicate_substrings(make_documents(spark, rows)).collect()
    )
