"""Tests for quotient filters and exact deduplication against in-memory references."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import make_documents, make_edge_case_texts, prose
from tests.support import assert_rows_equal


def make_quotient_filter(counts, bits):
    fingerprints, frequencies = (
        np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
    )
    return QuotientFilter.from_bytes(
        QuotientFilter.of(fingerprints, frequencies, bits).to_bytes()
    )


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([2, 5, 9, 20, 47, 63]))
def test_filter_merge_is_lossless(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 10**12), max_size=60
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    merged = QuotientFilter.merge([make_quotient_filter(part, bits) for part in parts])
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_filter_encodes_remainders_and_large_counts_compactly():
    quotient_filter = make_quotient_filter(
        {0b01_0011: 1, 0b01_0111: 0x321, 0b10_0001: 1}, bits=6
    )
    assert (quotient_filter.quotient_bits, quotient_filter.remainder_bits) == (2, 4)
    assert quotient_filter.slots.tolist() == [0, 0b0011, 0b0111, 1, 2, 3, 0b0001]
    assert np.flatnonzero(quotient_filter.run_ends).tolist() == [5, 6]


def expected_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )


@pytest.mark.parametrize("fingerprint_bits", [3, 52])
def test_deduplication_is_exact_despite_fingerprint_collisions(
    spark, spread_out, fingerprint_bits
):
    rng = random.Random(1)
    texts = (
        make_edge_case_texts(rng) * 2
        + [prose(rng, 2) for _ in range(600)]
        + ["hot"] * 400
        + ["Hot", "hot "]
    )
    rows = [
        *enumerate(texts),
        (3, "a"),
        (None, "hot"),
        (None, "only this one"),
        (-5, "twice"),
        (-5, "twice"),
    ]
    duplicates_df = find_exact_duplicates(
        make_documents(spark, rows), fingerprint_bits=fingerprint_bits
    )
    assert_rows_equal(duplicates_df, expected_duplicates(rows))


def test_supports_custom_normalize_and_keep_functions(spark):
    duplicates_df = find_exact_duplicates(
        make_documents(spark, ["Ab", "aB", "c"]), keep=F.min, normalize=lower
    )
    assert_rows_equal(
        duplicates_df.select("doc_id", "keep_id"), [(0, 0), (1, 0), (2, 2)]
    )
