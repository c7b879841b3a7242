"""Tests for PartEnum signatures and near-duplicate grouping against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm.arrays import lengths_to_offsets, mix64
from forecourt.llm.jaccard_join import group_near_duplicates
from forecourt.llm.partenum import Signatures
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    prose,
    apply_random_edits,
)
from tests.support import assert_rows_equal


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_one_of_their_rarest_signatures(percent):
    rng, sets = random.Random(percent), []
    for size in [*range(1, 40), 77, 150, 400]:
        base = rng.sample(range(3 * size + 50), size)
        max_diff = size * (100 - percent) // 100
        for dropped in {0, max_diff // 2, max_diff, max_diff + 1}:
            sets += [set(base[dropped:]), set(base[: size - max_diff + dropped])]
    hashes = [np.sort(mix64(np.array(list(elements), np.int64))) for elements in sets]
    offsets = lengths_to_offsets([len(elements) for elements in sets])
    mask = np.ones(len(sets), bool)
    signatures = Signatures.of(np.concatenate(hashes), offsets, mask, percent)
    _, inverse, counts = np.unique(
        signatures.hashes, return_inverse=True, return_counts=True
    )
    rarest = signatures.rarest(signatures.hashes, counts[inverse])
    signatures_by_set = [
        set(signatures.hashes[rarest[signatures.owners()[rarest] == n]])
        for n in range(len(sets))
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert len(similar_pairs) > 40
    assert all(signatures_by_set[a] & signatures_by_set[b] for a, b in similar_pairs)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def expected_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    docs_with_id = [
        (doc_id, s) for (doc_id, _), s in zip(rows, shingle_sets) if doc_id is not None
    ]
    for (a, shingles_a), (b, shingles_b) in combinations(docs_with_id, 2):
        if group_ids[a] != group_ids[b] and meets_jaccard_threshold(
            shingles_a, shingles_b, 80
        ):
            new, old = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                key: new if value == old else value for key, value in group_ids.items()
            }
    return [
        (doc_id, len(s), group_ids[doc_id])
        for (doc_id, _), s in zip(rows, shingle_sets)
    ]


@pytest.mark.parametrize("tile_shingles", [1 << 18, 3000])
def test_groups_match_all_pairs_reference(spark, spread_out, tile_shingles):
    rng = random.Random(9)
    original = prose(rng, 120)
    passage = prose(rng, 60)
    long_words = prose(rng, 400).split()
    texts = (
        make_edge_case_texts(rng) * 2
        + [original] * 150
        + ["one two THREE", "one two three four five six"]
    )
    texts += [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)]
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(80)]
    texts += [" ".join(long_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (8, 9, 44, 54, 67)]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    rows = [*zip(ids, texts), (ids[20], original), (None, original), (ids[0], passage)]
    groups_df = group_near_duplicates(
        make_documents(spark, rows), tile_shingles=tile_shingles
    )
    assert_rows_equal(groups_df, expected_groups(rows))


def test_null_and_blank_documents_are_not_grouped(spark):
    assert_rows_equal(
        group_near_duplicates(make_documents(spark, [None, "", " "])),
        [(n, 0, n) for n in range(3)],
    )
