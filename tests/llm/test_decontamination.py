"""Tests for benchmark contamination search against a dynamic programming edit distance."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.decontamination import find_leaks, substring_distance
from forecourt.session import create_small_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_texts,
    prose,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for row, expected in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (expected != symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


def reference_tokenize(text):
    return re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).encode().split()


def expected_leaks(text, items):
    words = reference_tokenize(text)
    patterns = [(n, reference_tokenize(item)) for n, item in set(items)]
    candidates = [
        (reference_edit_distance(item, words), n, len(item))
        for n, item in patterns
        if item
    ]
    return tuple(sorted(leak for leak in candidates if leak[0] <= leak[2] // 4))


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("group_bytes", [1 << 20, 300])
def test_finds_all_items_within_edit_distance_threshold(spark, group_bytes):
    rng = random.Random(4)
    passages = [prose(rng, size) for size in (3, 8, 13, 20, 31)] + ["ka to " * 6]
    items = [
        *enumerate(passages),
        (2, passages[2]),
        (9, passages[2]),
        (10, None),
        (11, "?!"),
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 9))} {apply_random_edits(rng, item, edits)}\n"
        f"{prose(rng, rng.randint(0, 9))}"
        for item in passages
        for edits in range(len(item.split()) // 2 + 1)
    ]
    for edits in (7, 8):
        edited_words = [
            w + "x" * (i % 4 == 1 and i < 4 * edits)
            for i, w in enumerate(passages[4].split())
        ]
        texts.append(" ".join(edited_words))
    halves = passages[4][:90], passages[4][90:]
    texts += [
        *halves,
        passages[3].upper().replace(" ", ", "),
        "ka to " * 500,
        *make_edge_case_texts(rng),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, passages[4])]
    leaks_df = find_leaks(
        make_documents(spark, rows, 1),
        make_benchmark(spark, items),
        group_bytes=group_bytes,
    )
    actual = [
        (doc_id, tuple(map(tuple, leaks))) for doc_id, leaks in leaks_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, expected_leaks(text, items)) for doc_id, text in rows
    )
    assert {leak[0] for _, leaks in actual for leak in leaks} >= {0, 1, 4, 7}


def test_empty_benchmark_yields_no_leaks_and_no_shuffle(spark):
    docs = create_small_df(spark, [(1, "ka to")], "doc_id bigint, text string")
    leaks_df = find_leaks(docs, make_benchmark(spark, []))
    assert [tuple(row) for row in leaks_df.collect()] == [(1, [])]
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_matches_item_with_null_id(spark):
    leaks_df = find_leaks(
        make_documents(spark, ["so ka to mi"]),
        make_benchmark(spark, [(None, "ka to mi")]),
    )
    assert [tuple(leak) for leak in leaks_df.first().leaks] == [(0, None, 3)]
