"""Tests for source mixing: hand-computed targets and the copy allocation that meets them."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from forecourt.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix,
    compute_source_rates,
    weights_by_name,
    round_robin_weights,
)
from forecourt.session import session_settings
from tests.llm.corpus import make_documents, make_edge_case_texts, prose
from tests.support import assert_rows_equal


def make_sized_documents(spark, sizes):
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    return make_documents(spark, rows)


def test_redistributes_shortfall_until_no_source_exceeds_max_rate(spark):
    # In code point order, nulls last, the weights are 5, 2, 1, 5 and 2. The empty source and "B"
    # are capped first, then "a" after redistribution; the rest split 1000 - 30 - 210 at 1:2.
    docs = make_sized_documents(spark, {"B": 10, "a": 70, "z": 420, "é": 0, None: 500})
    rates_df = compute_source_rates(docs, MixConfig(round_robin_weights([5, 2, 1])))
    expected = [("B", 30.0), ("a", 210.0), ("z", 760 / 3), ("é", 0.0), (None, 1520 / 3)]
    assert_rows_equal(rates_df.select("source", "target"), expected)


def test_oversized_budget_is_capped_at_max_rate(spark):
    config = MixConfig(weights_by_name({"a": 1, None: 0.5}), budget=10, max_rate=2)
    mixed_df = mix(make_sized_documents(spark, {"a": 3, "": 4, None: 5}), config)
    assert_rows_equal(
        mixed_df.select("source", "copy"), [("a", 1), ("a", 2), (None, 1), (None, 2)]
    )
    assert mixed_df.columns == make_sized_documents(spark, {}).columns


def test_allocation_meets_targets_regardless_of_join_strategy(spark):
    rng = random.Random(2)
    sources = rng.choices(["hot", "p", "q", None], [6, 1, 2, 2], k=6000)
    rows = [
        (n, prose(rng, rng.randint(1, 9)), None, source)
        for n, source in enumerate(sources)
    ]
    config = MixConfig(round_robin_weights([5, 2, 1]))
    allocated_df = allocate_copies(make_documents(spark, rows), config).drop("document")
    sampled_words = F.sum(col("size") * col("copies"))
    per_source_df = allocated_df.groupBy("source_size", "target").agg(
        sampled_words, collect_set("copies")
    )
    for size, target, n_words, copies in per_source_df.collect():
        assert n_words == pytest.approx(target, rel=0.01)
        assert set(copies) == {target // size, target // size + 1}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = allocate_copies(
            make_documents(spark, rows[::-1], partitions=5), config
        )
        assert_rows_equal(shuffled_df.drop("document"), allocated_df.collect())


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    docs = make_documents(spark, ["w " * (1 + n % 2 * 30) for n in range(8000)])
    allocated_df = allocate_copies(
        docs, MixConfig(round_robin_weights([1]), budget=1.3, draws=1)
    )
    for _, avg_copies in allocated_df.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.025)


def test_allocation_includes_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(make_edge_case_texts(random.Random(3))),
        (3, "a"),
        (None, "b c"),
        (None, None),
    ]
    allocated_df = allocate_copies(
        make_documents(spark, rows), MixConfig(round_robin_weights([1]))
    )
    expected = [
        (doc_id, len((text or "").encode().split()), 1) for doc_id, text in rows
    ]
    assert_rows_equal(allocated_df.select("doc_id", "size", "copies"), expected)
