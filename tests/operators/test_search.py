"""Test connected components, fuzzy matching, sampling and the Bloom filter against brute force."""

import random
import string
from collections import Counter
from itertools import pairwise, product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, collect_list, count_if

from forecourt.operators import bloom, edits
from forecourt.operators.components import connected_components
from forecourt.operators.edits import find_one_edit_pairs
from forecourt.operators.sampling import stratified_sample
from forecourt.session import create_small_df
from tests.support import assert_rows_equal


@pytest.mark.parametrize("edges_per_task", [150, 1_000_000])
def test_connected_components_finds_chain_star_and_isolated_pairs(
    spark, edges_per_task
):
    nodes = random.Random(4).sample(range(-(2**40), 2**40), 1100)
    chain = nodes[:600]
    star = nodes[600:1000]
    remaining_nodes = nodes[1000:]
    pairs = list(zip(remaining_nodes[::2], remaining_nodes[1::2]))
    star_edges = [(star[0], node) for node in star]
    edges = [*pairwise(chain), *star_edges, *pairs, *pairs, (7, 7), (8, None)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    components = dict(
        components_df.groupBy("component").agg(collect_list("node")).collect()
    ).values()
    assert sorted(map(sorted, components)) == sorted(map(sorted, [chain, star, *pairs]))


def generate_single_edits(text, alphabet):
    for position in range(len(text) + 1):
        prefix, suffix = text[:position], text[position:]
        yield prefix + suffix[1:]
        yield prefix + suffix[1:2] + suffix[:1] + suffix[2:]
        for letter in alphabet:
            yield from (prefix + letter + suffix, prefix + letter + suffix[1:])


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "ab\U0001f697"
    texts = {
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    }
    texts_df = create_small_df(spark, [[text] for text in texts], "text string")
    expected = {
        (a, b)
        for a in texts
        for b in generate_single_edits(a, alphabet)
        if b in texts and a != b
    }
    assert_rows_equal(
        find_one_edit_pairs(texts_df, texts_df, "text", "match"), expected
    )


@pytest.mark.usefixtures("spread_out")
def test_finds_single_edit_at_every_position_and_text_length(spark):
    letters = map(chr, range(0x20000, 0x2A000))
    expected = []
    for length in range(2, 19):
        pattern = string.ascii_lowercase[:length]
        for variant in sorted(set(generate_single_edits(pattern, "?")) - {pattern}):
            translation_table = {ord(letter): next(letters) for letter in f"{pattern}?"}
            expected.append(
                (
                    variant.translate(translation_table),
                    pattern.translate(translation_table),
                )
            )
    input_df, reference_df = (
        create_small_df(spark, zip(texts), "text string") for texts in zip(*expected)
    )
    assert_rows_equal(
        find_one_edit_pairs(input_df, reference_df, "text", "match"), expected
    )


def test_prunes_dissimilar_texts_before_generating_per_character_keys(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(string.ascii_uppercase, k=17)) for _ in range(1000)]
    reference_df = create_small_df(spark, zip(texts), "text string")
    input_df = create_small_df(
        spark, [[text[1:]] for text in texts[:10]], "text string"
    )
    with patch.object(edits, "lookup", wraps=edits.lookup) as lookup_spy:
        pairs_df = find_one_edit_pairs(input_df, reference_df, "text", "match")
    assert_rows_equal(pairs_df, [(text[1:], text) for text in texts[:10]])
    join_input_count = sum(
        df.count() for call in lookup_spy.call_args_list for df in call.args[:2]
    )
    assert join_input_count < 4 * len(texts)


def test_stratified_sample_selects_each_duplicate_with_equal_probability(spark):
    frequencies = {"single": 1, None: 3, "many": 16}
    num_strata = 3000
    sample_size = 4
    rows = [
        (stratum, *entry)
        for stratum in range(num_strata)
        for entry in frequencies.items()
    ]
    counts_df = create_small_df(spark, rows, "stratum int, value string, copies bigint")
    sample = stratified_sample(
        counts_df, ["stratum"], "copies", sample_size, seed=1
    ).collect()
    assert set(Counter(stratum for stratum, _ in sample).values()) == {sample_size}
    assert all(
        count <= frequencies[value] for (_, value), count in Counter(sample).items()
    )
    for value, sampled_count in Counter(value for _, value in sample).items():
        assert sampled_count / (num_strata * frequencies[value]) == pytest.approx(
            sample_size / 20, abs=0.025
        )


def test_stratified_sample_does_not_explode_high_frequency_rows(spark):
    rows = [(1, "common", 10**12), (1, "rare", 1)]
    counts_df = create_small_df(spark, rows, "stratum int, value string, copies bigint")
    assert_rows_equal(
        stratified_sample(counts_df, ["stratum"], "copies", 3, seed=1),
        [(1, "common")] * 3,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select(col("id").cast("string").alias("key"), "id")
    bloom_filter_df = bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key")
    membership_df = bloom.might_contain(keys_df, "key", bloom_filter_df, "maybe")
    positive_counts = dict(
        membership_df.groupBy(col("id") < 20_000).agg(count_if("maybe")).collect()
    )
    assert positive_counts[True] == 20_000
    assert positive_counts[False] < 200
    assert bloom_filter_df.count() < 6000
