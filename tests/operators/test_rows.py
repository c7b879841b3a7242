"""Tests for deduplication, ranking, running totals, schema checks, constraints and intervals."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, signum, spark_partition_id

from forecourt.operators import columns, constraints, duplicates, intervals, ranking
from forecourt.schemas import TableSpec
from forecourt.session import create_small_df
from tests.support import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def amounts():
    """Return (group, position, amount) rows skewed towards one group."""
    rng = random.Random(2)
    groups = ["hot"] * 8 + [None, None, "a", "z"]
    return [
        (rng.choice(groups), position, rng.randint(-50, 50))
        for position in rng.sample(range(5000), 400)
    ]


@pytest.fixture
def amount_rows(spark, amounts):
    return create_small_df(spark, amounts, "grp string, position int, amount bigint")


def test_flags_all_but_one_identical_row_without_partition_skew(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        signum(col("id") + 1).alias("key")
    )
    flagged_df = duplicates.flag_duplicates(duplicates_df, ["key"], ["key"])
    rows = flagged_df.select("is_duplicate", spark_partition_id()).collect()
    assert Counter(flag for flag, _ in rows) == {False: 1, True: 7999}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4000


def test_flag_duplicates_orders_across_partitions_with_nulls_last(spark):
    rows = [(None, None), (None, 9), (None, 5), (1, None), (1, None), (2, 7)]
    df = create_small_df(spark, rows, "key int, entered int").repartition(6)
    expected_flags = [True, True, False, False, True, False]
    flagged_df = duplicates.flag_duplicates(df, ["key"], ["entered"])
    assert_rows_equal(
        flagged_df, [(*row, flag) for row, flag in zip(rows, expected_flags)]
    )


def test_diff_rows_uses_multiset_semantics(spark):
    before_df = create_small_df(spark, [[1], [1], [1], [None], [2]], "value int")
    after_df = create_small_df(spark, [[1], [None], [3]], "value int")
    expected = [("REMOVED", 1), ("REMOVED", 1), ("REMOVED", 2), ("ADDED", 3)]
    assert_rows_equal(duplicates.diff_rows(before_df, after_df), expected)


def test_row_numbers_are_consecutive_across_multiple_partitions(amounts, amount_rows):
    numbered_df = ranking.add_row_number(
        amount_rows, [desc("amount"), "position"], "number"
    )
    sorted_rows = sorted(amounts, key=lambda row: (-row[2], row[1]))
    assert_rows_equal(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, start=1)]
    )
    assert numbered_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_totals_accumulate_across_range_partitions(amounts, amount_rows, by):
    sums, expected = Counter(), []
    for group, position, amount in sorted(amounts, key=lambda row: row[1]):
        sums[group if by else "all"] += amount
        expected.append((group, position, amount, sums[group if by else "all"]))
    totals_df = ranking.add_running_totals(
        amount_rows, ["position"], {"so_far": col("amount")}, by
    )
    assert_rows_equal(totals_df, expected)


def test_lower_median_returns_lower_middle_value(amounts, amount_rows):
    expected = {
        group: statistics.median_low(
            amount for key, _, amount in amounts if key == group
        )
        for group, _, _ in amounts
    }
    assert_rows_equal(
        ranking.lower_median(amount_rows, ["grp"], "amount", "median"), expected.items()
    )


def test_top_n_applies_partial_limit_before_shuffle(amount_rows):
    assert "3, Partial" in get_physical_plan(
        ranking.top_n_per_group(amount_rows, ["grp"], ["position"], 3, "nth")
    )


@pytest.fixture
def stored(spark):
    rows = [(4, 1, "old", "old"), (9, 2, "old", "old")]
    return create_small_df(spark, rows, "id bigint, key int, city string, note string")


def test_conform_to_schema_raises_with_unknown_column_name(stored):
    with pytest.raises(ValueError, match="channel"):
        columns.conform_to_schema(
            stored.withColumn("channel", lit("web")), stored.schema
        )


def test_invalid_rows_are_labelled_with_first_violation(spark):
    spec = TableSpec("codes", "year int, code string", (("year", "code"),), {"code": 3})
    expected = [
        (1, "ok", None),
        (2, "ok", None),
        (1, "ok ", None),
        (1, "\U0001f697" * 3, None),
    ]
    expected += [
        (None, "x", "NULL_KEY"),
        (None, "x", "NULL_KEY"),
        (1, "four", "TOO_LONG"),
    ]
    expected += [(1, "twice", "REPEATED_KEY"), (1, "TWICÉ", "REPEATED_KEY")]
    df = create_small_df(spark, [row[:2] for row in expected], spec.ddl)
    assert_rows_equal(constraints.label_violations(df, spec), expected)


def test_nested_interval_does_not_truncate_merged_interval(spark):
    def make_intervals(*rows):
        base_date = date(2025, 1, 1)
        return [
            ("v", base_date + timedelta(start), base_date + timedelta(end), weight)
            for start, end, weight in rows
        ]

    interval_rows = make_intervals(
        (0, 50, 5), (3, 3, 1), (3, 3, 1), (64, 64, 1), (79, 80, 2)
    )
    df = create_small_df(
        spark, interval_rows, "key string, first date, last date, weight bigint"
    )
    merged_df = intervals.merge_intervals(df, "key", "first", "last", "weight", 14)
    assert_rows_equal(merged_df, make_intervals((0, 64, 8), (79, 80, 2)))
