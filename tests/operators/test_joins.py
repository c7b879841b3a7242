"""Tests for lookup joins, including their behaviour with skewed join keys."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from forecourt.functions.text import fold_spelling
from forecourt.operators import joins
from forecourt.session import session_settings, create_small_df
from tests.support import assert_rows_equal, get_physical_plan

LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    return create_small_df(spark, [["a"], ["a"], ["Á"], ["b"], [None]], "key string")


@pytest.fixture
def table(spark):
    return create_small_df(
        spark, [("a", 1), (None, 2), ("c", 3)], "key string, value int"
    )


def test_null_safe_matching_is_opt_in(facts, table):
    matched = [("a", 1), ("a", 1)]
    unmatched = [("Á", None), ("b", None)]
    assert_rows_equal(
        joins.lookup(facts, table, ["key"]), [*matched, *unmatched, (None, None)]
    )
    null_safe_df = joins.lookup(facts, table, ["key"], "inner", match_nulls=True)
    assert_rows_equal(null_safe_df, [*matched, (None, 2)])
    assert_rows_equal(
        joins.lookup(facts, table, ["key"], "left_anti"), [["Á"], ["b"], [None]]
    )


def test_normalized_lookup_preserves_original_fact_keys(facts, table):
    matched_df = joins.lookup(facts, table, ["key"], "inner", fold=fold_spelling)
    assert_rows_equal(matched_df, [("a", 1), ("a", 1), ("Á", 1)])


def test_flag_exists_does_not_duplicate_rows(facts, table):
    flagged_df = joins.flag_exists(facts, table.union(table), ["key"], "known")
    assert_rows_equal(
        flagged_df, [("a", True), ("a", True), ("Á", False), ("b", False), (None, True)]
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 999).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    key_counts_df = spark.range(900).groupBy((col("id") % 500).alias("key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").max()

    with session_settings(spark, LOW_SKEW_THRESHOLDS):
        result_df = aggregate_by_key(
            joins.lookup(skewed_df, key_counts_df, ["key"], how)
        )
        assert_rows_equal(
            result_df,
            aggregate_by_key(skewed_df.join(key_counts_df, "key", how)).collect(),
        )
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_keys_are_distributed_across_partitions(spark, table, how):
    null_keys_df = spark.range(400, numPartitions=20).select(
        when(col("id") < 0, "a").alias("key")
    )
    partition_ids = (
        joins.lookup(null_keys_df, table, ["key"], how)
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 3


def test_null_key_filter_is_pushed_down_to_scan(spark, warehouse, facts, table):
    plan = get_physical_plan(
        joins.lookup(warehouse.save("facts", facts), table, ["key"], "inner")
    )
    assert "PushedFilters: [IsNotNull(key)]" in plan


@pytest.mark.parametrize(
    ("limit", "fits"), [("1KB", True), ("50", False), ("-1", False)]
)
def test_broadcasts_only_tables_within_session_threshold(spark, table, limit, fits):
    facts_df = spark.range(10_000).select(col("id").cast("string").alias("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert joins.fits_broadcast(table) == fits
        plan = get_physical_plan(
            joins.lookup(facts_df, joins.broadcast_if_small(table), ["key"])
        )
    assert ("Broadcast" in plan) == fits


@pytest.mark.usefixtures("spread_out")
def test_as_of_join_matches_brute_force_for_normal_and_hot_keys(spark):
    rng = random.Random(1)
    dates = [None, *(date(1969, 6, 1) + timedelta(days) for days in range(500))]
    version_counts = {
        "quiet": 3,
        "at the limit": 32,
        "over it": 33,
        "busy": 300,
        None: 5,
    }
    versions = [
        (key, day)
        for key in version_counts
        for day in rng.sample(dates[40:-40], version_counts[key])
    ]
    versions += [("quiet", None), ("busy", None)]
    events = [
        (key, day)
        for key in [*version_counts, "unknown"]
        for day in [*dates, None, date(9999, 1, 1)]
    ]

    def find_effective_version(key, event_date):
        candidates = [
            (valid_from or date.min, version_id)
            for version_id, (version_key, valid_from) in enumerate(versions)
            if key
            and version_key == key
            and (valid_from or date.min) <= (event_date or date.min)
        ]
        return max(candidates)[1] if candidates else None

    version_rows = [
        (*version, version_id) for version_id, version in enumerate(versions)
    ]
    joined_df = joins.as_of_join(
        create_small_df(spark, events, "key string, day date"),
        create_small_df(spark, version_rows, "key string, since date, number int"),
        *("key", "day", "since"),
    )
    assert_rows_equal(
        joined_df.drop("since"),
        [(*event, find_effective_version(*event)) for event in events],
    )
