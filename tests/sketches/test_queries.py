"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import Counter

from pyspark.sql.functions import col, when

from forecourt.sketches import queries, sales, service, sql
from forecourt.sources.extract import Extract
from tests.support import assert_rows_equal, to_multiset, run_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(sql.DISTINCT_COUNTS, data_dir)
    approx_rows = sorted(queries.approx_distinct_vehicles(spark, data_dir).collect())
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows), strict=True):
        assert approx_row[:2] == exact_row[:2]
        for approx_count, exact_count in zip(approx_row[2:], exact_row[2:]):
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_percentiles_are_observed_prices_within_rank_error(spark, data_dir):
    _, groups = run_sql(sql.PRICES_PER_MODEL_AND_YEAR, data_dir)
    prices = {(model, year): sorted(values) for model, year, values in groups}
    approx_rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_sales for row in approx_rows} == {
        k: len(v) for k, v in prices.items()
    }
    for model, year, size, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(sales.PERCENTILES, estimates):
            ranks = [
                rank
                for rank, price in enumerate(prices[model, year], 1)
                if price == estimate
            ]
            assert (
                min(abs(rank - percentile * size / 100) for rank in ranks)
                <= 0.01 * size + 1
            )


def assert_heavy_hitters(result_df, exact_counts, n_rows):
    estimates = {(column, value): count for column, value, count in result_df.collect()}
    assert {
        key for key, n in exact_counts.items() if n >= 0.002 * n_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * n_rows >= abs(estimate - exact_counts[key])


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    _, rows = run_sql("SELECT customer_id::VARCHAR, vin FROM after_sales_raw", data_dir)
    keys = [key for row in rows for key in zip(["customer_id", "vin"], row)]
    exact_counts = Counter(key for key in keys if key[1] is not None)
    assert_heavy_hitters(
        queries.heavy_service_keys(spark, data_dir), exact_counts, len(rows)
    )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = col("id")
    key = when(row_id % 500 == 0, "").when(row_id % 1001 == 1, "light")
    df = spark.range(500_000, numPartitions=8).select(
        key.otherwise(row_id.cast("string")).alias("vin")
    )
    assert_heavy_hitters(
        service.find_heavy_hitters(df, ["vin"]), {("vin", ""): 1000}, 500_000
    )


def test_vin_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    _, exact = run_sql(sql.SERVICED_VINS, data_dir)
    approx = sorted(queries.approx_vin_membership(spark, data_dir).collect())
    assert [row[:2] for row in approx] == [row[:2] for row in sorted(exact)]
    outcomes = Counter(
        (truth[2], row.maybe_sold) for row, truth in zip(approx, sorted(exact))
    )
    assert outcomes[True, False] == 0
    assert outcomes[False, True] <= 0.02 * outcomes[False, False] + 5


def test_audit_sample_draws_up_to_fifty_rows_per_stratum(spark, data_dir):
    _, population = run_sql(sql.AUDIT_POPULATION, data_dir)
    sample = queries.audit_sample(spark, data_dir).collect()
    assert to_multiset(sample) <= to_multiset(population)
    assert Counter(row[:3] for row in sample) == {
        row[:3]: min(row[2], 50) for row in population
    }


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, messy_dir):
    df = Extract(spark, messy_dir).sales
    sample = sales.sample_for_audit(df, size=5).collect()
    assert_rows_equal(sales.sample_for_audit(df.repartition(5), size=5), sample)
    assert to_multiset(
        sales.sample_for_audit(df, size=5, seed=1).collect()
    ) != to_multiset(sample)
