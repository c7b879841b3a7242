"""Sketches of service visits: distinct counts and heavy hitters for vehicles and customers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from forecourt.functions.dates import month_period
from forecourt.functions.nulls import all_not_null

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Per-task sketches are first merged into this many buckets, so that no single task has to merge
# all the sketches from a large scan.
_MERGE_BUCKETS = 256

_SKETCH_COLUMNS = {"vehicles": "vin", "customers": "customer_id"}


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def build_monthly_sketches(visits: DataFrame) -> DataFrame:
    """Return one bounded-size row per month with a visit count and VIN and customer sketches."""

    def build_sketch(column: str) -> Column:
        # Hash the values first: the sketch skips empty strings, which must be counted here.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), SKETCH_PRECISION
        )

    sketch_aggs = [
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    ]
    union_aggs = [hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
    return (
        _with_merge_bucket(
            visits.select("service_date", *_SKETCH_COLUMNS.values()).filter(
                all_not_null("service_date")
            )
        )
        .groupBy(trunc("service_date", "month").alias("month"), "lane")
        .agg(count("*").alias("visits"), *sketch_aggs)
        .groupBy("month")
        .agg(F.sum("visits").alias("visits"), *union_aggs)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall (ALL) from monthly sketches.

    A month may have several rows, so late-arriving visits can be sketched separately and appended.
    """
    periods = array(month_period("month"), date_format("month", "yyyy"), lit("ALL"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return (
        sketches.withColumn("periode", explode(periods))
        .groupBy("periode")
        .agg(F.sum("visits").alias("visits"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return each column's values that occur in at least `min_share` of rows, with estimated counts.

    A single scan builds a frequent-items sketch per column, and only the sketches are shuffled.
    They are sized to keep the count error below `min_share` / 4 of the rows, so a cutoff of
    0.75 * `min_share` includes every heavy hitter and excludes all values below `min_share` / 2.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_tracked = lit(math.ceil(16 / min_share))

    def build_sketch(name: str) -> Column:
        string_col = col(name).cast("string")
        return call_function("approx_top_k_accumulate", string_col, max_tracked).alias(
            name
        )

    def estimate_top_values(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), max_tracked)
        top_values = call_function("approx_top_k_estimate", merged, top_k)
        return struct(lit(name).alias("column_name"), top_values.alias("top"))

    # Merging zero sketches raises an error, so group by a literal: empty input yields no groups.
    return (
        _with_merge_bucket(df.select(*columns))
        .groupBy("lane")
        .agg(count("*").alias("n_rows"), *map(build_sketch, columns))
        .groupBy(lit("all lanes"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            array(*map(estimate_top_values, columns)).alias("tops"),
        )
        .select("n_rows", inline("tops"))
        .select("n_rows", "column_name", inline("top").alias("value", "est_rows"))
        .filter(
            isnotnull("value") & (col("est_rows") >= 0.75 * min_share * col("n_rows"))
        )
        .drop("n_rows")
    )
