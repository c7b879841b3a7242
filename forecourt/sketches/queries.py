"""Approximate query jobs, each run on a directory of raw Parquet tables.

Sketches are written to `warehouse_dir`, by default a new directory in the session's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from forecourt.functions.nulls import all_not_null
from forecourt.operators import bloom
from forecourt.plans.cleaning import get_standardized_sales
from forecourt.sketches import sales, service
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Warehouse

SERVICE_SKETCHES = "service_month_sketches"
SOLD_VIN_FILTER = "sold_vin_filter"


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct serviced vehicles and customers per month, year and overall using HLL."""
    sketches = service.build_monthly_sketches(Extract(spark, data_dir).visits)
    return service.estimate_distinct_counts(
        Warehouse(spark, warehouse_dir).save(SERVICE_SKETCHES, sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per model and year, for reviewing the price class thresholds."""
    return sales.compute_price_percentiles(
        get_standardized_sales(Extract(spark, data_dir).sales)
    )


def heavy_service_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in service visits, such as fleet customers and placeholder VINs."""
    return service.find_heavy_hitters(
        Extract(spark, data_dir).visits, ["customer_id", "vin"]
    )


def approx_vin_membership(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Check serviced VINs against a stored Bloom filter of sold VINs, with no false negatives."""
    extract = Extract(spark, data_dir)
    sold_vin_filter = bloom.build_bloom_filter(extract.sales, "vin")
    stored_filter = Warehouse(spark, warehouse_dir).save(
        SOLD_VIN_FILTER, sold_vin_filter
    )
    vehicles = (
        extract.visits.filter(all_not_null("vin"))
        .groupBy("vin")
        .agg(count("*").alias("visits"))
    )
    return bloom.might_contain(vehicles, "vin", stored_filter, "maybe_sold")


def audit_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Draw a reproducible sales sample for manual audit, stratified by year and cleaning outcome."""
    return sales.sample_for_audit(Extract(spark, data_dir).sales, seed=seed)
