"""Data quality reports, each run on a directory of raw Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.defaults import RUN_TIME
from forecourt.operators.columns import union_all
from forecourt.operators.constraints import count_violations
from forecourt.plans.cleaning import add_clean_customer_columns, add_clean_price
from forecourt.plans.marts import ServiceTables, build_service_groups
from forecourt.quality import (
    integrity,
    monitoring,
    profiles,
    reconciliation,
    records,
    repairs,
)
from forecourt.schemas import AFTER_SALES_RAW, CUSTOMERS_RAW, INPUT_TABLES, SALES_RAW
from forecourt.sources.extract import Extract


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and length constraint violations in every input table."""
    extract = Extract(spark, data_dir)
    return union_all(
        count_violations(extract.read(spec.name), spec) for spec in INPUT_TABLES
    )


def value_counts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count birth date statuses and customer types, ranked by descending frequency."""
    customers = add_clean_customer_columns(
        Extract(spark, data_dir).customers, run_time.date()
    )
    return profiles.count_values(customers, ["dob_flag", "customer_type"])


def quality_counters(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return run metrics, including read, dropped, upserted, duplicate and orphan row counts."""
    return monitoring.compute_run_metrics(Extract(spark, data_dir), run_time.date())


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rates of invalid sales and orphan visits, with an alert flag for spikes."""
    extract = Extract(spark, data_dir)
    return monitoring.compute_daily_trend(extract.sales, extract.visits)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, maximum length and skew for every raw column."""
    extract = Extract(spark, data_dir)
    table_names = [spec.name for spec in (CUSTOMERS_RAW, SALES_RAW, AFTER_SALES_RAW)]
    return union_all(
        profiles.profile_columns(extract.read(name), name) for name in table_names
    )


def text_format_profile(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Profile raw birth date and price formats, counting the accepted rows for each."""
    extract = Extract(spark, data_dir)
    customers = add_clean_customer_columns(extract.customers, run_time.date())
    price_formats = profiles.profile_formats(
        add_clean_price(extract.sales), "price", "price_clean"
    )
    return profiles.profile_formats(customers, "dob", "dob_clean").unionByName(
        price_formats
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from event to data entry to help decide when a month can be closed."""
    extract = Extract(spark, data_dir)
    visit_lags = profiles.profile_lags(
        extract.visits, AFTER_SALES_RAW.name, "service_date"
    )
    return profiles.profile_lags(
        extract.sales, SALES_RAW.name, "invoice_date"
    ).unionByName(visit_lags)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw sales with the sales mart by month, itemizing unpriced and duplicate rows."""
    return reconciliation.reconcile_revenue(Extract(spark, data_dir).sales)


def service_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw service visits with the after-sales mart by year."""
    return reconciliation.reconcile_visits(*ServiceTables.of(Extract(spark, data_dir)))


def mart_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (year, VIN) key violations in the after-sales mart, with their priority if merged."""
    return reconciliation.find_key_conflicts(
        build_service_groups(ServiceTables.of(Extract(spark, data_dir)))
    )


def resolve_mart_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the after-sales mart with one row per VIN and year, using the latest customer."""
    return reconciliation.build_resolved_service_mart(
        ServiceTables.of(Extract(spark, data_dir))
    )


def duplicate_sales_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspected duplicate sales, separating re-entered invoices from bulk purchases."""
    return records.summarize_duplicate_sales(Extract(spark, data_dir).sales)


def dedupe_service_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each service ticket, identifying reused ticket numbers."""
    return records.get_latest_tickets(Extract(spark, data_dir).visits)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parsed prices that are outliers for their model, such as decimals read as thousands."""
    return records.find_price_outliers(Extract(spark, data_dir).sales)


def orphan_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serviced VINs with no matching sale, which the after-sales mart excludes."""
    extract = Extract(spark, data_dir)
    return integrity.find_unsold_vehicles(extract.visits, extract.sales)


def orphan_vin_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each mistyped service VIN to the most likely sold VIN."""
    extract = Extract(spark, data_dir)
    return integrity.suggest_vins(extract.visits, extract.sales)


def dangling_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids in sales, service or address data that are not in the customer table."""
    extract = Extract(spark, data_dir)
    child_tables = {
        "sales_rows": extract.sales,
        "service_rows": extract.visits,
        "address_rows": extract.addresses,
        "update_rows": extract.address_updates,
    }
    return integrity.find_unknown_customers(extract.customers, child_tables)


def service_sale_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each visit's date, customer and model against its VIN's latest sale as of that date."""
    extract = Extract(spark, data_dir)
    return integrity.check_visits_against_sales(extract.visits, extract.sales)


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for prices containing a currency symbol, cents or a word for million."""
    return repairs.suggest_price_repairs(Extract(spark, data_dir).sales)


def repair_service_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected dates for visits whose mistyped year puts them in the wrong mart period."""
    return repairs.find_misdated_visits(Extract(spark, data_dir).visits)


def repair_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare city spellings that are likely typos to the matching common city name."""
    return repairs.find_misspelt_cities(Extract(spark, data_dir).addresses)
