"""Entry points for the business reports. Each reads a directory of raw Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.defaults import RUN_TIME
from forecourt.plans.cleaning import add_clean_customer_columns, get_standardized_sales
from forecourt.reports import customers, retention, revenue, vehicles
from forecourt.sources.extract import Extract


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales and customer counts, cubed by year, price class and model."""
    return revenue.compute_subtotals(
        get_standardized_sales(Extract(spark, data_dir).sales)
    )


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per model, with year-to-date totals and growth rates."""
    return revenue.compute_monthly_growth(
        get_standardized_sales(Extract(spark, data_dir).sales)
    )


def top_models_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by revenue for each province and year."""
    extract = Extract(spark, data_dir)
    return revenue.rank_top_models(
        get_standardized_sales(extract.sales), extract.addresses
    )


def sales_by_customer_type(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return revenue by year, price class, customer type and age at purchase."""
    extract = Extract(spark, data_dir)
    cleaned_customers = add_clean_customer_columns(extract.customers, run_time.date())
    return revenue.aggregate_by_customer_type(
        get_standardized_sales(extract.sales), cleaned_customers
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers ranked by revenue, with their cumulative share of the total."""
    return revenue.compute_revenue_concentration(
        get_standardized_sales(Extract(spark, data_dir).sales)
    )


def customer_360(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each customer's type, birth date, address, purchases and service activity."""
    extract = Extract(spark, data_dir)
    cleaned_customers = add_clean_customer_columns(extract.customers, run_time.date())
    valid_sales = get_standardized_sales(extract.sales)
    return customers.build_customer_records(
        cleaned_customers, extract.addresses, valid_sales, extract.visits
    )


def repurchase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-to-model repurchase counts and the mean time between purchases."""
    return customers.summarize_repurchases(
        get_standardized_sales(Extract(spark, data_dir).sales)
    )


def vehicle_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's ownership history, with service visits per ownership period."""
    extract = Extract(spark, data_dir)
    return vehicles.build_ownership_history(extract.sales, extract.visits)


def service_due_list(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return vehicles overdue by their own typical service interval, with a customer to contact."""
    extract = Extract(spark, data_dir)
    return vehicles.find_overdue_vehicles(
        extract.visits, extract.customers, run_time.date()
    )


def repeat_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day repeat visit rate for the same service, per model and service type."""
    return vehicles.compute_repeat_visit_rates(Extract(spark, data_dir).visits)


def service_retention_cohorts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the share of each monthly sales cohort serviced in each year after the sale."""
    extract = Extract(spark, data_dir)
    return retention.compute_retention_cohorts(
        extract.sales, extract.visits, run_time.date()
    )


def priority_transitions(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return vehicle counts for each year-over-year service priority transition."""
    extract = Extract(spark, data_dir)
    today = run_time.date()
    return retention.count_priority_transitions(
        extract.visits, extract.sales, extract.customers, today
    )


def first_service_survival(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the share of sold vehicles not yet serviced, by days since the sale."""
    extract = Extract(spark, data_dir)
    return retention.compute_first_service_curve(
        extract.sales, extract.visits, run_time.date()
    )
