"""Entry points that train and apply each model on a directory of raw Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from forecourt import defaults
from forecourt.models import companies, demand, lapse, next_model, prices, segments
from forecourt.plans import cleaning
from forecourt.sources.extract import Extract


def impute_missing_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.SALES_CUTOFF,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Estimate prices for unpriced sales and, as a holdout set, for sales on or after `cutoff`."""
    sales = Extract(spark, data_dir).sales
    model = prices.fit_price_model(cleaning.get_valid_sales(sales), cutoff)
    needs_estimate = isnull("price_clean") | (col("invoice_date") >= cutoff)
    sales_to_price = cleaning.deduplicate_sales(sales).filter(needs_estimate)
    estimated = prices.estimate_prices(sales_to_price, model, run_time.date())
    return estimated.select("vin", *cleaning.SALE_KEY, "estimated_price")


def predict_service_lapse(
    spark: SparkSession, data_dir: str, *, cutoff: date = defaults.LAPSE_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently serviced vehicle will not return within a year."""
    extract = Extract(spark, data_dir)
    return lapse.predict_lapse_scores(extract.visits, extract.sales, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchases, spending and workshop visits."""
    extract = Extract(spark, data_dir)
    valid_sales = cleaning.get_valid_sales(extract.sales)
    activity = segments.aggregate_customer_activity(
        extract.customers, valid_sales, extract.visits
    )
    return segments.segment_customers(activity)


def forecast_service_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast daily workshop visits per model four weeks ahead, alongside the actuals."""
    return demand.forecast_visits(Extract(spark, data_dir).visits, cutoff)


def detect_unmarked_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = defaults.COMPANY_CUTOFF,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Score customers with legal forms removed, to find companies whose names lack one."""
    customers = cleaning.add_clean_customer_columns(
        Extract(spark, data_dir).customers, run_time.date()
    )
    return companies.predict_company_scores(customers, cutoff)


def recommend_next_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = defaults.SALES_CUTOFF
) -> DataFrame:
    """Recommend three vehicle models to each past buyer, based on purchase histories."""
    sales = cleaning.get_standardized_sales(Extract(spark, data_dir).sales)
    return next_model.recommend_models(sales, cutoff)
