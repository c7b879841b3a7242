"""Entry points for the core jobs, each run on a directory of raw Parquet tables.

Tables are written to `warehouse_dir`, by default a new directory in the session's shared storage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.defaults import RUN_TIME
from forecourt.plans import bootstrap, cleaning, delivery, marts
from forecourt.session import new_scratch_path, create_small_df
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Warehouse


def _clean(
    source: Extract, table: str, warehouse_dir: str | None, run_time: datetime
) -> DataFrame:
    warehouse = Warehouse(source.spark, warehouse_dir)
    cleaning.refresh_clean_tables(source, warehouse, run_time, [table])
    return warehouse.read(table)


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the clean customer table with the parsed birth date, parse status and customer type."""
    return _clean(
        Extract(spark, data_dir), schemas.CUSTOMERS_CLEAN, warehouse_dir, run_time
    )


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the clean sales table with a numeric price and a flag for suspected duplicates."""
    return _clean(
        Extract(spark, data_dir), schemas.SALES_CLEAN, warehouse_dir, run_time
    )


def clean_after_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the clean after-sales table, flagging whether each visit's VIN appears in sales."""
    return _clean(
        Extract(spark, data_dir), schemas.AFTER_SALES_CLEAN, warehouse_dir, run_time
    )


def refresh_clean_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replace all three clean tables together and return statistics on the written tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    cleaning.refresh_clean_tables(Extract(spark, data_dir), warehouse, run_time)
    return cleaning.get_clean_table_stats(warehouse)


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write revenue per month, price class and model, without validating the mart's primary key."""
    summary = marts.build_sales_mart(
        cleaning.get_valid_sales(Extract(spark, data_dir).sales), run_time
    )
    return Warehouse(spark, warehouse_dir).save(schemas.SALES_SUMMARY, summary)


def aftersales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write visits and priority per year and vehicle, without validating the mart's primary key."""
    visit_totals = marts.build_service_groups(
        marts.ServiceTables.of(Extract(spark, data_dir))
    )
    summary = marts.build_service_mart(visit_totals, run_time)
    return Warehouse(spark, warehouse_dir).save(schemas.SERVICE_SUMMARY, summary)


def bootstrap_raw_tables(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Recreate and bulk-load the four source tables, and return the metrics for each load."""
    load_results = bootstrap.load_source_tables(
        Extract(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return create_small_df(spark, load_results, bootstrap.LOAD_RESULT_DDL)


def sort_sales_summary(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Write the sales mart as a report sorted by month, class and model."""
    mart = marts.compute_monthly_revenue(
        cleaning.get_valid_sales(Extract(spark, data_dir).sales)
    )
    output_dir = report_dir or new_scratch_path(spark, "sales-report")
    return delivery.write_report(delivery.build_sales_report(mart), output_dir)


def sort_service_summary(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Write the after-sales mart as a report sorted by year and visit count, both descending."""
    mart = marts.to_service_mart_rows(
        marts.build_service_groups(marts.ServiceTables.of(Extract(spark, data_dir)))
    )
    output_dir = report_dir or new_scratch_path(spark, "service-report")
    return delivery.write_report(delivery.build_service_report(mart), output_dir)
