"""Incremental load jobs. Each reads a directory of raw Parquet tables.

Rows created before `cutover` are history; all others, including undated rows, form the batch. If
a table is missing from the warehouse, it is built from history before the batch is applied. The
warehouse is at `warehouse_dir`, which defaults to a new directory in the session's shared storage.
Rerunning a job with the same warehouse and cutover is a no-op.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from forecourt.addresses.merging import merge_updates, get_or_create_address_table
from forecourt.defaults import CUTOVER, RUN_TIME
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.incremental.sales import BY_MONTH, append_sales, update_sales_mart
from forecourt.incremental.service import update_service_mart, update_visits
from forecourt.operators.columns import add_audit_timestamp
from forecourt.plans import cleaning, marts
from forecourt.schemas import (
    AFTER_SALES_CLEAN,
    SALES_CLEAN,
    SALES_SUMMARY,
    SERVICE_SUMMARY,
    SERVICE_VISIT_COUNTS,
)
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Batch, Warehouse


def _split_at_cutover(
    rows: DataFrame, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    is_history = col("created_at") < timestamp_ntz_literal(cutover)
    return rows.filter(is_history), rows.filter(~is_history | isnull("created_at"))


def _cutover_batch(cutover: datetime) -> Batch:
    return Batch(f"entered since {cutover}")


def incremental_clean_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutover: datetime = CUTOVER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the batch's sales to the clean table, flagging duplicates against history."""
    history, new_sales = _split_at_cutover(Extract(spark, data_dir).sales, cutover)
    table = Warehouse(spark, warehouse_dir).table(SALES_CLEAN)
    if not table.exists:
        flagged = add_audit_timestamp(
            cleaning.flag_duplicate_sales(history), "cleaned_at", cutover
        )
        table.replace(flagged, partition_by=BY_MONTH)
    return append_sales(table, new_sales, _cutover_batch(cutover), run_time)


def incremental_clean_after_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutover: datetime = CUTOVER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the batch's visits to the clean table, and correct flags for late-arriving sales."""
    extract = Extract(spark, data_dir)
    history, new_visits = _split_at_cutover(extract.visits, cutover)
    table = Warehouse(spark, warehouse_dir).table(AFTER_SALES_CLEAN)
    if not table.exists:
        old_sales, _ = _split_at_cutover(extract.sales, cutover)
        flagged = add_audit_timestamp(
            cleaning.flag_vin_in_sales(history, old_sales), "cleaned_at", cutover
        )
        table.replace(flagged, partition_by="vin_in_sales")
    return update_visits(
        table, new_visits, extract.sales, _cutover_batch(cutover), run_time
    ).drop("cleaned_at")


def incremental_sales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutover: datetime = CUTOVER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the stored sales mart and return the changed totals, flagging restated months."""
    history, new_sales = _split_at_cutover(Extract(spark, data_dir).sales, cutover)
    mart = Warehouse(spark, warehouse_dir).table(SALES_SUMMARY)
    if not mart.exists:
        rows = marts.build_sales_mart(cleaning.get_valid_sales(history), cutover)
        mart.replace(rows, partition_by="periode")
    changes = update_sales_mart(
        mart,
        cleaning.add_clean_price(history),
        new_sales,
        _cutover_batch(cutover),
        run_time,
    )
    is_closed_period = coalesce(col("periode") < f"{cutover:%Y-%m}", lit(False))
    return changes.withColumn("restated", is_closed_period)


def incremental_aftersales_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutover: datetime = CUTOVER,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply new visits, sales and addresses to the after-sales mart and return the changed rows."""
    extract = Extract(spark, data_dir)
    old_visits, new_visits = _split_at_cutover(extract.visits, cutover)
    old_sales, new_sales = _split_at_cutover(extract.sales, cutover)
    warehouse = Warehouse(spark, warehouse_dir)
    mart = warehouse.table(SERVICE_SUMMARY)
    visit_counts = warehouse.table(SERVICE_VISIT_COUNTS)
    if not visit_counts.exists:
        visit_counts.replace(marts.preaggregate_visits(old_visits))
    if not mart.exists:
        contacts = marts.get_customer_contacts(extract.customers, extract.addresses)
        enriched = marts.join_contacts(
            marts.filter_sold_vehicles(visit_counts.read(), old_sales), contacts
        )
        rows = marts.build_service_mart(marts.aggregate_visit_counts(enriched), cutover)
        mart.replace(rows, partition_by="periode", rebalance=False)
    addresses = get_or_create_address_table(warehouse, extract.addresses)
    if not addresses.has_applied(_cutover_batch(cutover)):
        merge_updates(
            addresses, extract.address_updates, run_time, [_cutover_batch(cutover)]
        )
    return update_service_mart(
        mart,
        visit_counts,
        marts.ServiceTables(
            new_visits, extract.sales, extract.customers, addresses.read()
        ),
        _cutover_batch(cutover),
        run_time,
        new_sales=new_sales,
        changed_customers=extract.address_updates,
    )
