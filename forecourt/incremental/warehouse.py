"""Apply an incremental batch across the warehouse's tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.addresses.merging import merge_updates, get_or_create_address_table
from forecourt.incremental.sales import (
    append_sales,
    read_affected_months,
    update_sales_mart,
)
from forecourt.incremental.service import update_service_mart, update_visits
from forecourt.plans.cleaning import CLEAN_TABLES, build_clean_table
from forecourt.plans.marts import (
    ServiceTables,
    build_marts_from_clean,
    preaggregate_visits,
)
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Batch, Table, Warehouse

log = logging.getLogger(__name__)

# Maps each mart to the summary table that holds its rows before key validation.
SUMMARIES = {
    schemas.SALES_MART.name: schemas.SALES_SUMMARY,
    schemas.SERVICE_MART.name: schemas.SERVICE_SUMMARY,
}


def _input_versions(warehouse: Warehouse) -> list[Batch]:
    """Return the current input table versions, which a summary records once it is up to date."""
    table_names = [*CLEAN_TABLES, schemas.CUSTOMER_ADDRESSES.name]
    return [
        Batch(f"version of {name}", warehouse.table(name).version.number)
        for name in table_names
    ]


def _rebuild_stale_summaries(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild summaries that are missing, or whose inputs were changed by another job."""
    versions = _input_versions(warehouse)
    rebuilt = {
        SUMMARIES[mart]: df
        for mart, df in build_marts_from_clean(warehouse, run_time).items()
    }
    rebuilt[schemas.SERVICE_VISIT_COUNTS] = preaggregate_visits(
        warehouse.read(schemas.AFTER_SALES_CLEAN)
    )
    for name, df in rebuilt.items():
        summary = warehouse.table(name)
        if not all(map(summary.has_applied, versions)):
            is_clustered_by_year = name == schemas.SERVICE_SUMMARY
            summary.replace(
                df, versions, partition_by="periode", rebalance=not is_clustered_by_year
            )


def _append_registrations(table: Table, customers: DataFrame, batch: Batch) -> None:
    table.append(customers.join(table.read().select("id"), "id", "left_anti"), [batch])


def _append_raw_rows(warehouse: Warehouse, extract: Extract, batch: Batch) -> None:
    """Append the batch to any existing raw tables, so that a full rebuild loses no data."""
    if (customers := warehouse.table(schemas.CUSTOMERS_RAW.name)).exists:
        _append_registrations(customers, extract.customers, batch)
    for spec in (schemas.SALES_RAW, schemas.AFTER_SALES_RAW):
        if (table := warehouse.table(spec.name)).exists:
            table.append(extract.read(spec.name), [batch])


def apply_batch(
    warehouse: Warehouse, extract: Extract, batch: Batch, run_time: datetime
) -> None:
    """Load new customers, sales, visits and addresses into a warehouse that has clean tables.

    The new rows must have been created after the stored ones; existing customer records are left
    unchanged. The clean tables and both summaries then match the result of a full rebuild.
    To recover from an interrupted run, retry the batch: tables that committed it are unchanged.
    """
    addresses = get_or_create_address_table(warehouse)
    customers, sales, visits = map(warehouse.table, CLEAN_TABLES)
    is_first_attempt = not customers.has_applied(batch)
    if is_first_attempt:
        _rebuild_stale_summaries(warehouse, run_time)
    sales_summary, service_summary = map(warehouse.table, SUMMARIES.values())
    visit_counts = warehouse.table(schemas.SERVICE_VISIT_COUNTS)

    _append_raw_rows(warehouse, extract, batch)
    _append_registrations(
        customers, build_clean_table(extract, schemas.CUSTOMERS_CLEAN, run_time), batch
    )
    # Update the summary first, because it deduplicates against the clean sales before this batch.
    update_sales_mart(
        sales_summary,
        read_affected_months(sales, extract.sales),
        extract.sales,
        batch,
        run_time,
    )
    append_sales(sales, extract.sales, batch, run_time)
    update_visits(visits, extract.visits, sales.read(), batch, run_time)
    if not addresses.has_applied(batch):
        merge_updates(addresses, extract.address_updates, run_time, [batch])
    new_customer_ids = extract.customers.select(col("id").alias("customer_id"))
    update_service_mart(
        service_summary,
        visit_counts,
        ServiceTables(extract.visits, sales.read(), customers.read(), addresses.read()),
        batch,
        run_time,
        new_sales=extract.sales,
        changed_customers=new_customer_ids.union(
            extract.address_updates.select("customer_id")
        ),
    )
    if is_first_attempt:
        for summary in (sales_summary, service_summary, visit_counts):
            summary.publish(summary.version, _input_versions(warehouse))
    log.info("Applied %s to %s", batch.name, warehouse.root)
