"""Identity resolution jobs. Each reads a directory of raw Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.defaults import RUN_TIME
from forecourt.identity import clusters, matching
from forecourt.plans.cleaning import get_valid_sales, add_clean_customer_columns
from forecourt.session import materialize
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Warehouse

MASTER_CUSTOMERS = "master_customers"
MASTER_IDS = "master_customer_ids"


def duplicate_customers(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find duplicate customer registrations with the same or a slightly misspelled name."""
    customers = add_clean_customer_columns(
        Extract(spark, data_dir).customers, run_time.date()
    )
    return matching.find_duplicate_registrations(customers)


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resolve duplicate registrations into identity clusters using transitive matching."""
    extract = Extract(spark, data_dir)
    customers = add_clean_customer_columns(extract.customers, run_time.date())
    return clusters.resolve_identities(customers, extract.addresses)


def golden_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one master record per identity, and a mapping from customer id to master id."""
    extract = Extract(spark, data_dir)
    customers = add_clean_customer_columns(extract.customers, run_time.date())
    identities = clusters.resolve_identities(customers, extract.addresses)
    id_mapping = materialize(identities.select("id", "cluster_id"))
    master_records = clusters.build_master_records(
        id_mapping,
        customers,
        extract.addresses,
        get_valid_sales(extract.sales),
        extract.visits,
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace_all({MASTER_CUSTOMERS: master_records, MASTER_IDS: id_mapping})
    return warehouse.read(MASTER_CUSTOMERS)


def vehicle_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared vehicles, which cause split rows in the after-sales mart."""
    extract = Extract(spark, data_dir)
    return clusters.group_by_shared_vehicles(extract.sales, extract.visits)
