"""Address jobs that run on a directory of raw Parquet tables.

Tables are written to `warehouse_dir`, which defaults to a new directory in the session's shared
storage. If the warehouse has no address table, it is seeded from the input `customer_addresses`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.addresses import history, merging, parts, places
from forecourt.defaults import RUN_TIME
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Warehouse


def merge_address_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert each customer's latest staged update into the address table."""
    extract = Extract(spark, data_dir)
    table = merging.get_or_create_address_table(
        Warehouse(spark, warehouse_dir), extract.addresses
    )
    return merging.merge_updates(table, extract.address_updates, run_time)


def append_new_addresses(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the first address of each new customer, continuing the table's id sequence."""
    extract = Extract(spark, data_dir)
    table = merging.get_or_create_address_table(
        Warehouse(spark, warehouse_dir), extract.addresses
    )
    merging.append_first_addresses(table, extract.address_updates)
    return table.read()


def address_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each customer's address history with validity dates (SCD Type 2)."""
    extract = Extract(spark, data_dir)
    versions = history.build_address_history(extract.address_updates, extract.addresses)
    return Warehouse(spark, warehouse_dir).save("address_history", versions)


def address_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each service visit to the customer's address as of the service date."""
    extract = Extract(spark, data_dir)
    return history.join_addresses_as_of_visit(
        extract.visits, extract.address_updates, extract.addresses
    )


def address_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and late file drops, with counts of new, changed and unchanged addresses."""
    extract = Extract(spark, data_dir)
    return history.audit_drops(extract.address_updates, extract.addresses)


def late_drop_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale addresses written by a late-arriving drop, and the addresses to restore."""
    return history.find_stale_addresses(Extract(spark, data_dir).address_updates)


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize city and province spellings, and flag provinces that are unusual for the city."""
    return places.standard_places(Extract(spark, data_dir).addresses)


def parse_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored address into street, house number, block, neighbourhood and remarks."""
    addresses = Extract(spark, data_dir).addresses
    return parts.split_addresses(addresses.select("customer_id", "address"))


def address_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households by address, to avoid duplicate mailings."""
    return parts.assign_households(Extract(spark, data_dir).addresses)
