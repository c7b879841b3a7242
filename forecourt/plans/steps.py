"""Individual steps of the core jobs, each run on a directory of raw Parquet tables.

Use these to inspect intermediate results when debugging a mart. They call the same functions as
the jobs. Steps that write tables use a new temporary warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.addresses.merging import (
    FEED_ORDER,
    get_latest_updates,
    merge_addresses,
    get_or_create_address_table,
)
from forecourt.defaults import RUN_TIME
from forecourt.functions import dates, labels, parsing, text
from forecourt.functions.nulls import all_not_null
from forecourt.operators import columns, joins, upsert
from forecourt.plans import cleaning, marts, publishing
from forecourt.schemas import ADDRESS_PARTS, CUSTOMER_ADDRESSES
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Warehouse


def scan_table(
    spark: SparkSession, data_dir: str, *, table: str = "sales_raw"
) -> DataFrame:
    """Read all rows and columns of a raw table."""
    return Extract(spark, data_dir).read(table)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the address table from its declared schema and load the existing addresses."""
    table = (
        Warehouse(spark).table(CUSTOMER_ADDRESSES.name).ensure(CUSTOMER_ADDRESSES.ddl)
    )
    table.append(Extract(spark, data_dir).addresses)
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged address rows by column name, leaving `id` and `ingested_at` null."""
    table = Warehouse(spark).table("address_inserts").ensure(CUSTOMER_ADDRESSES.ddl)
    table.append(
        Extract(spark, data_dir).address_updates.drop(*FEED_ORDER, "landed_at")
    )
    return table.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales table, then overwrite it in place with a numeric price column added."""
    warehouse = Warehouse(spark)
    stored_sales = warehouse.save("sales", Extract(spark, data_dir).sales)
    return warehouse.save("sales", cleaning.add_clean_price(stored_sales))


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the staged address fields, preserving the existing timestamps."""
    extract = Extract(spark, data_dir)
    batch = get_latest_updates(extract.address_updates).select(
        "customer_id", *ADDRESS_PARTS
    )
    return merge_addresses(
        get_or_create_address_table(Warehouse(spark), extract.addresses), batch
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate address ids for new customers in the staged rows."""
    extract = Extract(spark, data_dir)
    keys = (
        extract.address_updates.select("customer_id")
        .filter(all_not_null("customer_id"))
        .distinct()
    )
    return upsert.new_rows(extract.addresses, keys, "customer_id", ["customer_id"])


def refresh_mart(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish and return the sales mart, quarantining rows that violate its constraints."""
    warehouse = Warehouse(spark)
    mart = marts.build_sales_mart(
        cleaning.get_valid_sales(Extract(spark, data_dir).sales), run_time
    )
    validated = publishing.vet(warehouse, schemas.SALES_MART, mart)
    publishing.publish(warehouse, validated, publishing.Mode.QUARANTINE)
    return warehouse.read(schemas.SALES_MART.name)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip surrounding whitespace from every string column of the staged address rows."""
    return columns.strip_strings(Extract(spark, data_dir).address_updates)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged address rows with a null `customer_id`."""
    return Extract(spark, data_dir).address_updates.filter(all_not_null("customer_id"))


def drop_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the source `id` from address rows so they can be loaded into another table."""
    return Extract(spark, data_dir).addresses.drop("id")


def stamp_audit_time(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the run time to staged address rows as `ingested_at`."""
    return columns.add_audit_timestamp(
        Extract(spark, data_dir).address_updates, "ingested_at", run_time
    )


def keep_last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned address update for each customer."""
    return get_latest_updates(Extract(spark, data_dir).address_updates)


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw birth date strings without checking plausibility."""
    parsed = parsing.parse_date(col("dob")).alias("dob_parsed")
    return Extract(spark, data_dir).customers.select("id", "dob", parsed)


def null_implausible_date(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse birth dates and add `dob_clean`, which is null for placeholder and future dates."""
    plausible = parsing.plausible_date(col("dob_parsed"), run_time.date())
    return parse_date_multi(spark, data_dir).withColumn("dob_clean", plausible)


def flag_parse_status(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Flag each raw birth date as valid, invalid or missing."""
    customers = cleaning.add_clean_customer_columns(
        Extract(spark, data_dir).customers, run_time.date()
    )
    return customers.select("id", "dob", "dob_flag")


def classify_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by the legal entity keywords in their names."""
    customer_type = labels.customer_type(col("name")).alias("customer_type")
    return Extract(spark, data_dir).customers.select("id", "name", customer_type)


def parse_grouped_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw price strings as integers."""
    return cleaning.add_clean_price(
        Extract(spark, data_dir).sales.select("vin", "price")
    )


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales rows that duplicate an earlier row."""
    return cleaning.flag_duplicate_sales(Extract(spark, data_dir).sales)


def filter_countable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows that count as revenue."""
    valid_sales = cleaning.filter_valid_sales(flag_duplicates(spark, data_dir))
    return valid_sales.select(*cleaning.SALE_KEY, "vin", "price", "created_at")


def month_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting month of each sale."""
    period = dates.month_period("invoice_date").alias("periode")
    return Extract(spark, data_dir).sales.select("vin", "invoice_date", period)


def band_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a price class to each sale."""
    parsed_prices = parse_grouped_integer(spark, data_dir)
    return parsed_prices.withColumn("class", labels.price_class(col("price_clean")))


def sum_sales_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and sales counts at the grain of the sales mart."""
    return marts.compute_monthly_revenue(
        cleaning.get_valid_sales(Extract(spark, data_dir).sales)
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct VINs in sales, including null if present."""
    return Extract(spark, data_dir).sales.select("vin").distinct()


def flag_key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's ticket and VIN, flagging whether the VIN exists in sales."""
    extract = Extract(spark, data_dir)
    return cleaning.flag_vin_in_sales(
        extract.visits.select("service_ticket", "vin"), extract.sales
    )


def filter_known_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose VIN exists in sales."""
    extract = Extract(spark, data_dir)
    return marts.filter_sold_vehicles(extract.visits, extract.sales)


def join_service_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join visits to customers to add the customer name."""
    extract = Extract(spark, data_dir)
    customer_names = extract.customers.select(col("id").alias("customer_id"), "name")
    return joins.lookup(extract.visits, customer_names, ["customer_id"], "inner")


def left_join_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each visit to its customer's current address."""
    extract = Extract(spark, data_dir)
    current_addresses = extract.addresses.select("customer_id", *ADDRESS_PARTS)
    return joins.lookup(extract.visits, current_addresses, ["customer_id"])


def year_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting year of each visit."""
    period = dates.year_period("service_date").alias("periode")
    return Extract(spark, data_dir).visits.select(
        "service_ticket", "service_date", period
    )


def count_services_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count services per after-sales mart group, keeping the untrimmed address grouping keys."""
    return marts.build_service_groups(marts.ServiceTables.of(Extract(spark, data_dir)))


def band_service_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a priority to the pre-aggregated ticket count of each year, VIN and customer."""
    visit_counts = marts.preaggregate_visits(Extract(spark, data_dir).visits)
    return visit_counts.withColumn(
        "priority", labels.service_priority(col("count_service"))
    )


def join_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's non-blank address parts into a single line."""
    full_address = text.join_nonblank(ADDRESS_PARTS).alias("address")
    return Extract(spark, data_dir).addresses.select("customer_id", full_address)
