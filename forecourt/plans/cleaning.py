"""Build the clean layer. Cleaning only adds columns: every raw row and value is preserved."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from forecourt.functions.aggregates import ascending
from forecourt.functions.labels import customer_type
from forecourt.functions.parsing import (
    parse_date,
    parse_grouped_integer,
    parse_status,
    plausible_date,
)
from forecourt.functions.text import upper_trim
from forecourt.operators.columns import add_audit_timestamp, union_all
from forecourt.operators.duplicates import flag_duplicates, keep_first
from forecourt.operators.joins import flag_exists
from forecourt.schemas import (
    AFTER_SALES_CLEAN,
    AFTER_SALES_RAW,
    CUSTOMERS_CLEAN,
    CUSTOMERS_RAW,
    SALES_CLEAN,
    SALES_RAW,
)
from forecourt.session import run_concurrently
from forecourt.sources import Source, Store

log = logging.getLogger(__name__)

CLEAN_TABLES = (CUSTOMERS_CLEAN, SALES_CLEAN, AFTER_SALES_CLEAN)

# Deduplication key for sales. The VIN is excluded because it is often mistyped when an invoice
# is re-entered.
SALE_KEY = ("customer_id", "model", "invoice_date", "price_clean")

# Among duplicate rows of a sale, the first in this sort order is the original.
ENTRY_ORDER = ("created_at", "vin", "price")


def add_clean_customer_columns(customers: DataFrame, today: date) -> DataFrame:
    """Add the parsed birth date `dob_clean`, its parse status `dob_flag`, and `customer_type`."""
    return (
        customers.withColumn("dob_clean", parse_date(col("dob")))
        .withColumn("dob_clean", plausible_date(col("dob_clean"), today))
        .withColumn("dob_flag", parse_status(col("dob"), col("dob_clean")))
        .withColumn("customer_type", customer_type(col("name")))
    )


def add_clean_price(sales: DataFrame) -> DataFrame:
    """Add `price_clean`: the numeric price, or null if it cannot be parsed."""
    return sales.withColumn("price_clean", parse_grouped_integer(col("price")))


def flag_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Add `price_clean` and `is_duplicate`, which is true on all but the original of each sale."""
    return flag_duplicates(add_clean_price(sales), SALE_KEY, ENTRY_ORDER)


def flag_vin_in_sales(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `vin_in_sales`, true if the exact VIN appears in any sales row, including duplicates."""
    return flag_exists(visits, sales, ["vin"], "vin_in_sales")


def filter_valid_sales(flagged_sales: DataFrame) -> DataFrame:
    """Filter clean sales to the rows that count as revenue: non-duplicates with a valid price."""
    return flagged_sales.filter(~col("is_duplicate") & isnotnull("price_clean"))


def get_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the `SALE_KEY` columns of the sales that count as revenue, directly from raw sales.

    Duplicates are identical in these columns, so there is no need to identify the original: one
    hash aggregate replaces `flag_duplicate_sales` and `filter_valid_sales`.
    """
    return (
        add_clean_price(sales)
        .select(*SALE_KEY)
        .filter(isnotnull("price_clean"))
        .distinct()
    )


def get_standardized_sales(sales: DataFrame) -> DataFrame:
    """Return the output of `get_valid_sales` with model names standardized for analytics."""
    return get_valid_sales(sales).withColumn("model", upper_trim("model"))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Return the full rows that `flag_duplicate_sales` leaves unflagged, using a single aggregate.

    Rows without a valid price are included.
    """
    return keep_first(
        add_clean_price(sales), SALE_KEY, [ascending(name) for name in ENTRY_ORDER]
    )


def build_clean_table(source: Source, table: str, run_time: datetime) -> DataFrame:
    """Build one clean table. Each depends only on raw tables."""
    if table == CUSTOMERS_CLEAN:
        df = add_clean_customer_columns(
            source.read(CUSTOMERS_RAW.name), run_time.date()
        )
    elif table == SALES_CLEAN:
        df = flag_duplicate_sales(source.read(SALES_RAW.name))
    elif table == AFTER_SALES_CLEAN:
        df = flag_vin_in_sales(
            source.read(AFTER_SALES_RAW.name), source.read(SALES_RAW.name)
        )
    else:
        raise ValueError(f"{table} is not one of {', '.join(CLEAN_TABLES)}")
    return add_audit_timestamp(df, "cleaned_at", run_time)


def _get_table_metrics(table: str) -> dict[str, Column]:
    """Return the conditions to count, by metric name. `flagged` matches rows that need review."""
    if table == SALES_CLEAN:
        return {"flagged": col("is_duplicate"), "unpriced": isnull("price_clean")}
    if table == AFTER_SALES_CLEAN:
        return {"flagged": ~col("vin_in_sales")}
    labels = {
        "dob_flag": ("OK", "INVALID_VALUE", "NULL"),
        "customer_type": ("INDIVIDUAL", "CORPORATE", "UNKNOWN"),
    }
    return {"flagged": col("dob_flag") != "OK"} | {
        f"{name}_{value}": col(name) == value
        for name in labels
        for value in labels[name]
    }


def refresh_clean_tables(
    source: Source,
    store: Store,
    run_time: datetime,
    tables: Sequence[str] = CLEAN_TABLES,
) -> dict[str, Mapping[str, int]]:
    """Replace the clean tables in `store`; if any table fails to build, none are changed.

    Returns and logs the counts of each written table. `flagged` counts customers without a valid
    birth date, duplicate sales, and visits with an unknown VIN.
    """
    store.replace_all(
        {table: build_clean_table(source, table, run_time) for table in tables}
    )

    def collect_metrics(table: str) -> dict[str, int]:
        counts = [
            count_if(condition).alias(name)
            for name, condition in _get_table_metrics(table).items()
        ]
        return store.read(table).agg(count("*").alias("rows"), *counts).first().asDict()

    metrics = dict(zip(tables, run_concurrently(store.spark, collect_metrics, tables)))
    for table, counts in metrics.items():
        log.info("Wrote %s: %s", table, counts)
    return metrics


def get_clean_table_stats(store: Source) -> DataFrame:
    """Return the row, column and flagged-row counts of each stored clean table."""

    def compute_stats(table: str) -> DataFrame:
        df = store.read(table)
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            count_if(_get_table_metrics(table)["flagged"]).alias("n_flagged"),
        )

    return union_all(map(compute_stats, CLEAN_TABLES))
