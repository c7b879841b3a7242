"""The two reporting marts: monthly revenue, and yearly service visits per vehicle.

Cleaning compares strings exactly, but the marts are case- and accent-insensitive. Both therefore
aggregate twice: a cheap pass on exact values, then a pass by normalized text on the smaller result.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from forecourt import schemas
from forecourt.functions.aggregates import exact_sum, widen
from forecourt.functions.dates import month_period, year_period
from forecourt.functions.labels import price_class, service_priority
from forecourt.functions.text import (
    Normalizer,
    collation_normalizer,
    fold_spelling,
    join_nonblank,
    ignore_trailing_spaces,
)
from forecourt.operators.columns import add_audit_timestamp
from forecourt.operators.grouping import repartition_by_group, group_by_normalized_text
from forecourt.operators.joins import lookup
from forecourt.plans.cleaning import filter_valid_sales, get_valid_sales
from forecourt.schemas import ADDRESS_PARTS
from forecourt.sources import Source

# The sales mart is small, so it can afford to group by the same collation its report is sorted by.
MODEL_COLLATION = "UNICODE_CI_AI"
_MODEL_NORMALIZER = collation_normalizer(MODEL_COLLATION)


def aggregate_revenue(
    subtotals: DataFrame,
    amount_cols: Sequence[str] = ("total", "n_sales"),
    fold: Normalizer = _MODEL_NORMALIZER,
) -> DataFrame:
    """Sum subtotals into one row per month, price class and model."""
    sums = [exact_sum(col(name)).alias(name) for name in amount_cols]
    return group_by_normalized_text(
        subtotals, ["periode", "class"], {"model": fold}, sums
    )


def compute_monthly_revenue(
    valid_sales: DataFrame, fold: Normalizer = _MODEL_NORMALIZER
) -> DataFrame:
    """Compute `total` and `n_sales` of valid sales per month, price class and model.

    Each sale is classified by its own price. Null dates and models form their own groups.
    """
    price = col("price_clean")
    subtotals = valid_sales.groupBy(
        trunc("invoice_date", "month").alias("month"),
        price_class(price).alias("class"),
        "model",
    ).agg(F.sum(widen(price)).alias("total"), count("*").alias("n_sales"))
    with_period = subtotals.withColumn("periode", month_period("month"))
    return aggregate_revenue(with_period, fold=fold)


def build_sales_mart(
    valid_sales: DataFrame, run_time: datetime, fold: Normalizer = _MODEL_NORMALIZER
) -> DataFrame:
    """Build the sales mart from valid sales."""
    return add_audit_timestamp(
        compute_monthly_revenue(valid_sales, fold).drop("n_sales"),
        "updated_at",
        run_time,
    )


def preaggregate_visits(visits: DataFrame) -> DataFrame:
    """Count tickets per year, VIN and customer, so that downstream joins shuffle fewer rows."""
    return visits.groupBy(
        year_period("service_date").alias("periode"), "vin", "customer_id"
    ).agg(count("service_ticket").alias("count_service"))


def get_sold_vins(sales: DataFrame) -> DataFrame:
    """Return the distinct, unnormalized `vin` values in sales, including null."""
    return sales.select("vin").distinct()


def among(df: DataFrame, vins: DataFrame) -> DataFrame:
    """Filter to rows whose VIN is in `vins`, as returned by `get_sold_vins`."""
    return lookup(df, vins, ["vin"], "left_semi", match_nulls=True)


def filter_sold_vehicles(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter to rows whose exact VIN appears in sales, using null-safe equality."""
    return among(df, get_sold_vins(sales))


def get_customer_contacts(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each customer's name and current address."""
    names = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer_name")
    )
    return names.join(
        addresses.select("customer_id", *ADDRESS_PARTS), "customer_id", "left"
    )


def join_contacts(visit_counts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Replace `customer_id` with the name and current address, dropping unmatched customers."""
    return lookup(visit_counts, contacts, ["customer_id"], "inner").drop("customer_id")


def aggregate_visit_counts(
    visit_counts: DataFrame,
    fold: Normalizer = fold_spelling,
    vin_fold: Normalizer | None = None,
) -> DataFrame:
    """Sum partial visit counts into one row per year, VIN, name and untrimmed address.

    The input should be pre-aggregated to a few rows per group. The output is clustered by year.
    """
    normalizers = {"vin": vin_fold or fold} | dict.fromkeys(
        ["customer_name", *ADDRESS_PARTS], fold
    )
    total_visits = F.sum("count_service").alias("count_service")
    # Also partition by name to avoid skew from placeholder VINs shared by many customers.
    partitioned = repartition_by_group(
        visit_counts, ["periode"], {"vin": normalizers["vin"], "customer_name": fold}
    )
    return group_by_normalized_text(
        partitioned, ["periode"], normalizers, [total_visits]
    )


def to_service_mart_rows(visit_totals: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert `aggregate_visit_counts` output to mart rows with a one-line address and a priority."""
    return visit_totals.select(
        "periode",
        "vin",
        "customer_name",
        join_nonblank(ADDRESS_PARTS).alias("address"),
        col("count_service").cast("int"),
        service_priority(col("count_service")).alias("priority"),
        *extra_cols,
    )


class ServiceTables(NamedTuple):
    """The raw input tables for the after-sales mart."""

    visits: DataFrame
    sales: DataFrame
    customers: DataFrame
    addresses: DataFrame

    @classmethod
    def of(cls, source: Source) -> "ServiceTables":
        """Read the four tables from `source`."""
        return cls(
            source.read(schemas.AFTER_SALES_RAW.name),
            source.read(schemas.SALES_RAW.name),
            source.read(schemas.CUSTOMERS_RAW.name),
            source.read(schemas.CUSTOMER_ADDRESSES.name),
        )


def build_customer_visit_counts(raw_tables: ServiceTables) -> DataFrame:
    """Return visit counts for sold vehicles, with contact details of the customer on the tickets."""
    visit_counts = filter_sold_vehicles(
        preaggregate_visits(raw_tables.visits), raw_tables.sales
    )
    return join_contacts(
        visit_counts, get_customer_contacts(raw_tables.customers, raw_tables.addresses)
    )


def build_service_groups(
    raw_tables: ServiceTables, fold: Normalizer = fold_spelling
) -> DataFrame:
    """Compute the visit totals for the after-sales mart directly from the raw tables."""
    return aggregate_visit_counts(build_customer_visit_counts(raw_tables), fold)


def build_service_mart(visit_totals: DataFrame, run_time: datetime) -> DataFrame:
    """Build the after-sales mart. A vehicle serviced under two customer names has two rows."""
    return add_audit_timestamp(
        to_service_mart_rows(visit_totals), "updated_at", run_time
    )


def build_marts_from_raw(source: Source, run_time: datetime) -> dict[str, DataFrame]:
    """Build both marts, keyed by table name, from the raw tables, bypassing the clean layer."""
    valid_sales = get_valid_sales(source.read(schemas.SALES_RAW.name))
    return {
        schemas.SALES_MART.name: build_sales_mart(valid_sales, run_time),
        schemas.SERVICE_MART.name: build_service_mart(
            build_service_groups(ServiceTables.of(source)), run_time
        ),
    }


def build_marts_from_clean(
    store: Source, run_time: datetime, *, padded_keys: bool = False
) -> dict[str, DataFrame]:
    """Build both marts, keyed by table name, from the stored clean tables and addresses.

    With `padded_keys`, models and VINs that differ only in trailing spaces are grouped together, as
    primary key constraints in many databases require (PAD SPACE semantics).
    """
    model_normalizer, vin_normalizer = (
        ignore_trailing_spaces(f) if padded_keys else f
        for f in (_MODEL_NORMALIZER, fold_spelling)
    )
    valid_sales = filter_valid_sales(store.read(schemas.SALES_CLEAN))
    visit_counts = join_contacts(
        preaggregate_visits(
            store.read(schemas.AFTER_SALES_CLEAN).filter("vin_in_sales")
        ),
        get_customer_contacts(
            store.read(schemas.CUSTOMERS_CLEAN),
            store.read(schemas.CUSTOMER_ADDRESSES.name),
        ),
    )
    visit_totals = aggregate_visit_counts(visit_counts, vin_fold=vin_normalizer)
    return {
        schemas.SALES_MART.name: build_sales_mart(
            valid_sales, run_time, model_normalizer
        ),
        schemas.SERVICE_MART.name: build_service_mart(visit_totals, run_time),
    }
