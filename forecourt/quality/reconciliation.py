"""Source-to-mart reconciliation that accounts for every excluded raw row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from forecourt.functions.aggregates import exact_sum, widen
from forecourt.functions.dates import month_period, year_period
from forecourt.functions.labels import service_priority
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import fold_spelling
from forecourt.operators.grouping import group_by_normalized_text
from forecourt.operators.joins import lookup
from forecourt.plans.cleaning import SALE_KEY, flag_vin_in_sales, add_clean_price
from forecourt.plans.marts import (
    ServiceTables,
    get_customer_contacts,
    to_service_mart_rows,
    filter_sold_vehicles,
    join_contacts,
)


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def reconcile_revenue(sales: DataFrame) -> DataFrame:
    """Break down monthly raw sales into unpriced, duplicate and counted rows and amounts."""
    row_count = col("count")
    price = widen(col("price_clean"))
    has_price = price.isNotNull()
    return (
        add_clean_price(sales)
        .groupBy(*SALE_KEY)
        .count()
        .groupBy(trunc("invoice_date", "month").alias("periode"))
        .agg(
            F.sum(row_count).alias("raw_rows"),
            _sum_where(~has_price, row_count).alias("unpriced_rows"),
            _sum_where(has_price, row_count - 1).alias("duplicate_rows"),
            count_if(has_price).alias("counted_rows"),
            exact_sum(price * row_count).alias("gross_total"),
            exact_sum(price * (row_count - 1)).alias("duplicate_total"),
            exact_sum(price).alias("mart_total"),
        )
        .withColumn("periode", month_period("periode"))
    )


def reconcile_visits(
    visits: DataFrame, sales: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Break down yearly raw visits by the first rule that excludes them from the mart."""
    period = year_period("service_date").alias("periode")
    visit_counts = visits.groupBy(period, "vin", "customer_id").agg(
        count("*").alias("rows"), count("service_ticket").alias("tickets")
    )
    address_flags = addresses.select("customer_id", lit(True).alias("addressed"))
    customer_flags = customers.select(
        col("id").alias("customer_id"), lit(True).alias("known")
    ).join(address_flags, "customer_id", "left")
    row_count = col("rows")
    ticket_count = col("tickets")
    is_sold = col("vin_in_sales")
    in_mart = is_sold & isnotnull("known")
    return (
        lookup(flag_vin_in_sales(visit_counts, sales), customer_flags, ["customer_id"])
        .groupBy("periode")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            _sum_where(~is_sold, row_count).alias("unknown_vin_rows"),
            _sum_where(is_sold & ~in_mart, row_count).alias("unknown_customer_rows"),
            _sum_where(in_mart, row_count - ticket_count).alias("no_ticket_rows"),
            _sum_where(in_mart, ticket_count).alias("counted_rows"),
            _sum_where(in_mart & isnull("addressed"), ticket_count).alias(
                "no_address_rows"
            ),
        )
    )


def find_key_conflicts(service_mart: DataFrame) -> DataFrame:
    """Return one merged row for each null or duplicate (year, VIN) key in the after-sales mart."""
    agg_exprs = [
        count("*").alias("mart_rows"),
        count_distinct("customer_name").alias("n_names"),
        F.sum("count_service").alias("count_service"),
    ]
    reason = when(isnull("periode") | isnull("vin"), "NULL_KEY").when(
        col("mart_rows") > 1, "REPEATED_KEY"
    )
    return (
        group_by_normalized_text(
            service_mart, ["periode"], {"vin": fold_spelling}, agg_exprs
        )
        .select(
            "periode",
            "vin",
            reason.alias("reason"),
            "mart_rows",
            "n_names",
            "count_service",
        )
        .filter(all_not_null("reason"))
        .withColumn("merged_priority", service_priority(col("count_service")))
    )


def build_resolved_service_mart(tables: ServiceTables) -> DataFrame:
    """Build the after-sales mart, resolving key conflicts instead of rejecting dated visits.

    Visits are aggregated per vehicle and year and attributed to the known customer with the latest
    service date. Ties are broken by the lowest customer id.
    """
    customer_ids = tables.customers.select(col("id").alias("customer_id"))
    visit_counts = (
        tables.visits.filter(all_not_null("vin", "service_date"))
        .groupBy(year_period("service_date").alias("periode"), "vin", "customer_id")
        .agg(
            count("service_ticket").alias("tickets"),
            F.max("service_date").alias("last_day"),
        )
    )
    recency_order = struct(-unix_date("last_day"), "customer_id")
    vehicle_years = (
        lookup(
            filter_sold_vehicles(visit_counts, tables.sales),
            customer_ids,
            ["customer_id"],
            "left_semi",
        )
        .groupBy(fold_spelling(col("vin")).alias("vehicle"), "periode")
        .agg(
            F.min("vin").alias("vin"),
            min_by("customer_id", recency_order).alias("customer_id"),
            F.sum("tickets").alias("count_service"),
        )
    )
    return to_service_mart_rows(
        join_contacts(
            vehicle_years, get_customer_contacts(tables.customers, tables.addresses)
        )
    )
