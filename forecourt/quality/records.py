"""Data quality checks for duplicate sales, duplicate service tickets and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    year,
)

from forecourt.functions.aggregates import ascending, latest_first, narrow, widen
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import upper_trim
from forecourt.operators.joins import broadcast_if_small, lookup
from forecourt.operators.ranking import lower_median
from forecourt.plans.cleaning import (
    SALE_KEY,
    get_valid_sales,
    deduplicate_sales,
    add_clean_price,
)


def summarize_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return one row per duplicated sale key, with the revenue excluded from the mart.

    `kind` distinguishes a re-entered invoice (SAME_VEHICLE) from a fleet purchase at a single price
    (DIFFERENT_VEHICLES). The deduplication rule treats both as duplicates.
    """
    n_rows, n_vins = col("n_rows"), col("n_vins")
    kind = when(n_vins <= 1, "SAME_VEHICLE").when(
        n_vins == n_rows, "DIFFERENT_VEHICLES"
    )
    return (
        add_clean_price(sales)
        .groupBy(*SALE_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("vin").alias("n_vins"),
            F.min("created_at").alias("first_entered"),
            F.max("created_at").alias("last_entered"),
        )
        .filter(n_rows > 1)
        .select(
            *SALE_KEY,
            n_rows,
            n_vins,
            kind.otherwise("MIXED").alias("kind"),
            narrow(widen(col("price_clean")) * (n_rows - 1)).alias("excluded_total"),
            "first_entered",
            "last_entered",
        )
    )


def get_latest_tickets(visits: DataFrame) -> DataFrame:
    """Return the latest record for each ticket, with its row, version and VIN counts.

    More than one VIN means the ticket number was reused for another vehicle. Most tickets have a
    single row and skip the expensive aggregations.
    """
    ticket_col = "service_ticket"
    detail_cols = ["vin", "customer_id", "model", "service_date", "service_type"]
    tickets = visits.filter(all_not_null(ticket_col)).select(
        ticket_col, *detail_cols, "created_at"
    )
    duplicate_keys = broadcast_if_small(
        tickets.groupBy(ticket_col).count().filter("count > 1").select(ticket_col)
    )
    one = lit(1).cast("bigint")
    single_row_tickets = lookup(
        tickets, duplicate_keys, [ticket_col], "left_anti"
    ).withColumns(
        {"n_rows": one, "n_versions": one, "n_vins": isnotnull("vin").cast("bigint")}
    )
    sort_key = struct(latest_first("created_at"), *map(ascending, detail_cols))
    return single_row_tickets.unionByName(
        lookup(tickets, duplicate_keys, [ticket_col], "left_semi")
        .groupBy(*tickets.columns)
        .count()
        .groupBy(ticket_col)
        .agg(
            min_by(struct(*detail_cols, "created_at"), sort_key).alias("latest"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            count_distinct("vin").alias("n_vins"),
        )
        .select(ticket_col, "latest.*", "n_rows", "n_versions", "n_vins")
    )


def with_median_price(sales: DataFrame) -> DataFrame:
    """Add `price_clean` and the `median_price` of valid sales for the same model and year."""
    group_keys = {"peer_model": upper_trim("model"), "peer_year": year("invoice_date")}
    valid_sales = get_valid_sales(sales).withColumns(group_keys)
    medians = broadcast_if_small(
        lower_median(valid_sales, list(group_keys), "price_clean", "median_price")
    )
    return lookup(
        add_clean_price(sales).withColumns(group_keys), medians, list(group_keys)
    ).drop(*group_keys)


def find_price_outliers(sales: DataFrame, factor: int = 2) -> DataFrame:
    """Return valid sales priced more than `factor` times above or below the model's yearly median.

    Duplicates of a sale share the same price and median, so the raw rows are filtered first and
    only the few outliers need to be deduplicated.
    """
    price = widen(col("price_clean"))
    median = widen(col("median_price"))
    direction = when(price * factor < median, "LOW").when(
        price > median * factor, "HIGH"
    )
    labeled_sales = with_median_price(sales).withColumn("direction", direction)
    outliers = labeled_sales.filter(all_not_null("direction"))
    raw_cols = ["vin", "customer_id", "model", "invoice_date", "price"]
    return deduplicate_sales(outliers).select(
        *raw_cols, "price_clean", "median_price", "direction"
    )
