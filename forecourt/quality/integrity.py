"""Referential integrity checks, needed because foreign keys are not enforced."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from forecourt.functions.aggregates import ascending, latest_first
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import upper_trim
from forecourt.operators.columns import union_all
from forecourt.operators.duplicates import keep_first
from forecourt.operators.edits import find_one_edit_pairs
from forecourt.operators.joins import as_of_join, flag_exists, lookup
from forecourt.session import materialize


def find_unsold_vehicles(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Find serviced VINs missing from sales; `spelling_only` flags case or padding mismatches."""
    sold_vins = sales.select("vin").distinct()
    orphans = (
        lookup(visits, sold_vins, ["vin"], "left_anti", match_nulls=True)
        .groupBy("vin")
        .agg(
            count("*").alias("visits"),
            count_distinct("customer_id").alias("n_customers"),
            F.min("service_date").alias("first_service"),
            F.max("service_date").alias("last_service"),
        )
    )
    join_key = {"tidy": upper_trim("vin")}
    normalized_sales = sales.filter(all_not_null("vin")).withColumns(join_key)
    return flag_exists(
        orphans.withColumns(join_key), normalized_sales, ["tidy"], "spelling_only"
    ).drop("tidy")


def suggest_vins(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Suggest the most likely sold VIN within one edit of each orphan service VIN.

    Candidates sold to a customer who appears on the orphan VIN's visits rank first.
    """

    def normalize_vins(df: DataFrame) -> DataFrame:
        return df.select(upper_trim("vin").alias("vin"), "customer_id").filter(
            col("vin") != ""
        )

    sold_vins = normalize_vins(sales).select("vin").distinct()
    visit_counts = normalize_vins(visits).groupBy("vin", "customer_id").count()
    unmatched = materialize(lookup(visit_counts, sold_vins, ["vin"], "left_anti"))
    orphans = unmatched.groupBy("vin").agg(F.sum("count").alias("visits"))
    buyers = normalize_vins(sales).dropna().withColumnRenamed("vin", "candidate")
    candidates = lookup(
        unmatched,
        find_one_edit_pairs(orphans, sold_vins, "vin", "candidate"),
        ["vin"],
        "inner",
    )
    suggestions = (
        flag_exists(candidates, buyers, ["candidate", "customer_id"], "bought")
        .groupBy("vin")
        .agg(
            count_distinct("candidate").alias("n_candidates"),
            min_by("candidate", struct(~col("bought"), "candidate")).alias(
                "suggested_vin"
            ),
            bool_or("bought").alias("same_customer"),
        )
    )
    return orphans.join(suggestions, "vin")


def find_unknown_customers(
    customers: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find customer ids missing from `customers`, with row counts for each of `child_tables`."""
    references = union_all(
        df.select("customer_id", lit(True).alias(name))
        for name, df in child_tables.items()
    )
    return (
        references.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(*[count(name).alias(name) for name in child_tables])
        .join(
            customers.select(col("id").alias("customer_id")), "customer_id", "left_anti"
        )
    )


def check_visits_against_sales(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a `verdict` comparing each visit with its VIN's latest sale as of the service date."""
    dedup_order = [
        latest_first("created_at"),
        ascending("customer_id"),
        ascending("model"),
    ]
    dated_sales = sales.filter(all_not_null("vin", "invoice_date")).drop("price")
    daily_sales = keep_first(dated_sales, ["vin", "invoice_date"], dedup_order).select(
        "vin",
        "invoice_date",
        col("customer_id").alias("buyer_id"),
        upper_trim("model").alias("sold_model"),
    )
    # Add a null-dated sentinel row per VIN to match visits that precede its first sale.
    sales_history = union_all(
        [daily_sales, dated_sales.select("vin").distinct()]
    ).withColumn("sold", lit(True))
    verdict = (
        when(isnull("vin") | isnull("service_date"), "UNCHECKABLE")
        .when(isnull("sold"), "NEVER_SOLD")
        .when(isnull("invoice_date"), "BEFORE_SALE")
        .when(col("customer_id") != col("buyer_id"), "OTHER_CUSTOMER")
        .when(upper_trim("model") != col("sold_model"), "OTHER_MODEL")
        .otherwise("OK")
    )
    visit_columns = ["service_ticket", "vin", "customer_id", "service_date"]
    return as_of_join(
        visits, sales_history, "vin", "service_date", "invoice_date"
    ).select(*visit_columns, verdict.alias("verdict"), "buyer_id", "invoice_date")
