"""Reports on customer purchases and service activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, lead

from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import join_nonblank
from forecourt.reports.revenue import sales_aggregates
from forecourt.schemas import ADDRESS_PARTS


def build_customer_records(
    customers: DataFrame,
    addresses: DataFrame,
    valid_sales: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Return one row per cleaned customer, with their address, purchases and service activity.

    Each input has one row per customer by the time it is joined, so fleet customers cause no skew.
    """
    address_lines = addresses.select(
        "customer_id", join_nonblank(ADDRESS_PARTS).alias("address")
    )
    purchase_stats = valid_sales.groupBy("customer_id").agg(
        *sales_aggregates(), F.max("invoice_date").alias("last_purchase")
    )
    service_stats = visits.groupBy("customer_id").agg(
        count("*").alias("n_visits"),
        count_distinct("vin").alias("n_vehicles"),
        F.max("service_date").alias("last_service"),
    )
    records = customers.select("id", "name", "customer_type", "dob_clean")
    for df in (address_lines, purchase_stats, service_stats):
        records = records.join(df.withColumnRenamed("customer_id", "id"), "id", "left")
    return records.fillna(
        {"address": "", "n_sales": 0, "total": 0, "n_visits": 0, "n_vehicles": 0}
    )


def build_purchase_sequences(valid_sales: DataFrame) -> DataFrame:
    """Return distinct purchases with the customer's `next_model` and `next_date`, if any.

    Sales are deduplicated by customer, date and model, so a fleet order counts as one purchase.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_date", "model")
    purchase_key = ["customer_id", "invoice_date", "model"]
    purchases = (
        valid_sales.select(*purchase_key).filter(all_not_null(*purchase_key)).distinct()
    )
    return purchases.withColumns(
        {
            "next_model": lead("model").over(customer_window),
            "next_date": lead("invoice_date").over(customer_window),
        }
    )


def summarize_repurchases(valid_sales: DataFrame) -> DataFrame:
    """Return the count, share and mean gap in days of consecutive purchases per model pair."""
    from_model_total = F.sum("n_pairs").over(Window.partitionBy("from_model"))
    return (
        build_purchase_sequences(valid_sales)
        .filter(all_not_null("next_model"))
        .groupBy(col("model").alias("from_model"), col("next_model").alias("to_model"))
        .agg(
            count("*").alias("n_pairs"),
            avg(datediff("next_date", "invoice_date")).alias("mean_days"),
        )
        .withColumn("share", col("n_pairs") / from_model_total)
        .select("from_model", "to_model", "n_pairs", "share", "mean_days")
    )
