"""Reports on vehicle ownership and service history.

Rows are reduced to one per VIN and day before any window function. This limits skew: a placeholder
VIN with a large share of all visits sends at most one row per calendar day to a task.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from forecourt.functions.aggregates import latest_first
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import upper_trim
from forecourt.operators.duplicates import keep_first
from forecourt.operators.joins import as_of_join, lookup
from forecourt.session import materialize


def _ownership_periods(sales: DataFrame) -> DataFrame:
    required_cols = ["vin", "customer_id", "invoice_date"]
    valid_sales = sales.filter(all_not_null(*required_cols)).select(
        *required_cols, "created_at"
    )
    vin_window = Window.partitionBy("vin").orderBy("invoice_date")
    return (
        keep_first(
            valid_sales,
            ["vin", "invoice_date"],
            [latest_first("created_at"), "customer_id"],
        )
        .withColumn("seller", lag("customer_id").over(vin_window))
        .filter(~equal_null("customer_id", "seller"))
        .select(
            "vin",
            row_number().over(vin_window).alias("owner_no"),
            "customer_id",
            col("invoice_date").alias("owned_from"),
            lead("invoice_date").over(vin_window).alias("owned_to"),
        )
    )


def build_ownership_history(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each vehicle's ownership periods with total and non-owner visit counts."""
    periods = materialize(_ownership_periods(sales))
    owners = periods.select("vin", "owned_from", col("customer_id").alias("owner"))
    visit_counts = (
        as_of_join(visits, owners, "vin", "service_date", "owned_from")
        .groupBy("vin", "owned_from")
        .agg(
            count("*").alias("visits"),
            count_if(col("customer_id") != col("owner")).alias("visits_by_others"),
        )
    )
    count_cols = ["visits", "visits_by_others"]
    history = periods.join(visit_counts, ["vin", "owned_from"], "left").fillna(
        0, count_cols
    )
    return history.select(*periods.columns, *count_cols)


def find_overdue_vehicles(
    visits: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Return vehicles past their own median service interval, with the latest known customer."""
    day = col("service_date")
    customer = col("customer_id")
    names = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer_name")
    )
    median_gap = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("int")
    overdue = (
        visits.filter(isnotnull("vin") & (day <= today))
        .groupBy("vin", day)
        .agg(F.min(customer).alias("customer_id"))
        .withColumn(
            "gap", datediff(day, lag(day).over(Window.partitionBy("vin").orderBy(day)))
        )
        .groupBy("vin")
        .agg(
            F.max(day).alias("last_service"),
            median_gap.alias("usual_gap"),
            max_by(customer, when(customer.isNotNull(), day)).alias("customer_id"),
        )
        .withColumn("due_date", date_add("last_service", "usual_gap"))
        .withColumn("days_overdue", datediff(lit(today), "due_date"))
        .filter(col("days_overdue") > 0)
        .select(
            "vin", "last_service", "usual_gap", "due_date", "days_overdue", customer
        )
    )
    return lookup(overdue, names, ["customer_id"])


def compute_repeat_visit_rates(visits: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute the share of visits repeated within `within_days`, per model and service type."""
    follow_up_window = (
        Window.partitionBy("vin", "service_type")
        .orderBy(unix_date("service_date"))
        .rangeBetween(1, within_days)
    )
    return (
        visits.select("vin", "service_date", "service_type", "model")
        .filter(all_not_null("vin", "service_date", "service_type"))
        .withColumns({name: upper_trim(name) for name in ("service_type", "model")})
        .distinct()
        .withColumn("came_back", count("*").over(follow_up_window) > 0)
        .groupBy("model", "service_type")
        .agg(count("*").alias("visits"), count_if("came_back").alias("comebacks"))
        .withColumn("comeback_rate", col("comebacks") / col("visits"))
    )
