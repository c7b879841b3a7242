"""Service conversion and retention reports for vehicles sold by the dealership."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    product,
    sequence,
    struct,
    trunc,
    when,
)

from forecourt.functions.dates import month_period
from forecourt.functions.labels import service_priority
from forecourt.functions.nulls import all_not_null
from forecourt.operators.joins import lookup
from forecourt.plans.marts import filter_sold_vehicles, preaggregate_visits
from forecourt.session import materialize


def get_sold_vehicles(sales: DataFrame, today: date) -> DataFrame:
    """Return each VIN sold on or before `today`, with its first sale date as `sold_on`."""
    sales_to_date = sales.filter(isnotnull("vin") & (col("invoice_date") <= today))
    return sales_to_date.groupBy("vin").agg(F.min("invoice_date").alias("sold_on"))


def _visits_since_sale(
    visits: DataFrame, vehicles: DataFrame, today: date
) -> DataFrame:
    matched = lookup(visits.select("vin", "service_date"), vehicles, ["vin"], "inner")
    return matched.filter(col("service_date").between(col("sold_on"), today))


def compute_retention_cohorts(
    sales: DataFrame, visits: DataFrame, today: date
) -> DataFrame:
    """Compute the share of each monthly sales cohort serviced in each year after the sale."""
    vehicles = get_sold_vehicles(sales, today)
    cohort = trunc("sold_on", "month").alias("cohort")

    def years_since_sale(date_col: Column) -> Column:
        return floor(datediff(date_col, "sold_on") / 365).cast("int")

    serviced_counts = (
        _visits_since_sale(visits, vehicles, today)
        .groupBy(cohort, years_since_sale(col("service_date")).alias("age_year"))
        .agg(count_distinct("vin").alias("serviced"))
    )
    return (
        vehicles.groupBy(cohort)
        .agg(
            count("*").alias("vehicles"),
            F.max(years_since_sale(lit(today))).alias("oldest"),
        )
        .select(
            "cohort", explode(sequence(lit(0), "oldest")).alias("age_year"), "vehicles"
        )
        .join(serviced_counts, ["cohort", "age_year"], "left")
        .fillna({"serviced": 0})
        .withColumn("cohort", month_period("cohort"))
        .withColumn("retention", col("serviced") / col("vehicles"))
    )


def compute_first_service_curve(
    sales: DataFrame, visits: DataFrame, today: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to first service for each sale year.

    Vehicles not yet serviced are right-censored at `today`. The curve is computed from counts per
    duration rather than from individual vehicle rows.
    """
    vehicles = get_sold_vehicles(sales, today)
    post_sale_visits = _visits_since_sale(visits, vehicles, today)
    first_services = post_sale_visits.groupBy("vin").agg(
        F.min("service_date").alias("first_service")
    )
    wait_days = datediff(coalesce("first_service", lit(today)), "sold_on")
    year_window = Window.partitionBy("sale_year")
    survival_factor = 1 - col("serviced") / col("at_risk")
    return (
        vehicles.join(first_services, "vin", "left")
        .groupBy(F.year("sold_on").alias("sale_year"), wait_days.alias("wait_days"))
        .agg(count("first_service").alias("serviced"), count("*").alias("at_risk"))
        .withColumn(
            "at_risk", F.sum("at_risk").over(year_window.orderBy(desc("wait_days")))
        )
        .filter(col("serviced") > 0)
        .withColumn(
            "survival", product(survival_factor).over(year_window.orderBy("wait_days"))
        )
    )


def count_priority_transitions(
    visits: DataFrame, sales: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Count vehicles per year-over-year priority transition, up to the current year.

    A year without visits has priority NONE. Visits are summed across a vehicle's known customers.
    """
    customer_ids = customers.select(col("id").alias("customer_id"))
    visit_counts = filter_sold_vehicles(
        preaggregate_visits(visits.filter(all_not_null("vin", "service_date"))), sales
    )
    year = col("year")
    priority = col("priority")
    no_priority = lit("NONE")
    vin_window = Window.partitionBy("vin").orderBy(year)
    next_priority = when(
        lead(year).over(vin_window) == year + 1, lead(priority).over(vin_window)
    )

    def build_transition(
        from_year: Column, from_priority: Column, to_priority: Column
    ) -> Column:
        return struct(
            from_year.alias("from_year"),
            from_priority.alias("from_priority"),
            to_priority.alias("to_priority"),
        )

    entry_transition = when(
        col("was_away"), build_transition(year - 1, no_priority, priority)
    )
    transitions = materialize(
        lookup(visit_counts, customer_ids, ["customer_id"], "left_semi")
        .groupBy("vin", col("periode").cast("int").alias("year"))
        .agg(service_priority(F.sum("count_service")).alias("priority"))
        .withColumn("following", next_priority.otherwise(no_priority))
        .withColumn("was_away", ~lag(year).over(vin_window).eqNullSafe(year - 1))
        .select(
            inline(
                array(
                    build_transition(year, priority, col("following")), entry_transition
                )
            )
        )
        .groupBy("from_year", "from_priority", "to_priority")
        .agg(count("*").alias("vehicles"))
    )
    min_from_year = transitions.agg(F.min("from_year")).scalar()
    return transitions.filter(
        (col("from_year") > min_from_year) & (col("from_year") < today.year)
    )
