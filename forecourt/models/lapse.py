"""Predict service churn: which recently serviced vehicles will not return within a year."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    year,
)

from forecourt.models.classifier import train_and_score
from forecourt.reports.retention import get_sold_vehicles
from forecourt.session import materialize


def _build_snapshots(visits: DataFrame, cutoff: date) -> DataFrame:
    """Build labeled vehicle snapshots as of `cutoff` and the same date in each earlier year.

    A vehicle has a row for a snapshot date, `seen_on`, if it was serviced in the preceding year.
    """
    service_date = col("service_date")
    year_offset = year("service_date") - cutoff.year
    year_offset += (service_date >= add_months(lit(cutoff), 12 * year_offset)).cast(
        "int"
    )
    window = Window.partitionBy("vin").orderBy("ahead")
    snapshot_date = add_months(lit(cutoff), 12 * col("ahead"))
    return (
        visits.filter(isnotnull("vin") & isnotnull(service_date))
        .groupBy("vin", year_offset.alias("ahead"))
        .agg(count("*").alias("recent_visits"), F.max(service_date).alias("last_visit"))
        .select(
            "vin",
            "recent_visits",
            snapshot_date.alias("seen_on"),
            datediff(snapshot_date, "last_visit").alias("days_idle"),
            (F.sum("recent_visits").over(window) - col("recent_visits")).alias(
                "older_visits"
            ),
            (~lead("ahead").over(window).eqNullSafe(col("ahead") + 1)).alias("lapsed"),
        )
        .filter(col("seen_on") <= cutoff)
    )


def predict_lapse_scores(
    visits: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    """Predict `lapse_score` for each sold vehicle serviced in the year before `cutoff`.

    The model trains on snapshots from all earlier years, whose outcomes were known by the cutoff.
    `lapsed` is the ground truth after the cutoff, included for evaluation.
    """
    history = materialize(
        _build_snapshots(visits, cutoff)
        .join(get_sold_vehicles(sales, cutoff).select("vin", "sold_on"), "vin")
        .filter(col("sold_on") < col("seen_on"))
    )
    years_idle = col("days_idle") / 365
    age = datediff("seen_on", "sold_on") / 365
    visits_per_year = (col("recent_visits") + col("older_visits")) / greatest(
        age, lit(0.5)
    )
    features = {
        "idle": years_idle,
        "idle_squared": years_idle * years_idle,
        "visits_missed": log1p(years_idle * visits_per_year),
        "recent": log("recent_visits"),
        "habit": log1p(visits_per_year),
        "age": log1p(age),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    df = assembler.transform(history.withColumns(features))
    is_current = col("seen_on") == cutoff
    scored = train_and_score(
        df.filter(~is_current), df.filter(is_current), "lapsed", "lapse_score"
    )
    return scored.select("vin", "days_idle", "lapsed", "lapse_score")
