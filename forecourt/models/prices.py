"""Estimate the price of a sale from its vehicle model and date.

Each model has its own price level, and all models share one drift rate. Both are fitted to monthly
median log prices, which are robust to data entry errors. As with birth dates, a date before 1921
or in the future is assumed to be a placeholder or an error and is treated as missing.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    lit,
    log,
    month,
    percentile,
    percentile_approx,
    to_date,
    trunc,
    try_divide,
    zeroifnull,
)

from forecourt.functions.parsing import plausible_date
from forecourt.functions.text import fold_spelling, upper_trim
from forecourt.operators.grouping import group_by_normalized_text
from forecourt.operators.joins import broadcast_if_small, lookup
from forecourt.session import materialize


class PriceModel(NamedTuple):
    """Log price per model at `cutoff`, a fallback for unknown models, and the annual drift."""

    cutoff: date
    levels: DataFrame
    typical_level: float
    drift: float


def _years_since(cutoff: date, date_col: Column) -> Column:
    return zeroifnull(datediff(date_col, lit(cutoff))) / 365.25


def fit_price_model(valid_sales: DataFrame, cutoff: date) -> PriceModel:
    """Fit a price model to valid sales with a positive price invoiced before `cutoff`."""
    sale_date, years, log_price, n = map(
        col, ["invoice_date", "years", "log_price", "n"]
    )
    monthly = materialize(
        valid_sales.filter(
            (col("price_clean") > 0) & (plausible_date(sale_date, cutoff) < cutoff)
        )
        .groupBy(
            upper_trim("model").alias("line"), trunc(sale_date, "month").alias("month")
        )
        .agg(
            avg(_years_since(cutoff, sale_date)).alias("years"),
            log(percentile_approx("price_clean", 0.5, 1000)).alias("log_price"),
            count("*").alias("n"),
        )
    )
    # Drift is the weighted median year-over-year change for the same model and calendar month.
    yoy_window = Window.partitionBy("line", month("month")).orderBy("month")
    price_diff, year_diff = (
        value - lag(value).over(yoy_window) for value in (log_price, years)
    )
    changes = monthly.withColumn("change", try_divide(price_diff, year_diff))
    (drift,) = changes.agg(zeroifnull(percentile("change", 0.5, n))).first()
    level = zeroifnull(percentile(log_price - drift * years, 0.5, n)).alias("level")
    levels = broadcast_if_small(
        group_by_normalized_text(monthly, [], {"line": fold_spelling}, [level])
    )
    return PriceModel(cutoff, levels, monthly.agg(level).first().level, drift)


def estimate_prices(sales: DataFrame, model: PriceModel, today: date) -> DataFrame:
    """Add `estimated_price`, a positive integer computed without using the sale's own price.

    A missing or implausible invoice date falls back to `created_at`, then to the model's cutoff.
    """
    date_cols = [col("invoice_date"), to_date("created_at")]
    sale_date = coalesce(*[plausible_date(date_col, today) for date_col in date_cols])
    level = coalesce("level", lit(model.typical_level))
    price = exp(level + model.drift * _years_since(model.cutoff, sale_date))
    keyed_sales = sales.withColumn("line", upper_trim("model"))
    return (
        lookup(keyed_sales, model.levels, ["line"], fold=fold_spelling)
        .withColumn("estimated_price", greatest(ceil(price), lit(1)))
        .drop("line", "level")
    )
