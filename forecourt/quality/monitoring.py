"""Run metrics and daily trends for rows flagged during cleaning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from forecourt.functions.nulls import all_not_null
from forecourt.operators.columns import union_all
from forecourt.plans.cleaning import (
    SALE_KEY,
    add_clean_customer_columns,
    flag_vin_in_sales,
    add_clean_price,
)
from forecourt.schemas import (
    ADDRESS_UPDATES,
    AFTER_SALES_RAW,
    CUSTOMERS_RAW,
    SALES_RAW,
    TableSpec,
)
from forecourt.sources import Source


def _compute_metrics(spec: TableSpec, df: DataFrame, **metrics: Column) -> DataFrame:
    agg_exprs = [zeroifnull(expr).alias(name) for name, expr in metrics.items()]
    totals = df.agg(lit(spec.name).alias("table_name"), *agg_exprs)
    return totals.unpivot("table_name", list(metrics), "metric", "n_rows")


def compute_run_metrics(source: Source, run_date: date) -> DataFrame:
    """Count the rows that a run reads, flags, drops or upserts for each input table."""
    raw_sales = source.read(SALES_RAW.name)
    row_count = col("count")
    customer_metrics = _compute_metrics(
        CUSTOMERS_RAW,
        add_clean_customer_columns(source.read(CUSTOMERS_RAW.name), run_date),
        read=count("*"),
        invalid_dob=count_if(col("dob_flag") == "INVALID_VALUE"),
    )
    sales_metrics = _compute_metrics(
        SALES_RAW,
        add_clean_price(raw_sales).groupBy(*SALE_KEY).count(),
        read=F.sum(row_count),
        unpriced=F.sum(when(isnull("price_clean"), row_count)),
        duplicate=F.sum(row_count - 1),
    )
    visit_metrics = _compute_metrics(
        AFTER_SALES_RAW,
        flag_vin_in_sales(
            source.read(AFTER_SALES_RAW.name).groupBy("vin").count(), raw_sales
        ),
        read=F.sum(row_count),
        orphan=F.sum(when(~col("vin_in_sales"), row_count)),
    )
    update_metrics = _compute_metrics(
        ADDRESS_UPDATES,
        source.read(ADDRESS_UPDATES.name),
        read=count("*"),
        dropped=count_if(isnull("customer_id")),
        upserted=count("customer_id"),
    )
    return union_all([customer_metrics, sales_metrics, visit_metrics, update_metrics])


def _invalid_sales_per_day(sales: DataFrame) -> DataFrame:
    """Count daily invalid sales as total rows minus unique priced sales first entered that day."""
    dated_sales = add_clean_price(sales).withColumn("entry_date", to_date("created_at"))
    valid_counts = (
        dated_sales.filter(all_not_null("price_clean"))
        .groupBy(*SALE_KEY)
        .agg(F.min("entry_date").alias("entry_date"))
        .groupBy("entry_date")
        .agg(count("*").alias("n_usable"))
    )
    return (
        dated_sales.groupBy("entry_date")
        .agg(count("*").alias("n_rows"))
        .join(valid_counts, "entry_date", "left")
        .select(
            "entry_date",
            "n_rows",
            (col("n_rows") - zeroifnull("n_usable")).alias("n_bad"),
        )
    )


def _orphan_visits_per_day(visits: DataFrame, sales: DataFrame) -> DataFrame:
    return (
        flag_vin_in_sales(visits, sales)
        .groupBy(to_date("created_at").alias("entry_date"))
        .agg(count("*").alias("n_rows"), count_if(~col("vin_in_sales")).alias("n_bad"))
    )


def compute_daily_trend(
    sales: DataFrame,
    visits: DataFrame,
    lookback_days: int = 28,
    alert_factor: float = 2,
) -> DataFrame:
    """Compute invalid sale and orphan visit rates per entry date, with a rolling baseline.

    `alert` flags a rate above `alert_factor` times the rate over the preceding `lookback_days`.
    """
    daily_counts = {
        SALES_RAW.name: _invalid_sales_per_day(sales),
        AFTER_SALES_RAW.name: _orphan_visits_per_day(visits, sales),
    }
    lookback_window = (
        Window.partitionBy("table_name")
        .orderBy(unix_date("entry_date"))
        .rangeBetween(-lookback_days, -1)
    )
    exceeds_threshold = col("bad_share") > alert_factor * col("usual_share")
    return (
        union_all(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in daily_counts.items()
        )
        .filter(all_not_null("entry_date"))
        .withColumn("bad_share", col("n_bad") / col("n_rows"))
        .withColumn(
            "usual_share",
            F.sum("n_bad").over(lookback_window)
            / F.sum("n_rows").over(lookback_window),
        )
        .withColumn("alert", coalesce(exceeds_threshold, lit(False)))
    )
