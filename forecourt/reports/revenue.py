"""Revenue reports. Each expects valid sales with standardized model names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    make_ym_interval,
    rank,
    sequence,
    trunc,
    try_divide,
    upper,
    when,
    year,
)

from forecourt.functions.aggregates import exact_sum, narrow, widen
from forecourt.functions.dates import age_on, month_period
from forecourt.functions.labels import price_class
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import null_if_empty, strip
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import add_running_totals
from forecourt.session import materialize


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions for `n_sales` and `total`."""
    return [count("*").alias("n_sales"), exact_sum(col("price_clean")).alias("total")]


def _with_year_and_class(valid_sales: DataFrame) -> DataFrame:
    return valid_sales.withColumns(
        {"sale_year": year("invoice_date"), "class": price_class(col("price_clean"))}
    )


def compute_subtotals(valid_sales: DataFrame) -> DataFrame:
    """Compute revenue, sales and customer counts, cubed by year, price class and model.

    `grouped_by` lists a row's grouping columns to distinguish subtotals from a null year or model.
    """
    dimensions = ["sale_year", "class", "model"]
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    return (
        _with_year_and_class(valid_sales)
        .cube(*dimensions)
        .agg(
            when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"),
            count_distinct("customer_id").alias("n_customers"),
            *sales_aggregates(),
        )
        .select("grouped_by", *dimensions, "n_sales", "n_customers", "total")
    )


def compute_monthly_growth(valid_sales: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth from each model's first sale to the last sale overall."""
    monthly_revenue = materialize(
        valid_sales.filter(all_not_null("model", "invoice_date"))
        .groupBy("model", trunc("invoice_date", "month").alias("sold_in"))
        .agg(exact_sum(col("price_clean")).alias("total"))
    )
    total = col("total")
    next_sale_month = lead("sold_in").over(
        Window.partitionBy("model").orderBy("sold_in")
    )
    gap_end = coalesce(
        add_months(next_sale_month, -1), monthly_revenue.agg(F.max("sold_in")).scalar()
    )
    months = sequence("sold_in", "quiet_until", make_ym_interval(months=lit(1)))
    ytd_window = Window.partitionBy("model", year("month")).orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        prior_total = lag(total, lag_months).over(
            Window.partitionBy("model").orderBy("month")
        )
        return try_divide((widen(total) - prior_total).cast("double"), prior_total)

    return (
        monthly_revenue.withColumn("quiet_until", gap_end)
        .withColumn("month", explode(months))
        .withColumn("total", when(col("month") == col("sold_in"), total).otherwise(0))
        .select(
            "model",
            month_period("month").alias("periode"),
            total,
            narrow(F.sum(widen(total)).over(ytd_window)).alias("year_to_date"),
            growth_rate(1).alias("month_growth"),
            growth_rate(12).alias("year_growth"),
        )
    )


def rank_top_models(
    valid_sales: DataFrame, addresses: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` models by revenue per year and customer province; ties share a rank."""
    province = null_if_empty(upper(strip("province"))).alias("province")
    sales_with_year = _with_year_and_class(
        valid_sales.filter(all_not_null("model", "invoice_date"))
    )
    rank_window = Window.partitionBy("province", "sale_year").orderBy(desc("total"))
    return (
        lookup(
            sales_with_year, addresses.select("customer_id", province), ["customer_id"]
        )
        .groupBy("province", "sale_year", "model")
        .agg(*sales_aggregates())
        .withColumn("model_rank", rank().over(rank_window))
        .filter(col("model_rank") <= top_n)
    )


def aggregate_by_customer_type(
    valid_sales: DataFrame, cleaned_customers: DataFrame
) -> DataFrame:
    """Aggregate revenue by year, price class, customer type and age at purchase."""
    buyers = cleaned_customers.select(
        col("id").alias("customer_id"), "customer_type", "dob_clean"
    )
    age = age_on(col("dob_clean"), col("invoice_date"))
    age_decade = when(col("customer_type") == "INDIVIDUAL", age - age % 10)
    return (
        lookup(_with_year_and_class(valid_sales), buyers, ["customer_id"])
        .fillna({"customer_type": "NO_CUSTOMER"})
        .groupBy("sale_year", "customer_type", age_decade.alias("age_decade"), "class")
        .agg(*sales_aggregates())
    )


def compute_revenue_concentration(valid_sales: DataFrame) -> DataFrame:
    """Rank all buyers by descending revenue and compute their cumulative share of the total."""
    customer_totals = materialize(
        valid_sales.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(*sales_aggregates())
    )
    ranked = add_running_totals(
        customer_totals,
        [desc("total"), "customer_id"],
        {"revenue_rank": lit(1), "running_total": widen(col("total"))},
    ).withColumn("running_total", narrow(col("running_total")))
    grand_total = customer_totals.agg(exact_sum(col("total"))).scalar()
    return ranked.withColumn("running_share", try_divide("running_total", grand_total))
