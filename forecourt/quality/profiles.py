"""Raw table profiling: value frequencies, column statistics, string formats and entry lags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    grouping,
    isnotnull,
    length,
    lit,
    row_number,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from forecourt.functions.dates import month_period
from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import shape, strip
from forecourt.operators.columns import get_string_columns
from forecourt.session import create_small_df


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in each given categorical column, ranked by descending frequency."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "value"
    )
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
        .withColumn("sort_rank", row_number().over(frequency_window))
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact statistics for every column from value counts built in a single scan.

    `top_count` is the row count of the most frequent non-null value, a measure of skew. `n_blank`
    and `max_length` apply to string columns only.
    """
    columns = df.columns
    string_columns = get_string_columns(df)
    grouping_column = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_column.alias("column_name"), count("*").alias("_rows")
    )
    is_not_null = greatest(lit(False), *[isnotnull(name) for name in columns])
    string_value = coalesce(*string_columns, lit(None).cast("string"))

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("_rows"))

    statistics = value_counts.groupBy("column_name").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(row_count_if(~is_not_null)).alias("n_null"),
        count_if(is_not_null).alias("n_distinct"),
        F.max(row_count_if(is_not_null)).alias("top_count"),
        F.sum(row_count_if(strip(string_value) == "")).alias("n_blank"),
        F.max(length(string_value)).alias("max_length"),
    )
    columns_df = create_small_df(
        df.sparkSession,
        [(table_name, name) for name in columns],
        "table_name string, column_name string",
    )
    count_columns = ["n_rows", "n_null", "n_distinct", "top_count"]
    return columns_df.join(statistics, "column_name", "left").select(
        *columns_df.columns,
        *[zeroifnull(name).alias(name) for name in count_columns],
        when(col("column_name").isin(string_columns), zeroifnull("n_blank")).alias(
            "n_blank"
        ),
        "max_length",
    )


def profile_formats(df: DataFrame, column: str, parsed_column: str) -> DataFrame:
    """Count the total and successfully parsed rows for each format pattern in a column."""
    return (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(count("*").alias("n_rows"), count(parsed_column).alias("n_accepted"))
        .groupBy(lit(column).alias("column_name"), shape(column).alias("shape"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_accepted").alias("n_accepted"),
            F.min(column).alias("example"),
        )
    )


def profile_lags(df: DataFrame, table_name: str, event_date_column: str) -> DataFrame:
    """Summarize the lag in days from event date to entry date for each event month.

    Rows are pre-aggregated by lag, which makes the exact 99th percentile cheap to compute.
    """
    entry_date = to_date("created_at")
    event_month = trunc(event_date_column, "month")
    lag, row_count = col("lag"), col("rows")
    month_window = Window.partitionBy("month")
    reaches_p99 = (
        F.sum(row_count).over(month_window.orderBy(lag)) * 100
        >= F.sum(row_count).over(month_window) * 99
    )
    return (
        df.filter(all_not_null(event_date_column, "created_at"))
        .groupBy(
            event_month.alias("month"),
            datediff(entry_date, event_date_column).alias("lag"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(trunc(entry_date, "month") > event_month).alias("after_month"),
        )
        .withColumn("covers_99", reaches_p99)
        .groupBy(
            lit(table_name).alias("table_name"), month_period("month").alias("periode")
        )
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(lag > 0, row_count).otherwise(0)).alias("n_late"),
            F.sum(when(lag < 0, row_count).otherwise(0)).alias("n_early"),
            F.sum("after_month").alias("n_after_month"),
            F.min(when(col("covers_99"), lag)).alias("lag_p99"),
            F.max(lag).alias("lag_max"),
        )
    )
