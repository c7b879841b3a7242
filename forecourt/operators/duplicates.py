"""Deduplicate rows by key, flag duplicates and diff DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, using partial aggregation before the shuffle."""
    first_row = min_by(_non_key_struct(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key by `order_by`."""
    last_row = max_by(_non_key_struct(df, keys), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str = "is_duplicate",
) -> DataFrame:
    """Flag all but the first row per key, sorted by `order_by` (ascending, nulls last).

    No rows are removed, null keys compare equal, and ties still leave exactly one row unflagged.

    To handle skew, rows are ranked within each input partition, and only the first row per key
    from each is ranked globally. Even a dominant key therefore never puts more than one partition's
    worth of rows in a window. The partition ID acts as a salt that is stable across task retries.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    is_duplicate = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_cols)) > 1
    )
    global_salt = -1
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(flag_col, is_duplicate)
        .withColumn("_heat", when(col(flag_col), col("_heat")).otherwise(global_salt))
        .withColumn(flag_col, col(flag_col) | is_duplicate)
        .drop("_heat")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two DataFrames, with `change` set to REMOVED or ADDED.

    Rows are compared as multisets, so duplicates cancel one for one. Nulls compare equal.
    """
    columns = before.columns
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    net_count = col("_surplus")
    change = when(net_count > 0, "ADDED").otherwise("REMOVED")
    return (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").cast("int").alias("_surplus"))
        .select(
            explode(array_repeat(change, F.abs(net_count))).alias("change"), *columns
        )
    )
