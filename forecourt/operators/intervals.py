"""Merge overlapping or nearby date intervals (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_days` apart, summing weights.

    The result can be merged again with new intervals. Pre-aggregate events to one interval per
    key and day, so that the rows per key are bounded by the number of calendar days.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = coalesce(
        datediff(start_col, prev_max_end) > max_gap_days, lit(True)
    )
    return (
        intervals.withColumn("_opening", when(is_new_interval, col(start_col)))
        .withColumn("_opening", F.max("_opening").over(window))
        .groupBy(key, col("_opening").alias(start_col))
        .agg(F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col))
    )
