"""Row numbers, running totals and medians over tables or groups too large for one task.

Rows are range-partitioned by sort key. Each partition is processed independently and then offset
by the totals of the preceding partitions, which requires one summary row per partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from forecourt.functions.nulls import all_not_null
from forecourt.operators.joins import lookup
from forecourt.session import materialize, create_small_df

# `monotonically_increasing_id` stores the zero-based row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as `output_col`. `order_by` must have no ties."""
    # Range boundaries are sampled, so materialize to ensure both uses see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    partition_sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _start bigint")
    with_offsets = partitioned.join(broadcast(offsets_df), "_range")
    return with_offsets.withColumn(output_col, col(output_col) + col("_start")).drop(
        "_range", "_start"
    )


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each partition, return the preceding partition's last group and its running totals."""
    subtotals = partitioned.groupBy("_range", *by).agg(
        *[F.sum(amounts[n]).alias(n) for n in amounts]
    )
    last_subtotal = F.max(struct(*subtotals.columns)).alias("last")
    last_groups = sorted(
        row.last for row in subtotals.groupBy("_range").agg(last_subtotal).collect()
    )
    offsets, prev_group, prev_sums = [], None, []
    for partition_id, *values in last_groups:
        group, sums = values[: len(by)], values[len(by) :]
        if prev_group is not None:
            offsets.append((partition_id, *prev_group, *prev_sums))
        if group == prev_group:
            sums = [previous + current for previous, current in zip(prev_sums, sums)]
        prev_group, prev_sums = group, sums
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in subtotals.dtypes)
    return create_small_df(partitioned.sparkSession, offsets, ddl)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `totals`.

    `order_by` must have no ties within a group, and the amounts must not be null. Without `by`,
    the whole table is one group.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partition_keys = ["_range", *by]
    offset_amounts = {f"_carried_{name}": amount for name, amount in totals.items()}
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: zeroifnull(offset_col) + F.sum(amount).over(running_window)
        for name, (offset_col, amount) in zip(totals, offset_amounts.items())
    }
    with_offsets = lookup(
        partitioned,
        broadcast(_compute_partition_offsets(partitioned, by, offset_amounts)),
        partition_keys,
        match_nulls=True,
    )
    return with_offsets.withColumns(running_totals).drop("_range", *offset_amounts)


def lower_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median per group, taking the lower middle value for even counts."""
    value_counts = materialize(
        df.filter(all_not_null(value_col)).groupBy(*by, value_col).count()
    )
    group_sizes = value_counts.groupBy(*by).agg(F.sum("count").alias("_size"))
    cumulative_counts = add_running_totals(
        value_counts, [value_col], {"_reached": col("count")}, by
    )
    return (
        lookup(cumulative_counts, group_sizes, by, "inner", match_nulls=True)
        .filter(col("_reached") * 2 >= col("_size"))
        .groupBy(*by)
        .agg(F.min(value_col).alias(output_col))
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so large groups are pruned map-side.
    This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
