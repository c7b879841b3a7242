"""Reproducible random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.operators.ranking import top_n_per_group


def stratified_sample(
    row_counts: DataFrame,
    strata: Sequence[str],
    count_col: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement, or all rows if it has fewer.

    `row_counts` holds each distinct row once, with its frequency in `count_col`. Every copy is
    equally likely, and the sample depends only on the data and seed, not on order or partitioning.

    Each copy is assigned an exponentially distributed arrival time, and the earliest arrivals
    are selected. With n copies remaining, the interarrival time is exponential with rate n, so
    only the first `sample_size` arrivals of a row need to be generated, even if it has billions
    of copies.
    """
    columns = [name for name in row_counts.columns if name != count_col]
    # xxhash64 skips nulls, so include null indicators to keep different rows from colliding.
    row_hash = xxhash64(*columns, *map(isnull, columns), "_copy", lit(seed))
    uniform = (shiftrightunsigned(row_hash, 11) + 1) / 2**53
    interarrival_time = -log(uniform) / (col(count_col) - col("_copy") + 1)
    arrival_order = ["_finish", *columns]
    # A row can be sampled only if its first copy is, so explode only those rows into more copies.
    first_arrivals = row_counts.withColumn("_copy", lit(1).cast("bigint")).withColumn(
        "_finish", interarrival_time
    )
    copy_indices = sequence(lit(1), least(count_col, lit(sample_size)).cast("bigint"))
    arrivals = (
        top_n_per_group(first_arrivals, strata, arrival_order, sample_size, "_place")
        .withColumn("_copy", explode(copy_indices))
        .withColumn(
            "_finish",
            F.sum(interarrival_time).over(
                Window.partitionBy(*columns).orderBy("_copy")
            ),
        )
    )
    return top_n_per_group(
        arrivals, strata, arrival_order, sample_size, "_place"
    ).select(*columns)
