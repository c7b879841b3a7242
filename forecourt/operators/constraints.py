"""Validate rows against a table's key and length constraints, which Parquet does not enforce."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.text import Normalizer, fold_spelling
from forecourt.operators.columns import get_string_columns, union_all
from forecourt.operators.joins import broadcast_if_small, lookup
from forecourt.schemas import TableSpec


def _any(conditions: Iterable[Column]) -> Column:
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def _has_null(columns: Sequence[str]) -> Column:
    return _any(isnull(name) for name in columns)


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return whether any string in the row exceeds its declared maximum length. Nulls pass."""
    return _any(length(name) > limit for name, limit in spec.max_lengths.items())


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per constraint, with the number of rows checked and violations found.

    Every row with a duplicate key counts as a violation, including the first occurrence.
    """

    def build_metric(
        columns: Sequence[str], rule: str, total: Column, failed: Column
    ) -> Column:
        return struct(
            lit(spec.name).alias("table_name"),
            lit(",".join(columns)).alias("column_name"),
            lit(rule).alias("rule"),
            zeroifnull(total).alias("rows_checked"),
            zeroifnull(failed).alias("violations"),
        )

    def compute_metrics(input_df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
        return input_df.agg(array(*metrics).alias("findings")).select(
            inline("findings")
        )

    def check_uniqueness(key: Sequence[str]) -> DataFrame:
        duplicate_count = when((col("count") > 1) & ~_has_null(key), col("count"))
        metric = build_metric(key, "unique", F.sum("count"), F.sum(duplicate_count))
        return compute_metrics(df.groupBy(*key).count(), [metric])

    row_rules = [(key, "not_null", _has_null(key)) for key in spec.keys] + [
        ([name], "max_length", length(name) > limit)
        for name, limit in spec.max_lengths.items()
    ]
    row_metrics = [
        build_metric(cols, rule, count("*"), count_if(invalid))
        for cols, rule, invalid in row_rules
    ]
    return union_all(
        [compute_metrics(df, row_metrics), *map(check_uniqueness, spec.keys)]
    )


def label_violations(
    df: DataFrame, spec: TableSpec, fold: Normalizer = fold_spelling
) -> DataFrame:
    """Add `reason`: the first of NULL_KEY, REPEATED_KEY and TOO_LONG that applies, else null.

    The table must have exactly one key. Its string columns are normalized by `fold` for comparison.
    """
    (key,) = spec.keys
    string_cols = get_string_columns(df)
    join_keys = {
        f"_{name}": fold(col(name)) if name in string_cols else col(name)
        for name in key
    }
    keyed = df.withColumns(join_keys)
    counts = keyed.groupBy(*join_keys).agg(count("*").alias("_copies"))
    reason = (
        when(_has_null(key), "NULL_KEY")
        .when(isnotnull("_copies"), "REPEATED_KEY")
        .when(exceeds_max_length(spec), "TOO_LONG")
    )
    joined = lookup(
        keyed, broadcast_if_small(counts.filter(col("_copies") > 1)), list(join_keys)
    )
    return joined.withColumn("reason", reason).drop("_copies", *join_keys)
