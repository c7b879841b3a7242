"""Group by normalized text so that spelling variants aggregate together."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.text import Normalizer


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], normalizers: Mapping[str, Normalizer]
) -> DataFrame:
    """Range-partition rows by group, replacing the shuffle in `group_by_normalized_text`.

    That shuffle carries both the original and the normalized text, which is wasteful when groups
    are small. This one carries only the original, and each task gets few values of the first key.
    `normalizers` may cover just the highest-cardinality text columns of the grouping key.
    """
    return df.repartitionByRange(
        *keys, *[normalize(col(name)) for name, normalize in normalizers.items()]
    )


def group_by_normalized_text(
    df: DataFrame,
    keys: Sequence[str],
    normalizers: Mapping[str, Normalizer],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by the exact `keys` and the normalized value of each column in `normalizers`.

    Each text column takes its group's minimum original value by code point, so the result is
    independent of row order and can be re-aggregated with new rows. A string minimum forces a
    sort-based aggregate, so pre-aggregate on exact values and list the highest-cardinality text
    column first.
    """
    normalized = [
        normalize(col(name)).alias(f"_folded_{name}")
        for name, normalize in normalizers.items()
    ]
    canonical_values = [F.min(name).alias(name) for name in normalizers]
    grouped = df.groupBy(*normalized, *keys).agg(*canonical_values, *aggregates)
    return grouped.drop(*[f"_folded_{name}" for name in normalizers])
