"""Standardize city and province names to their most frequent spelling in the address data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower

from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import squeeze
from forecourt.operators.duplicates import keep_first
from forecourt.operators.joins import lookup
from forecourt.session import materialize


def _most_frequent(
    pair_counts: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each key's most frequent non-null value as `output_col`; ties go to the lowest value."""
    value_counts = (
        pair_counts.filter(all_not_null(key_col, value_col))
        .groupBy(key_col, value_col)
        .agg(F.sum("count").alias("votes"))
    )
    return keep_first(value_counts, [key_col], [-col("votes"), value_col]).select(
        key_col, col(value_col).alias(output_col)
    )


def _standardize_spelling(pair_counts: DataFrame, column: str) -> DataFrame:
    """Add `standard_<column>`, the most frequent spelling among case-insensitive matches."""
    normalized_df = pair_counts.withColumn("spelling", squeeze(column)).withColumn(
        "place", lower("spelling")
    )
    standard_spellings = _most_frequent(
        normalized_df, "place", "spelling", f"standard_{column}"
    )
    return materialize(
        lookup(normalized_df, standard_spellings, ["place"]).drop("spelling", "place")
    )


def standard_places(addresses: DataFrame) -> DataFrame:
    """Return each customer's standardized city and province, and the city's most common province.

    The mapping is computed on the distinct (city, province) pairs, which are far fewer than the
    addresses, and then joined back once.
    """
    pair_counts = _standardize_spelling(
        _standardize_spelling(addresses.groupBy("city", "province").count(), "city"),
        "province",
    )
    province_by_city = _most_frequent(
        pair_counts, "standard_city", "standard_province", "usual_province"
    )
    place_mapping = lookup(
        pair_counts.drop("count"), province_by_city, ["standard_city"]
    )
    province_differs = col("standard_province") != col("usual_province")
    return lookup(
        addresses, place_mapping, ["city", "province"], match_nulls=True
    ).select(
        "customer_id",
        col("standard_city").alias("city"),
        col("standard_province").alias("province"),
        "usual_province",
        coalesce(province_differs, lit(False)).alias("province_differs"),
    )
