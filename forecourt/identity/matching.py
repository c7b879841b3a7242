"""Detect duplicate customer registrations by exact or fuzzy name matching.

A default name with a placeholder birth date can account for much of the table, so matching pairs
are counted but never enumerated. Customers are blocked into buckets whose members all match, and
a running count ordered by id gives each customer's number of lower ids in the bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substr, when

from forecourt.functions.nulls import all_not_null
from forecourt.functions.text import match_key
from forecourt.operators.edits import generate_candidate_keys
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import add_running_totals
from forecourt.session import materialize

_PERSON_KEY = ["dob_clean", "name"]
_BLOCKING_KEY = ["dob_clean", "gap", "rest"]

# Sentinel `gap` value that marks an exact-match bucket.
_EXACT = 0


def _build_candidate_buckets(customers: DataFrame) -> DataFrame:
    """Assign each distinct name and birth date to buckets, dropping single-customer buckets.

    A bucket is keyed by a string (`rest`) and a position (`gap`). It holds that string and the
    names formed by inserting one character at that position, so any two are one edit apart.
    """
    names = customers.groupBy(*_PERSON_KEY).agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    fuzzy_keys = generate_candidate_keys(names, "name", "dob_clean")
    exact_duplicates = names.filter(col("size") > 1)
    members = fuzzy_keys.unionByName(
        exact_duplicates.withColumns({"gap": lit(_EXACT), "rest": col("name")})
    )
    shared_buckets = (
        members.groupBy(*_BLOCKING_KEY)
        .agg(F.min("first_id").alias("lowest_id"), F.sum("size").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    return lookup(
        members.drop("first_id", "size"), shared_buckets, _BLOCKING_KEY, "inner"
    )


def find_duplicate_registrations(customers: DataFrame) -> DataFrame:
    """Find clean customers that match a lower id on birth date and, within one edit, on name.

    `n_matches` is the number of matching lower ids. `match_id` is the lowest id among those with
    the smallest edit distance, and `edits` is that distance (0 or 1).
    """
    normalized = customers.select("id", "dob_clean", match_key("name").alias("name"))
    candidates = materialize(normalized).filter(all_not_null(*normalized.columns))
    gap, one = col("gap"), lit(1)
    is_exact = gap == _EXACT
    is_short = col("name") == col("rest")
    # Deleting either "n" of "anna" gives "ana", so the two names share two buckets. Count such a
    # pair only in the bucket whose gap is at the start of the run of repeated letters.
    is_run_start = ~is_short & (
        (gap == 1) | (substr("name", gap, one) != substr("name", gap - 1, one))
    )
    count_conditions = {
        "shorts": is_short,
        "longs": ~is_short,
        "leading_longs": is_run_start,
    }
    running_counts = add_running_totals(
        materialize(
            lookup(
                candidates, _build_candidate_buckets(candidates), _PERSON_KEY, "inner"
            )
        ),
        ["id"],
        {
            column: condition.cast("int")
            for column, condition in count_conditions.items()
        },
        by=_BLOCKING_KEY,
    )
    # Up to and including the current id: fuzzy matches counted in this bucket, plus exact matches.
    bucket_match_count = (
        when(is_short, col("shorts") + col("leading_longs"))
        .when(is_run_start, col("shorts") + col("longs"))
        .otherwise(col("longs"))
    )
    same_name_count = coalesce(F.max(when(is_exact, bucket_match_count)), one)
    has_exact_match = col("same") > 0
    return (
        running_counts.groupBy("id")
        .agg(
            (same_name_count - 1).alias("same"),
            (F.sum(bucket_match_count) - count("*") * same_name_count).alias("similar"),
            F.min(when(is_exact, col("lowest_id"))).alias("lowest_same"),
            F.min("lowest_id").alias("lowest"),
        )
        .select(
            "id",
            when(has_exact_match, col("lowest_same"))
            .otherwise(col("lowest"))
            .alias("match_id"),
            when(has_exact_match, 0).otherwise(1).alias("edits"),
            (col("same") + col("similar")).alias("n_matches"),
        )
        .filter(col("n_matches") > 0)
    )
