"""Compare fuzzy match counts, computed without enumerating pairs, with a brute-force baseline."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from forecourt.identity.matching import find_duplicate_registrations
from forecourt.session import create_small_df
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spread_out")


def capped_edit_distance(a, b):
    """Return the edit distance between two strings, capped at 2."""
    if a == b:
        return 0
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2


@pytest.mark.parametrize("days", [2, 60], ids=["crowded birthdays", "sparse birthdays"])
def test_matches_brute_force_on_names_with_repeated_letters(spark, days):
    rng = random.Random(6)
    birth_dates = [date(1990, 1, 1) + timedelta(day) for day in range(days)]
    rows = [
        (key, "".join(rng.choices("aab", k=rng.randint(1, 7))), birth_dates[key % days])
        for key in rng.sample(range(10_000), 300)
    ]
    expected = []
    for key, name, dob in rows:
        candidates = [
            (capped_edit_distance(name, n), k)
            for k, n, d in rows
            if k < key and d == dob
        ]
        if matches := sorted(match for match in candidates if match[0] < 2):
            expected.append((key, matches[0][1], matches[0][0], len(matches)))
    customers = create_small_df(spark, rows, "id bigint, name string, dob_clean date")
    assert_rows_equal(find_duplicate_registrations(customers), expected)


def test_handles_placeholder_name_with_five_billion_matching_pairs(spark):
    name = when(col("id") % 2 == 0, "WALK-IN").otherwise("walk in").alias("name")
    customers = spark.range(100_000).select(
        "id", name, lit(date(1970, 1, 1)).alias("dob_clean")
    )
    assert (
        find_duplicate_registrations(customers).filter("n_matches = id").count()
        == 99_999
    )
