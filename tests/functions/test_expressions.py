"""Tests for the text, label, date and aggregate expressions."""

import sys
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, collect_set, lit

from forecourt.functions import aggregates, dates, labels, text
from forecourt.session import session_settings, create_small_df
from tests.support import evaluate_expression


def test_whitespace_handling_matches_python(spark):
    spaces = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
    padded = [
        f"{space}a{space}{space}b{space}"
        for space in [*spaces, "\u200b", "\ufeff", "\x00"]
    ]
    assert evaluate_expression(spark, text.strip, padded) == {
        value: value.strip() for value in padded
    }
    assert evaluate_expression(spark, text.squeeze, padded) == {
        v: " ".join(v.split()) for v in padded
    }


def test_blank_text_strips_to_empty_but_squeezes_to_null(spark):
    assert evaluate_expression(spark, text.strip, [" \t", None]) == {
        " \t": "",
        None: None,
    }
    assert evaluate_expression(spark, text.squeeze, [" \t", None]) == {
        " \t": None,
        None: None,
    }


def test_join_nonblank_skips_null_and_empty_parts_and_trims_only_spaces(spark):
    expected = {" a ": "a, a", "\ta": "\ta, \ta", "": "", "  ": "", None: ""}
    joined = evaluate_expression(
        spark, lambda part: text.join_nonblank([part, lit(""), part]), expected
    )
    assert joined == expected


def test_fold_spelling_matches_unicode_collation(spark):
    spellings = [
        "Orva",
        "ORVA",
        "ÓRVÅ",
        "O\u0301rva",
        "Ørva",
        "Orva ",
        "Or va",
        "Or-va",
        "Orvb",
    ]
    spellings += [
        "Straße",
        "STRASSE",
        "İma",
        "ima",
        "Đặng",
        "dang",
        "ΟΔΟΣ",
        "οδός",
        "",
        " ",
        None,
    ]
    df = create_small_df(spark, [[spelling] for spelling in spellings], "name string")

    def group_names(normalize):
        grouped = df.groupBy(normalize(col("name"))).agg(collect_set("name"))
        return {frozenset(names) for _, names in grouped.collect()}

    assert group_names(text.fold_spelling) == group_names(
        text.collation_normalizer("UNICODE_CI_AI")
    )
    assert frozenset(spellings[:5]) in group_names(text.fold_spelling)


def test_corporate_customer_type_requires_whole_word_match(spark):
    companies = ["pt alpha", "Alpha LLC", "Alpha\tcv", "a\xa0UD b", "Firma"]
    expected = dict.fromkeys(companies, "CORPORATE")
    expected |= dict.fromkeys(
        ["PT. Alpha", "OPTIK", "Alpha,PT", "Alpha Ltd.", ""], "INDIVIDUAL"
    )
    expected[None] = "UNKNOWN"
    assert evaluate_expression(spark, labels.customer_type, expected) == expected


def test_price_class_boundaries(spark):
    expected = dict.fromkeys([None, -1, 0, 99_999_999], "UNKNOWN") | {
        400_000_001: "HIGH"
    }
    expected |= dict.fromkeys([100_000_000, 250_000_000], "LOW")
    expected |= dict.fromkeys([250_000_001, 400_000_000], "MEDIUM")
    assert (
        evaluate_expression(spark, labels.price_class, expected, "bigint") == expected
    )


def test_service_priority_boundaries(spark):
    expected = {0: "LOW", 4: "LOW", 5: "MED", 10: "MED", 11: "HIGH"}
    assert (
        evaluate_expression(spark, labels.service_priority, expected, "bigint")
        == expected
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dob = lit(date(2000, 2, 29))
    expected = {date(2000, 2, 28): None, date(2000, 2, 29): 0, date(2020, 2, 29): 20}
    expected |= {date(2010, 2, 28): 9, date(2010, 3, 1): 10}
    assert (
        evaluate_expression(spark, lambda day: dates.age_on(dob, day), expected, "date")
        == expected
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.range(1).select(dates.timestamp_ntz_literal(dst_gap_time))
        assert df.first()[0] == dst_gap_time


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_raises_only_when_final_total_overflows(spark, ansi):
    def sum_amounts(*amounts):
        df = create_small_df(spark, [[amount] for amount in amounts], "amount bigint")
        return df.agg(aggregates.exact_sum(col("amount"))).first()[0]

    max_bigint = 2**63 - 1
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert sum_amounts(max_bigint, max_bigint, -max_bigint) == max_bigint
        assert sum_amounts(None) == 0
        with pytest.raises(PySparkException, match="64 bits"):
            sum_amounts(max_bigint, 1)
