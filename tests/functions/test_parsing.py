"""Tests for parsing manually entered text. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from forecourt.functions import parsing
from tests.support import evaluate_expression


def test_parse_date_accepts_year_first_and_day_first_formats(spark):
    inputs = [
        "1990-2-3",
        "1990/02/03",
        "03/02/1990",
        "3-2-1990",
        "\t3/2/1990\u00a0",
        "1990-02-03\n",
    ]
    assert set(evaluate_expression(spark, parsing.parse_date, inputs).values()) == {
        date(1990, 2, 3)
    }


def test_parse_date_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "31/02/1990",
        "29/02/1900",
        "02/25/1990",
        "03/02/90",
        "1990-02-03 10:00",
    ]
    inputs += [
        "1990-02/03",
        "1990-002-03",
        "1990-02",
        "03.02.1990",
        "١٩٩٠-02-03",
        "0000-00-00",
    ]
    assert set(evaluate_expression(spark, parsing.parse_date, inputs).values()) == {
        None
    }


def test_parse_date_falls_back_to_next_format(spark):
    expected = {
        "3.2.1990": date(1990, 2, 3),
        "2.25.1990": date(1990, 2, 25),
        "3x2x1990": None,
    }
    formats = ["d.M.yyyy", "M.d.yyyy"]
    assert (
        evaluate_expression(
            spark, lambda text: parsing.parse_date(text, formats), expected
        )
        == expected
    )


def test_parse_status_distinguishes_null_from_invalid_with_inclusive_date_bounds(spark):
    def get_status(text):
        dob = parsing.plausible_date(parsing.parse_date(text), date(2026, 3, 28))
        return parsing.parse_status(text, dob)

    expected = {None: "NULL", "1921-01-01": "OK", "2026-03-28": "OK"}
    expected |= dict.fromkeys(["", " ", "1920-12-31", "2026-03-29"], "INVALID_VALUE")
    assert evaluate_expression(spark, get_status, expected) == expected


def test_parse_grouped_integer_strips_separators_and_enforces_bigint_range(spark):
    expected = {
        "231.500.000": 231_500_000,
        "1,000": 1000,
        "1.234,50": 123_450,
        "-5.000": -5000,
    }
    expected |= {
        "+7": 7,
        " 12\t": 12,
        ". 12": 12,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [None, "", "...", "-", "Rp 5.000", "1e3", "1 000", "\u00a01", "5,-"]
    )
    expected |= {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert (
        evaluate_expression(spark, parsing.parse_grouped_integer, expected) == expected
    )


def test_require_integer_allows_null(spark):
    expected = {"007": 7, "-1": -1, None: None}
    assert evaluate_expression(spark, parsing.require_integer, expected) == expected


@pytest.mark.parametrize("text", ["", "abc", "1.0", "9" * 20])
def test_require_integer_raises_on_invalid_input(spark, text):
    with pytest.raises(PySparkException, match="Not an integer"):
        spark.range(1).select(parsing.require_integer(lit(text))).collect()


def test_parse_time_preserves_fractional_seconds_and_rejects_invalid_input(spark):
    expected = {
        "2026-03-01 14:24:40": datetime(2026, 3, 1, 14, 24, 40),
        "2026-03-01 14:24:40.05": datetime(2026, 3, 1, 14, 24, 40, 50_000),
    }
    expected |= dict.fromkeys(
        ["", "2026-03-01", "2026-02-30 10:00:00", "2026-03-01 24:00:00"]
    )
    expected |= dict.fromkeys(["2026-03-01T10:00:00", "2026-03-01 10:00:00.1234"])
    assert evaluate_expression(spark, parsing.parse_time, expected) == expected
