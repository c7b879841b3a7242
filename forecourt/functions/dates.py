"""Column expressions for reporting periods, ages and audit timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, day, floor, lit, month, when, year


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is unaffected by time zone settings."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def month_period(date_col: Column | str) -> Column:
    """Format a date as a YYYY-MM string."""
    return date_format(date_col, "yyyy-MM")


def year_period(date_col: Column | str) -> Column:
    """Return a date's year as a string."""
    return year(date_col).cast("string")


def age_on(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on `as_of_date`, or null if it precedes `birth_date`.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            year(date_col).cast("bigint") * 10_000
            + month(date_col) * 100
            + day(date_col)
        )

    return when(
        birth_date <= as_of_date,
        floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )
