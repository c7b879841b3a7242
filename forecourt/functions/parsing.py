"""Parse dates, timestamps and numbers from manually entered text.

Each parser validates the format with a regex before casting. Spark's built-in casts are too
permissive for this data, and they are slow on invalid input.
"""

import re
import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    replace,
    when,
)

from forecourt.functions.text import SPACE_CLASS

# Accepted birth date formats. Dates in a day-first format are never interpreted as
# month-first.
DATE_LAYOUTS = ("yyyy-M-d", "yyyy/M/d", "d/M/yyyy", "d-M-yyyy")

# Earlier birth dates are placeholders, such as 1900-01-01.
EARLIEST_BIRTH = date(1921, 1, 1)

_FIELD_PATTERNS = {
    "yyyy": r"(?<year>\d{4})",
    "M": r"(?<month>\d\d?)",
    "d": r"(?<day>\d\d?)",
}
_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?\z"
)


def _parse_date_layout(text: Column, layout: str) -> Column:
    date_pattern = re.sub(
        "yyyy|M|d", lambda match: _FIELD_PATTERNS[match[0]], re.escape(layout)
    )
    pattern = rf"\A[{SPACE_CLASS}]*+{date_pattern}[{SPACE_CLASS}]*+\z"
    iso_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), iso_text)


def parse_date(text: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse the trimmed text as a date using the first matching layout, or return null.

    A layout consists of `yyyy`, `M`, `d` and separators.
    """
    return coalesce(
        *[_parse_date_layout(text, layout).try_cast("date") for layout in layouts]
    )


def plausible_date(
    date_col: Column, latest: date, earliest: date = EARLIEST_BIRTH
) -> Column:
    """Return the date if it is between `earliest` and `latest` inclusive, otherwise null."""
    return when(date_col.between(earliest, latest), date_col)


def parse_status(raw: Column, parsed: Column) -> Column:
    """Return a status string: NULL for missing input, INVALID_VALUE if parsing failed, else OK."""
    return (
        when(raw.isNull(), "NULL")
        .when(parsed.isNull(), "INVALID_VALUE")
        .otherwise("OK")
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def require_integer(text: Column) -> Column:
    """Parse like `parse_integer`, but fail the job on invalid input. Nulls pass through."""
    parse_error = raise_error(format_string("Not an integer: '%s'", text))
    return when(text.isNotNull(), coalesce(parse_integer(text), parse_error))


def parse_grouped_integer(text: Column, marks: str = ".,") -> Column:
    """Parse an integer such as 231.500.000. `marks` are group separators, never decimal points."""
    for separator in marks:
        text = replace(text, lit(separator))
    return parse_integer(btrim(text, lit(string.whitespace)))


def parse_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD hh:mm:ss' with up to three decimals as timestamp_ntz; null if invalid."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
