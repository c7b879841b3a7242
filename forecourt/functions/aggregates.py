"""Overflow-safe monetary aggregates, and sort keys for selecting one row per group."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.dates import timestamp_ntz_literal


def widen(amount: Column) -> Column:
    """Cast a bigint to a wider decimal to avoid overflow in sums and products."""
    return amount.cast("decimal(28,0)")


def narrow(amount: Column) -> Column:
    """Cast a widened amount back to bigint. Overflow fails the job regardless of ANSI mode."""
    overflow_error = raise_error(lit("A total does not fit in 64 bits"))
    return when(amount.isNotNull(), coalesce(amount.try_cast("bigint"), overflow_error))


def exact_sum(amount: Column) -> Column:
    """Return the sum as a bigint, or 0 for no values. Only the final total must fit in 64 bits."""
    return zeroifnull(narrow(F.sum(widen(amount))))


def ascending(name: str) -> Column:
    """Build a sort key that orders the column ascending, with nulls last."""
    return struct(isnull(name).alias("missing"), col(name).alias("value"))


def latest_first(name: str) -> Column:
    """Build a sort key that orders a date or timestamp column descending, with nulls last."""
    negated_epoch_offset = timestamp_ntz_literal(datetime(1970, 1, 1)) - col(name).cast(
        "timestamp_ntz"
    )
    return struct(isnull(name).alias("missing"), negated_epoch_offset.alias("value"))
