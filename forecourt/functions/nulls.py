"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, columns))
