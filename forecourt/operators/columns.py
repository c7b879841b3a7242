"""Column and schema operations on DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.functions.text import strip


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def strip_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing whitespace from `columns` (all string columns by default)."""
    names = get_string_columns(df) if columns is None else columns
    return df.withColumns({name: strip(name) for name in names})


def add_audit_timestamp(df: DataFrame, column: str, run_time: datetime) -> DataFrame:
    """Set an audit column to the run time on every row."""
    return df.withColumn(column, timestamp_ntz_literal(run_time))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns are null; unknown ones raise."""
    input_cols = set(df.columns)
    if unknown_cols := sorted(input_cols - set(schema.names)):
        raise ValueError(f"The table has no column {', '.join(unknown_cols)}")
    exprs = {
        name: col(name) if name in input_cols else lit(None) for name in schema.names
    }
    return df.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in schema])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
