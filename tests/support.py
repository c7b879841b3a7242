"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from contextlib import closing, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently, create_small_df

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_table_df(spark, spec, *rows):
    """Build a DataFrame from dict rows using the spec's schema. Omitted columns are null."""
    columns = StructType.fromDDL(spec.ddl).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], spec.ddl
    )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Return a dict mapping each input value to the result of the column expression."""
    df = create_small_df(spark, [[value] for value in values], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


def get_physical_plan(df):
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans, original = [], DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to ignore differences from summation order."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(df, expected_rows):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (unexpected[:5], missing[:5]) == ([], [])


def run_sql(sql, data_dir):
    """Run SQL on an extract's tables in DuckDB and return the result schema and rows."""
    with closing(duckdb.connect()) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def run_sql_to_pandas(sql, data_dir):
    """Run SQL and return a pandas DataFrame built from plain Python values."""
    schema, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in schema])


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match the SQL result."""
    expected_schema, expected_rows = run_sql(sql, data_dir)
    assert [
        (name, SQL_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
    ] == expected_schema
    assert_rows_equal(df, expected_rows)


def assert_query_matches_sql(spark, query, sql, data_dirs):
    """Assert that the query matches the SQL on each extract, checking concurrently for speed."""

    def check_extract(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on the extract {data_dir}")
            raise

    run_concurrently(spark, check_extract, data_dirs)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def crash_in(owner, name, when=lambda *_: True):
    """Patch a function or method to raise `SimulatedCrash` if `when(*args)` is true."""
    original = getattr(owner, name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_crash):
        yield


def query_name(value):
    """Return a pytest parameter ID: the query function's name, or "sql" for a SQL string."""
    return getattr(value, "__name__", "sql")
