"""Data sources and sinks: Parquet directories, CSV files and relational databases."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """A data source whose tables can be read by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read all rows and columns of a table."""


class Store(Source, Protocol):
    """A data source whose tables can be overwritten."""

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables' data and schemas; no table changes unless all writes succeed."""
