"""Bootstrap a warehouse by recreating and bulk-loading the four source tables."""

import logging
from typing import NamedTuple

from pyspark.sql.functions import count, count_if

from forecourt.operators.constraints import exceeds_max_length
from forecourt.schemas import SOURCE_TABLES, TableSpec
from forecourt.session import run_concurrently
from forecourt.sources import Source
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_RESULT_DDL = (
    "table_name string, rows_offered bigint, rows_too_long bigint, rows_loaded bigint, "
    "null_cells bigint"
)


class LoadResult(NamedTuple):
    """Metrics for one bulk load. `rows_loaded` and `null_cells` are read from the target table."""

    table_name: str
    rows_offered: int
    rows_too_long: int
    rows_loaded: int
    null_cells: int


def load_table(source: Source, warehouse: Warehouse, spec: TableSpec) -> LoadResult:
    """Recreate and load a table, leaving it empty if any string exceeds its maximum length."""
    table = warehouse.table(spec.name)
    source_df = source.read(spec.name)
    source_count, oversized_count = source_df.agg(
        count("*"), count_if(exceeds_max_length(spec))
    ).first()
    table.recreate(spec.ddl)
    if not oversized_count:
        table.append(source_df)
    null_count = sum(count("*") - count(name) for name in table.schema.names)
    result = LoadResult(
        spec.name,
        source_count,
        oversized_count,
        *table.read().agg(count("*"), null_count).first()
    )
    log.log(logging.ERROR if oversized_count else logging.INFO, "%s", result)
    return result


def load_source_tables(source: Source, warehouse: Warehouse) -> list[LoadResult]:
    """Load all source tables concurrently. A rejected table does not block the others."""
    return run_concurrently(
        warehouse.spark, lambda spec: load_table(source, warehouse, spec), SOURCE_TABLES
    )
