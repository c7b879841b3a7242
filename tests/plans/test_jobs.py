"""Test the output and idempotency of the core jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.defaults import RUN_TIME
from forecourt.plans import queries, sql
from forecourt.plans.bootstrap import load_source_tables
from forecourt.plans.cleaning import refresh_clean_tables
from forecourt.plans.marts import build_marts_from_clean
from forecourt.schemas import SALES_MART, SERVICE_MART
from forecourt.sources.extract import Extract
from tests.support import assert_matches_sql, assert_rows_equal, run_sql


def test_marts_from_clean_layer_match_marts_from_raw_tables(
    spark, warehouse, messy_dir
):
    extract = Extract(spark, messy_dir)
    warehouse.save("customer_addresses", extract.addresses)
    warehouse.save("sales_clean", spark.range(3))
    report = refresh_clean_tables(extract, warehouse, RUN_TIME)
    for table, row_count, _, flagged_count in run_sql(sql.CLEAN_LAYER_SIZES, messy_dir)[
        1
    ]:
        assert (report[table]["rows"], report[table]["flagged"]) == (
            row_count,
            flagged_count,
        )
    marts = build_marts_from_clean(warehouse, RUN_TIME)
    assert_matches_sql(marts[SALES_MART.name], sql.SALES_SUMMARY, messy_dir)
    assert_matches_sql(marts[SERVICE_MART.name], sql.AFTERSALES_SUMMARY, messy_dir)


def test_bootstrap_is_idempotent(spark, warehouse, sample_root):
    extract = Extract(spark, str(sample_root / "sf0.001"))
    first_result = load_source_tables(extract, warehouse)
    assert load_source_tables(extract, warehouse) == first_result
    assert_rows_equal(warehouse.read("customers_raw"), extract.customers.collect())


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "query", [queries.sort_sales_summary, queries.sort_service_summary]
)
def test_report_files_are_globally_sorted(spark, messy_dir, tmp_path, query):
    report_df = query(spark, messy_dir, report_dir=str(tmp_path / "report"))
    part_files = sorted(Path(tmp_path, "report").glob("*.parquet"))
    ranks = [
        rank
        for path in part_files
        for rank in pq.read_table(path)["sort_rank"].to_pylist()
    ]
    assert len(part_files) > 1
    assert ranks == sorted(row.sort_rank for row in report_df.collect())


# Synthetic test data.
NEW_ADDRESS_CSV_LINES = ["customer_id,address,city,province", "1,New Street,Kezu,Wihe"]


def is_new_address_published(warehouse):
    return (
        not warehouse.read(SERVICE_MART.name)
        .filter("address like 'New Street%'")
        .isEmpty()
    )
