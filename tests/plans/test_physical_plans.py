"""Test the physical plan properties that let the jobs scale to large tables."""

import re

import pytest

from forecourt.defaults import RUN_TIME
from forecourt.plans import cleaning, delivery, marts
from forecourt.session import session_settings
from forecourt.sources.extract import Extract
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")

EXPECTED_SHUFFLE_COUNTS = {
    "customers_clean": 0,
    "sales_clean": 2,
    "after_sales_clean": 3,
    "dm_sales_summary": 3,
    "dm_aftersales_summary": 9,
}


@pytest.fixture
def plans(spark, messy_dir):
    extract = Extract(spark, messy_dir)
    clean_tables = {
        name: cleaning.build_clean_table(extract, name, RUN_TIME)
        for name in cleaning.CLEAN_TABLES
    }
    tables = clean_tables | marts.build_marts_from_raw(extract, RUN_TIME)
    return {name: get_physical_plan(df) for name, df in tables.items()}


def test_core_plans_avoid_python_udfs_broadcasts_cross_joins_and_single_partitions(
    plans,
):
    for plan in plans.values():
        assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_shuffle_counts_match_expected(plans):
    assert {
        name: plan.count("Exchange") for name, plan in plans.items()
    } == EXPECTED_SHUFFLE_COUNTS


def test_mart_scans_prune_unused_columns(plans):
    def get_scanned_columns(table_name):
        column_lists = re.findall(
            r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plans[table_name])
        )
        return sorted(column_lists)

    assert get_scanned_columns("dm_sales_summary") == [
        "customer_id,model,invoice_date,price"
    ]
    assert get_scanned_columns("dm_aftersales_summary") == [
        "customer_id,address,city,province",
        "id,name",
        "service_ticket,vin,customer_id,service_date",
        "vin",
    ]


def test_service_report_ranks_mart_without_hash_shuffle(spark, messy_dir):
    mart_df = marts.build_marts_from_raw(Extract(spark, messy_dir), RUN_TIME)[
        "dm_aftersales_summary"
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "hashpartitioning" not in get_physical_plan(
            delivery.build_service_report(mart_df)
        )
