"""Verify that incremental warehouse updates produce the same result as a full rebuild."""

from datetime import date

import pytest

from forecourt.addresses.sql import MERGED_ADDRESSES
from forecourt.defaults import CUTOVER, RUN_TIME
from forecourt.incremental import warehouse as updating
from forecourt.incremental.sales import read_affected_months, update_sales_mart
from forecourt.incremental.service import update_service_mart
from forecourt.plans import cleaning, marts, sql
from forecourt.schemas import (
    AFTER_SALES_RAW,
    CUSTOMER_ADDRESSES,
    CUSTOMERS_RAW,
    SALES_RAW,
    SOURCE_TABLES,
)
from forecourt.sources.extract import Extract
from forecourt.sources.warehouse import Batch
from tests import made_up
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    get_physical_plan,
    make_table_df,
    written_plans,
)

REBUILT_SERVICE_SUMMARY = f"""
WITH merged AS ({MERGED_ADDRESSES})
FROM (WITH customer_addresses AS (FROM merged) FROM ({sql.AFTERSALES_SUMMARY}))
"""


def test_batch_replayed_after_crash_is_applied_exactly_once(spark, warehouse, tmp_path):
    full_data = made_up.generate_dirty_tables(seed=21)
    old = dict(full_data)
    new = {"address_updates": full_data["address_updates"]}
    customers = full_data["customers_raw"]
    old["customers_raw"], new["customers_raw"] = (
        customers[::2],
        customers[:1] + customers[1::2],
    )
    for name in ("sales_raw", "after_sales_raw"):
        old[name] = [row for row in full_data[name] if row[-1] and row[-1] < CUTOVER]
        new[name] = [
            row for row in full_data[name] if not row[-1] or row[-1] >= CUTOVER
        ]
    history = Extract(spark, made_up.write_extract(tmp_path / "old", old))
    batch = Extract(spark, made_up.write_extract(tmp_path / "new", new))
    full_dir = made_up.write_extract(tmp_path / "whole", full_data)
    warehouse.replace_all(
        {spec.name: history.read(spec.name) for spec in SOURCE_TABLES}
    )
    cleaning.refresh_clean_tables(warehouse, warehouse, RUN_TIME)

    with crash_in(updating, "update_service_mart"), pytest.raises(SimulatedCrash):
        updating.apply_batch(warehouse, batch, Batch("january"), RUN_TIME)
    updating.apply_batch(warehouse, batch, Batch("january"), RUN_TIME)

    rebuild_queries = {
        "customers_raw": "FROM customers_raw",
        "sales_raw": "FROM sales_raw",
        "customers_clean": sql.CLEAN_CUSTOMERS,
        "sales_clean": sql.CLEAN_SALES,
        "after_sales_clean": sql.CLEAN_AFTER_SALES,
        "sales_summary": sql.SALES_SUMMARY,
        "aftersales_summary": REBUILT_SERVICE_SUMMARY,
    }
    for name, expected in rebuild_queries.items():
        assert_matches_sql(warehouse.read(name), expected, full_dir)
    versions = [warehouse.table(name).version for name in rebuild_queries]
    updating.apply_batch(warehouse, batch, Batch("january"), RUN_TIME)
    assert [warehouse.table(name).version for name in rebuild_queries] == versions


def test_rebuilds_summaries_only_when_another_job_changes_inputs(
    spark, warehouse, messy_dir, empty_dir
):
    def apply_empty_batch(name):
        updating.apply_batch(
            warehouse, Extract(spark, empty_dir), Batch(name), RUN_TIME
        )
        return warehouse.read("aftersales_summary")

    extract = Extract(spark, messy_dir)
    cleaning.refresh_clean_tables(extract, warehouse, RUN_TIME)
    assert set(apply_empty_batch("first").inputFiles()) == set(
        apply_empty_batch("second").inputFiles()
    )
    warehouse.save("customer_addresses", extract.addresses)
    assert_matches_sql(apply_empty_batch("third"), sql.AFTERSALES_SUMMARY, messy_dir)


def test_rewrites_only_partitions_with_new_sales(spark, warehouse):
    def make_sales(*rows):
        records = [
            {"model": model, "invoice_date": date(2025, month, 1), "price": price}
            for model, month, price in rows
        ]
        return make_table_df(spark, SALES_RAW, *records)

    history = make_sales(("Orva", 1, "5"), ("Orva", 2, "5"))
    mart = warehouse.table("mart")
    mart.replace(
        marts.build_sales_mart(cleaning.get_valid_sales(history), CUTOVER),
        partition_by="periode",
    )
    january_files = mart.read(["2025-01"]).inputFiles()
    late_sales = make_sales(("Orva", 1, "5"), ("ORVA", 2, "5"), ("Orva", 3, "0"))
    changes = update_sales_mart(
        mart, cleaning.add_clean_price(history), late_sales, Batch("late"), RUN_TIME
    )
    assert_rows_equal(
        changes.drop("class"),
        [("2025-02", "ORVA", 5, 10), ("2025-03", "Orva", None, 0)],
    )
    assert mart.read(["2025-01"]).inputFiles() == january_files


@pytest.mark.usefixtures("spread_out")
def test_large_batch_shuffles_existing_service_mart_once(spark, warehouse):
    def make_visits(*vins):
        visit = {
            "service_ticket": "T",
            "customer_id": 1,
            "service_date": date(2025, 5, 1),
        }
        return make_table_df(
            spark, AFTER_SALES_RAW, *[visit | {"vin": vin} for vin in vins]
        )

    old = marts.ServiceTables(
        make_visits("A", "B"),
        make_table_df(spark, SALES_RAW, *[{"vin": vin} for vin in "AaBC"]),
        make_table_df(spark, CUSTOMERS_RAW, {"id": 1}),
        make_table_df(spark, CUSTOMER_ADDRESSES),
    )
    mart = warehouse.table("mart")
    visit_counts = warehouse.table("tallies")
    mart.replace(
        marts.build_service_mart(marts.build_service_groups(old), CUTOVER),
        partition_by="periode",
    )
    visit_counts.replace(marts.preaggregate_visits(old.visits))
    new = old._replace(visits=make_visits("A", "a", "C"))
    empty_deltas = {"new_sales": old.sales.limit(0), "changed_customers": old.addresses}
    with written_plans() as plans:
        changes = update_service_mart(
            mart, visit_counts, new, Batch("may"), RUN_TIME, **empty_deltas
        )

    assert "REBALANCE" not in plans[-1]
    assert get_physical_plan(changes).count("Exchange") == 1
    assert_rows_equal(
        changes.select("change", "vin", "count_service"),
        [("REMOVED", "A", 1), ("ADDED", "A", 3), ("ADDED", "C", 1)],
    )
    assert_rows_equal(
        mart.read().select("vin", "count_service", "updated_at"),
        [("A", 3, RUN_TIME), ("B", 1, CUTOVER), ("C", 1, RUN_TIME)],
    )


def test_read_affected_months_skips_files_of_other_months(spark, warehouse):
    invoice_dates = [date(2025, 1, 5), date(2025, 2, 5), None]
    table = warehouse.table("sales")
    table.replace(
        make_table_df(
            spark, SALES_RAW, *[{"invoice_date": day} for day in invoice_dates]
        )
    )
    history = read_affected_months(
        table, make_table_df(spark, SALES_RAW, {"invoice_date": date(2025, 2, 9)}, {})
    )
    assert_rows_equal(history.select("invoice_date"), [[invoice_dates[1]], [None]])
    assert len(history.inputFiles()) == 2
