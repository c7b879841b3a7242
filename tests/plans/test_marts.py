"""Test data mart business rules on small, hand-checkable inputs. All names are synthetic."""

from datetime import date

from forecourt.functions.text import collation_normalizer
from forecourt.plans import marts
from forecourt.plans.cleaning import get_valid_sales
from forecourt.schemas import (
    AFTER_SALES_RAW,
    CUSTOMER_ADDRESSES,
    CUSTOMERS_RAW,
    SALES_RAW,
)
from tests.support import assert_rows_equal, make_table_df

DAY = date(2025, 5, 19)


def make_sales_df(spark, *rows):
    defaults = {"customer_id": 1, "invoice_date": DAY}
    sales = [
        defaults | {"vin": vin, "model": model, "price": price}
        for vin, model, price in rows
    ]
    return make_table_df(spark, SALES_RAW, *sales)


def test_deduplicates_on_exact_text_and_aggregates_models_case_insensitively(spark):
    sales_df = make_sales_df(
        spark,
        ("V1", "Orva", "200.000.000"),
        ("V2", "Orva", "200,000,000"),
        ("V3", "ÓRVA", "200.000.000"),
        ("V4", "Orva ", "200.000.000"),
        ("V5", "orva", "-5"),
        ("V6", "Orva", "TBA"),
        ("V7", None, "400.000.001"),
    )
    assert_rows_equal(
        marts.compute_monthly_revenue(get_valid_sales(sales_df)),
        [
            ("2025-05", "LOW", "Orva", 400_000_000, 2),
            ("2025-05", "LOW", "Orva ", 200_000_000, 1),
            ("2025-05", "UNKNOWN", "orva", -5, 1),
            ("2025-05", "HIGH", None, 400_000_001, 1),
        ],
    )


def test_sales_mart_groups_models_using_report_collation(spark):
    model_variants = ["Orva X", "orva\xa0x", "Lu\u200bmo", "LUMO", "\ufb01ra", "Fíra"]
    valid_sales_df = get_valid_sales(
        make_sales_df(spark, *[("V", model, "1") for model in model_variants])
    )
    revenue_df = marts.compute_monthly_revenue(valid_sales_df)
    assert_rows_equal(
        revenue_df.select("model", "total"), [("Orva X", 2), ("LUMO", 2), ("Fíra", 2)]
    )


def test_rtrim_collation_ignores_trailing_spaces(spark):
    valid_sales_df = get_valid_sales(
        make_sales_df(spark, ("V1", "Orva", "1"), ("V2", "ORVA ", "2"))
    )
    revenue_df = marts.compute_monthly_revenue(
        valid_sales_df, collation_normalizer("UNICODE_CI_AI_RTRIM")
    )
    assert_rows_equal(revenue_df.select("model", "total"), [("ORVA ", 3)])


def test_groups_visits_by_ticket_customer_name_and_address(spark):
    names = {1: "Ana", 2: "ANA", 3: "Ana", 4: "Bo"}
    streets = {1: "Gang Ola", 2: "gang ola", 3: " Gang Ola"}
    tickets = (
        [("T1", "V", 1)] * 3 + [("T2", "V", 2)] * 2 + [("T3", "V", 3), (None, "V", 4)]
    )
    unmatched_tickets = [
        ("T4", "V", 99),
        ("T5", "V", None),
        ("T6", "v", 1),
        ("T7", None, 1),
    ]
    visits = [
        {
            "service_ticket": ticket,
            "vin": vin,
            "customer_id": customer_id,
            "service_date": DAY,
        }
        for ticket, vin, customer_id in tickets + unmatched_tickets
    ]
    addresses = [
        {"customer_id": key, "address": streets[key], "province": "Wihe"}
        for key in streets
    ]
    tables = marts.ServiceTables(
        make_table_df(spark, AFTER_SALES_RAW, *visits),
        make_sales_df(spark, ("V", None, None), ("V", None, None)),
        make_table_df(
            spark, CUSTOMERS_RAW, *[{"id": key, "name": names[key]} for key in names]
        ),
        make_table_df(spark, CUSTOMER_ADDRESSES, *addresses),
    )
    assert_rows_equal(
        marts.to_service_mart_rows(marts.build_service_groups(tables)),
        [
            ("2025", "V", "ANA", "Gang Ola, Wihe", 5, "MED"),
            ("2025", "V", "Ana", "Gang Ola, Wihe", 1, "LOW"),
            ("2025", "V", "Bo", "", 0, "LOW"),
        ],
    )
