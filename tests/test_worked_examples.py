"""Tests that compare reports on a small synthetic dealership dataset with hand-computed results.

Rows are pipe-delimited. A dash represents null, and floats have four significant digits.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from forecourt.catalog import QUERIES
from forecourt.plans.cleaning import get_standardized_sales
from forecourt.reports.revenue import compute_revenue_concentration, rank_top_models
from forecourt.schemas import CUSTOMER_ADDRESSES, INPUT_TABLES, SALES_RAW
from tests import made_up
from tests.support import assert_rows_equal, make_table_df

TABLES = {
    # Ana was born on a leap day and has two customer records. Customer 9 has no record.
    "customers_raw": """
        1|Ana|29/02/1996|2024-01-01
        2|PT Orla|-|2024-01-01
        3|ANA|1996-02-29|2025-01-01
        4|-|never|-""",
    # One invoice is duplicated, AAA is resold, and Ana buys before and after turning 30.
    "sales_raw": """
        AAA|1|Orva|2025-01-10|100|2025-01-10
        AAA|1|Orva|2025-01-10|100|2025-02-01
        BBB|2|orva |2026-01-10|300|2026-01-10
        CCC|1|Lumo|2026-02-28|300|2026-02-28
        AAA|3|Orva|2026-03-01|700|2026-02-28
        DDD|9|Lumo|2026-01-10|TBA|2026-01-10
        EEE|-|-|-|100.000.000|-""",
    # AAA has repeat visits after 30 and 31 days. BBB is serviced the day before its sale,
    # with a reused ticket ID.
    "after_sales_raw": """
        T1|AAA|1|Orva|2025-01-20|REPAIR|2025-01-20
        T1|AAA|1|Orva|2025-01-20|REPAIR|2025-01-20
        T2|AAA|2|Orva|2025-02-19|repair|2025-02-17
        T3|AAA|1|Lumo|2025-03-22|REPAIR|2025-04-01
        T1|BBB|2|Orva|2026-01-09|TYRES|2026-01-09
        -|CCC|1|Lumo|2026-02-28|-|-
        T4|CCC|9|Lumo|-|-|-
        T5|aaa|1|-|2025-02-17|-|2025-02-17
        T6|BBX|2|-|2026-02-01|-|-""",
    "customer_addresses": """
        1|1|Gang Ola|Kezu|Wihe|-|-
        2|4|-|KEZU|Dromu|-|-
        3|9|x|KEZU|Wihe|-|-""",
    # The file drop for the 2nd is missing, and the one for the 3rd arrives after the 4th's.
    "address_updates": """
        2025-02-01|1|1| Gang Ola |Kezu|Wihe|-|2025-01-31
        2025-02-01|2|-|x|-|-|-|2025-01-31
        2025-02-03|1|2|first|-|-|-|2025-02-09
        2025-02-03|2|2|Ruko|-|-|-|2025-02-09
        2025-02-04|1|2|Lorong|-|-|-|2025-02-04
        2025-02-04|2|1|Jalan|Kezu|Wihe|-|2025-02-04""",
}

# Each key is a query name or a SQL statement that selects from that query's result.
EXPECTED_RESULTS = {
    "SELECT * FROM sales_rollup WHERE grouped_by IN ('all', 'sale_year', 'model')": """
        all|-|-|-|5|3|100001400
        sale_year|2025|-|-|1|1|100
        sale_year|2026|-|-|3|3|1300
        sale_year|-|-|-|1|0|100000000
        model|-|-|ORVA|3|3|1100
        model|-|-|LUMO|1|1|300
        model|-|-|-|1|0|100000000""",
    "SELECT * FROM sales_growth WHERE periode NOT BETWEEN '2025-03' AND '2025-11'": """
        ORVA|2025-01|100|100|-|-
        ORVA|2025-02|0|100|-1|-
        ORVA|2025-12|0|100|-|-
        ORVA|2026-01|300|300|-|2
        ORVA|2026-02|0|300|-1|-
        ORVA|2026-03|700|1000|-|-
        LUMO|2026-02|300|300|-|-
        LUMO|2026-03|0|300|-1|-""",
    "top_models_by_province": """
        WIHE|2025|ORVA|1|100|1
        WIHE|2026|LUMO|1|300|1
        -|2026|ORVA|2|1000|1""",
    "sales_by_customer_type": """
        2025|INDIVIDUAL|20|UNKNOWN|1|100
        2026|CORPORATE|-|UNKNOWN|1|300
        2026|INDIVIDUAL|20|UNKNOWN|1|300
        2026|INDIVIDUAL|30|UNKNOWN|1|700
        -|NO_CUSTOMER|-|LOW|1|100000000""",
    "revenue_concentration": """
        3|1|700|1|700|0.5
        1|2|400|2|1100|0.7857
        2|1|300|3|1400|1""",
    "customer_360": """
        1|Ana|INDIVIDUAL|1996-02-29|Gang Ola, Kezu, Wihe|2|400|2026-02-28|5|3|2026-02-28
        2|PT Orla|CORPORATE|-||1|300|2026-01-10|3|3|2026-02-01
        3|ANA|INDIVIDUAL|1996-02-29||1|700|2026-03-01|0|0|-
        4|-|UNKNOWN|-|KEZU, Dromu|0|0|-|0|0|-""",
    "repurchase_matrix": "ORVA|LUMO|1|1|414",
    "vehicle_ownership": """
        AAA|1|1|2025-01-10|2026-03-01|4|1
        AAA|2|3|2026-03-01|-|0|0
        BBB|1|2|2026-01-10|-|0|0
        CCC|1|1|2026-02-28|-|1|0
        DDD|1|9|2026-01-10|-|0|0""",
    "service_due_list": "AAA|2025-03-22|30|2025-04-21|341|1|Ana",
    "repeat_visit_rates": """
        ORVA|REPAIR|2|1|0.5
        LUMO|REPAIR|1|0|0
        ORVA|TYRES|1|0|0""",
    "service_retention_cohorts": """
        2025-01|0|1|1|1
        2025-01|1|1|0|0
        2026-01|0|2|0|0
        2026-02|0|1|1|1""",
    "priority_transitions": """
        2025|LOW|NONE|1
        2025|NONE|LOW|2""",
    "first_service_survival": """
        2025|10|1|1|0
        2026|0|1|3|0.6667""",
    "address_history": """
        1|1|Gang Ola|Kezu|Wihe|-|2025-02-04|False
        1|2|Jalan|Kezu|Wihe|2025-02-04|-|True
        2|1|Ruko|-|-|2025-02-03|2025-02-04|False
        2|2|Lorong|-|-|2025-02-04|-|True
        4|1|-|KEZU|Dromu|-|-|True
        9|1|x|KEZU|Wihe|-|-|True""",
    "SELECT service_ticket, origin, drop_date, address FROM address_at_service": """
        T1|STORED|-|Gang Ola
        T1|STORED|-|Gang Ola
        T2|DROP|2025-02-04|Lorong
        T3|DROP|2025-02-04|Jalan
        T1|DROP|2025-02-04|Lorong
        -|DROP|2025-02-04|Jalan
        T4|STORED|-|x
        T5|DROP|2025-02-04|Jalan
        T6|DROP|2025-02-04|Lorong""",
    "address_drop_audit": """
        2025-02-01|ON_TIME|2|1|0|0|1
        2025-02-02|MISSING|0|0|0|0|0
        2025-02-03|LATE|2|0|1|0|0
        2025-02-04|ON_TIME|2|0|0|2|0""",
    "late_drop_overwrites": "2|2025-02-03|2025-02-04|Ruko|Lorong|-|-",
    "standardize_places": """
        1|KEZU|Wihe|Wihe|False
        4|KEZU|Dromu|Wihe|True
        9|KEZU|Wihe|Wihe|False""",
    "golden_customers": """
        1|2|ANA|1996-02-29|Gang Ola|Kezu|Wihe|1100|5
        2|1|PT Orla|-|-|-|-|300|3
        4|1|-|-|-|KEZU|Dromu|0|0""",
    "revenue_reconciliation": """
        2025-01|2|0|1|1|200|100|100
        2026-01|2|1|0|1|300|0|300
        2026-02|1|0|0|1|300|0|300
        2026-03|1|0|0|1|700|0|700
        -|1|0|0|1|100000000|0|100000000""",
    "service_reconciliation": """
        2025|5|1|0|0|4|1
        2026|3|1|0|1|1|1
        -|1|0|1|0|0|0""",
    "duplicate_sales_review": "1|Orva|2025-01-10|100|2|1|SAME_VEHICLE|100|2025-01-10|2025-02-01",
    "SELECT * FROM dedupe_service_tickets WHERE service_ticket IN ('T1', 'T4') OR vin = 'CCC'": """
        T1|BBB|2|Orva|2026-01-09|TYRES|2026-01-09|3|2|2
        T4|CCC|9|Lumo|-|-|-|1|1|1""",
    "mart_key_conflicts": "2025|AAA|REPEATED_KEY|2|2|4|LOW",
    "orphan_vins": """
        aaa|1|1|2025-02-17|2025-02-17|True
        BBX|1|1|2026-02-01|2026-02-01|False""",
    "orphan_vin_matches": "BBX|1|1|BBB|True",
    "dangling_customer_ids": "9|1|1|1|0",
    "SELECT service_ticket, verdict, buyer_id FROM service_sale_consistency": """
        T1|OK|1
        T1|OK|1
        T2|OTHER_CUSTOMER|1
        T3|OTHER_MODEL|1
        T1|BEFORE_SALE|-
        -|OK|1
        T4|UNCHECKABLE|-
        T5|NEVER_SOLD|-
        T6|NEVER_SOLD|-""",
    "SELECT * FROM profile_raw_columns WHERE column_name IN ('price', 'customer_id')": """
        sales_raw|price|7|0|5|2|0|11
        sales_raw|customer_id|7|1|4|3|-|-
        after_sales_raw|customer_id|9|0|3|5|-|-""",
    "text_format_profile": """
        dob|99/99/9999|1|1|29/02/1996
        dob|9999-99-99|1|1|1996-02-29
        dob|AAAAA|1|0|never
        price|999|5|5|100
        price|AAA|1|0|TBA
        price|999.999.999|1|1|100.000.000""",
    "daily_quality_trend": """
        sales_raw|2025-01-10|1|0|0|-|False
        sales_raw|2025-02-01|1|1|1|0|True
        sales_raw|2026-01-10|2|1|0.5|-|False
        sales_raw|2026-02-28|2|0|0|-|False
        after_sales_raw|2025-01-20|2|0|0|-|False
        after_sales_raw|2025-02-17|2|1|0.5|0|True
        after_sales_raw|2025-04-01|1|0|0|-|False
        after_sales_raw|2026-01-09|1|0|0|-|False""",
    "late_arrival_profile": """
        sales_raw|2025-01|2|1|0|1|22|22
        sales_raw|2026-01|2|0|0|0|0|0
        sales_raw|2026-02|1|0|0|0|0|0
        sales_raw|2026-03|1|0|1|0|-1|-1
        after_sales_raw|2025-01|2|0|0|0|0|0
        after_sales_raw|2025-02|2|0|1|0|0|0
        after_sales_raw|2025-03|1|1|0|1|10|10
        after_sales_raw|2026-01|1|0|0|0|0|0""",
    "price_outliers": "AAA|3|Orva|2026-03-01|700|700|300|HIGH",
    "value_counts": """
        dob_flag|OK|2|1
        dob_flag|INVALID_VALUE|1|2
        dob_flag|NULL|1|3
        customer_type|INDIVIDUAL|2|1
        customer_type|CORPORATE|1|2
        customer_type|UNKNOWN|1|3""",
    "quality_counters": """
        customers_raw|read|4
        customers_raw|invalid_dob|1
        sales_raw|read|7
        sales_raw|unpriced|1
        sales_raw|duplicate|1
        after_sales_raw|read|9
        after_sales_raw|orphan|2
        address_updates|read|6
        address_updates|dropped|1
        address_updates|upserted|5""",
    "SELECT * FROM check_constraints WHERE violations > 0": """
        address_updates|customer_id|not_null|6|1
        address_updates|customer_id|unique|6|5""",
}

PARSERS = {
    "bigint": int,
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def split_lines(text):
    return [line.strip() for line in text.strip().splitlines()]


def written(value):
    if isinstance(value, float):
        return f"{value:.4g}"
    return "-" if value is None else str(value).removesuffix(" 00:00:00")


def query_in(question):
    return next(token for token in question.split() if token in QUERIES)


@pytest.fixture(scope="module")
def dealership(tmp_path_factory):
    tables = {}
    for spec in INPUT_TABLES:
        parsers = [PARSERS[column.split()[1]] for column in spec.ddl.split(",")]
        tables[spec.name] = [
            [
                None if cell == "-" else parse(cell)
                for parse, cell in zip(parsers, line.split("|"))
            ]
            for line in split_lines(TABLES[spec.name])
        ]
    return made_up.write_extract(tmp_path_factory.mktemp("dealership"), tables)


@pytest.mark.parametrize("question", EXPECTED_RESULTS, ids=query_in)
def test_query_matches_hand_computed_results(spark, dealership, question):
    query_name = query_in(question)
    result_df = QUERIES[query_name](spark, dealership)
    if question != query_name:
        result_df = spark.sql(
            question.replace(query_name, "{result}"), result=result_df
        )
    actual = ["|".join(map(written, row)) for row in result_df.collect()]
    assert Counter(actual) == Counter(split_lines(EXPECTED_RESULTS[question]))


def test_tied_models_share_a_rank_but_tied_customers_do_not(spark):
    prices = {"A": 9, "B": 7, "C": 5, "D": 5, "E": 4}
    rows = [
        {
            "customer_id": -n,
            "model": model,
            "invoice_date": date(2025, 1, 1),
            "price": str(price),
        }
        for n, (model, price) in enumerate(prices.items())
    ]
    sales_df = get_standardized_sales(make_table_df(spark, SALES_RAW, *rows))
    top_models_df = rank_top_models(sales_df, make_table_df(spark, CUSTOMER_ADDRESSES))
    assert_rows_equal(
        top_models_df.select("model", "model_rank"), zip("ABCD", [1, 2, 3, 3])
    )
    ranks_df = compute_revenue_concentration(sales_df).select(
        "revenue_rank", "customer_id"
    )
    assert_rows_equal(ranks_df, enumerate([0, -1, -3, -2, -4], 1))
