"""Test each data quality report against its reference SQL."""

import pytest

from forecourt.quality import queries, sql
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.check_constraints, sql.CONSTRAINT_VIOLATIONS),
    (queries.value_counts, sql.LABEL_FREQUENCIES),
    (queries.quality_counters, sql.RUN_COUNTERS),
    (queries.daily_quality_trend, sql.DAILY_TREND),
    (queries.profile_raw_columns, sql.COLUMN_PROFILES),
    (queries.text_format_profile, sql.TEXT_FORMATS),
    (queries.late_arrival_profile, sql.ENTRY_LAGS),
    (queries.revenue_reconciliation, sql.REVENUE_RECONCILIATION),
    (queries.service_reconciliation, sql.SERVICE_RECONCILIATION),
    (queries.mart_key_conflicts, sql.MART_KEY_CONFLICTS),
    (queries.duplicate_sales_review, sql.DUPLICATE_SALES),
    (queries.dedupe_service_tickets, sql.LATEST_TICKETS),
    (queries.price_outliers, sql.PRICE_OUTLIERS),
    (queries.orphan_vins, sql.UNSOLD_VEHICLES),
    (queries.orphan_vin_matches, sql.VIN_SUGGESTIONS),
    (queries.dangling_customer_ids, sql.UNKNOWN_CUSTOMERS),
    (queries.service_sale_consistency, sql.VISIT_VERDICTS),
    (queries.resolve_mart_conflicts, sql.ONE_ROW_PER_VEHICLE),
    (queries.repair_prices, sql.REPAIRED_PRICES),
    (queries.repair_service_years, sql.MISDATED_VISITS),
    (queries.repair_city_spellings, sql.MISSPELT_CITIES),
]


@pytest.mark.parametrize(("query", "expected"), CASES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches_sql(spark, query, expected, data_dirs)
