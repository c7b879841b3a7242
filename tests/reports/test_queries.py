"""Tests that compare the business reports with their reference SQL."""

import pytest

from forecourt.reports import queries, sql
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.sales_rollup, sql.SALES_SUBTOTALS),
    (queries.sales_growth, sql.MONTHLY_GROWTH),
    (queries.top_models_by_province, sql.TOP_MODELS),
    (queries.sales_by_customer_type, sql.REVENUE_BY_CUSTOMER_TYPE),
    (queries.revenue_concentration, sql.REVENUE_CONCENTRATION),
    (queries.customer_360, sql.CUSTOMER_RECORDS),
    (queries.repurchase_matrix, sql.REPURCHASES),
    (queries.vehicle_ownership, sql.OWNERSHIP_PERIODS),
    (queries.service_due_list, sql.OVERDUE_VEHICLES),
    (queries.repeat_visit_rates, sql.REPEAT_VISIT_RATES),
    (queries.service_retention_cohorts, sql.RETENTION_COHORTS),
    (queries.priority_transitions, sql.PRIORITY_TRANSITIONS),
    (queries.first_service_survival, sql.FIRST_SERVICE_CURVE),
]


@pytest.mark.parametrize(("query", "expected"), CASES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches_sql(spark, query, expected, data_dirs)
