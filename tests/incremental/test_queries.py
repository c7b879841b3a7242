"""Compare the incremental jobs with full rebuilds in SQL."""

import pytest

from forecourt.incremental import queries, sql
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.incremental_clean_sales, sql.APPENDED_SALES),
    (queries.incremental_clean_after_sales, sql.UPDATED_VISITS),
    (queries.incremental_sales_summary, sql.MOVED_TOTALS),
    (queries.incremental_aftersales_summary, sql.AFTERSALES_CHANGES),
]


@pytest.mark.parametrize(("query", "expected"), CASES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches_sql(spark, query, expected, data_dirs)
