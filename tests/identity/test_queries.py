"""Compare the identity resolution jobs with their reference SQL."""

import pytest

from forecourt.identity import queries, sql
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.duplicate_customers, sql.DUPLICATE_REGISTRATIONS),
    (queries.customer_identity_clusters, sql.IDENTITY_CLUSTERS),
    (queries.golden_customers, sql.MASTER_CUSTOMERS),
    (queries.vehicle_sharing_groups, sql.SHARING_GROUPS),
]


@pytest.mark.parametrize(("query", "expected"), CASES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches_sql(spark, query, expected, data_dirs)
