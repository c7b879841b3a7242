"""Compare the address jobs with their reference SQL."""

import pytest

from forecourt.addresses import queries, sql
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.merge_address_updates, sql.MERGED_ADDRESSES),
    (queries.append_new_addresses, sql.APPENDED_ADDRESSES),
    (queries.address_history, sql.ADDRESS_HISTORY),
    (queries.address_at_service, sql.ADDRESS_AT_SERVICE),
    (queries.address_drop_audit, sql.ADDRESS_DROP_AUDIT),
    (queries.late_drop_overwrites, sql.LATE_DROP_OVERWRITES),
    (queries.standardize_places, sql.STANDARD_PLACES),
]


@pytest.mark.parametrize(("query", "expected"), CASES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches_sql(spark, query, expected, data_dirs)
