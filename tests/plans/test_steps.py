"""Test each pipeline step against its reference SQL."""

import pytest

from forecourt.addresses.sql import LATEST_UPDATES
from forecourt.plans import steps, steps_sql
from forecourt.plans.sql import MONTHLY_REVENUE, YEARLY_VISITS
from tests.support import assert_matches_sql, query_name

CASES = [
    (steps.scan_table, steps_sql.ALL_SALES),
    (steps.ensure_table, steps_sql.ALL_ADDRESSES),
    (steps.append_rows, steps_sql.INSERTED_UPDATES),
    (steps.overwrite_table, steps_sql.PRICED_SALES),
    (steps.upsert_by_key, steps_sql.MERGED_TEXTS),
    (steps.assign_surrogate_ids, steps_sql.NEW_ADDRESS_IDS),
    (steps.refresh_mart, steps_sql.PUBLISHED_SALES_MART),
    (steps.strip_strings, steps_sql.STRIPPED_UPDATES),
    (steps.drop_null_keys, steps_sql.KEYED_UPDATES),
    (steps.drop_source_id, steps_sql.ADDRESSES_WITHOUT_IDS),
    (steps.stamp_audit_time, steps_sql.TIMESTAMPED_UPDATES),
    (steps.keep_last_per_key, LATEST_UPDATES),
    (steps.parse_date_multi, steps_sql.RAW_AND_PARSED_BIRTH_DATES),
    (steps.null_implausible_date, steps_sql.PLAUSIBLE_BIRTH_DATES),
    (steps.flag_parse_status, steps_sql.BIRTH_DATE_STATUSES),
    (steps.classify_by_keyword, steps_sql.CUSTOMER_TYPES),
    (steps.parse_grouped_integer, steps_sql.PARSED_PRICES),
    (steps.flag_duplicates, steps_sql.FLAGGED_SALES),
    (steps.filter_countable_sales, steps_sql.VALID_SALES_ROWS),
    (steps.month_period, steps_sql.SALE_MONTHS),
    (steps.band_price, steps_sql.PRICE_CLASSES),
    (steps.sum_sales_by_group, MONTHLY_REVENUE),
    (steps.distinct_keys, steps_sql.SOLD_VINS),
    (steps.flag_key_exists, steps_sql.FLAGGED_TICKETS),
    (steps.filter_known_vins, steps_sql.VISITS_OF_SOLD_VEHICLES),
    (steps.join_service_customer, steps_sql.VISITS_WITH_NAMES),
    (steps.left_join_address, steps_sql.VISITS_WITH_ADDRESSES),
    (steps.year_period, steps_sql.VISIT_YEARS),
    (steps.count_services_by_group, YEARLY_VISITS),
    (steps.band_service_count, steps_sql.VISIT_COUNT_PRIORITIES),
    (steps.join_nonblank, steps_sql.ONE_LINE_ADDRESSES),
]


@pytest.mark.parametrize(("step", "expected"), CASES, ids=query_name)
def test_step_matches_reference_sql(spark, messy_dir, step, expected):
    assert_matches_sql(step(spark, messy_dir), expected, messy_dir)
