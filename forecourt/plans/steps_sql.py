"""What the single steps return, in DuckDB SQL. The tests compare the two."""

from forecourt.addresses.sql import MERGED_ADDRESSES, STRIPPED_PARTS
from forecourt.plans.sql import (
    CLEAN_AFTER_SALES,
    CLEAN_CUSTOMERS,
    CLEAN_SALES,
    VALID_SALES,
    ONE_LINE_ADDRESS,
    PARSED_BIRTH_DATES,
    PRICE_CLASS,
    RUN_TIME,
    VALIDATED_SALES_SUMMARY,
    priority_sql,
)

ALL_SALES = "SELECT * FROM sales_raw"
ALL_ADDRESSES = "SELECT * FROM customer_addresses"

INSERTED_UPDATES = """
SELECT NULL::BIGINT AS id, customer_id, address, city, province, created_at,
    NULL::TIMESTAMP AS ingested_at
FROM address_updates
"""

PRICED_SALES = f"SELECT * EXCLUDE (is_duplicate, cleaned_at) FROM ({CLEAN_SALES})"

MERGED_TEXTS = f"""
SELECT m.* REPLACE (s.created_at AS created_at, s.ingested_at AS ingested_at)
FROM ({MERGED_ADDRESSES}) m LEFT JOIN customer_addresses s USING (customer_id)
"""

NEW_ADDRESS_IDS = (
    f"SELECT customer_id, id FROM ({MERGED_ADDRESSES}) WHERE action = 'INSERTED'"
)
PUBLISHED_SALES_MART = (
    f"SELECT * EXCLUDE (bad) FROM ({VALIDATED_SALES_SUMMARY}) WHERE NOT bad"
)
STRIPPED_UPDATES = f"SELECT * REPLACE ({STRIPPED_PARTS}) FROM address_updates"
KEYED_UPDATES = "SELECT * FROM address_updates WHERE customer_id IS NOT NULL"
ADDRESSES_WITHOUT_IDS = "SELECT * EXCLUDE (id) FROM customer_addresses"
TIMESTAMPED_UPDATES = f"SELECT *, {RUN_TIME} AS ingested_at FROM address_updates"
RAW_AND_PARSED_BIRTH_DATES = f"SELECT id, dob, dob_parsed FROM ({PARSED_BIRTH_DATES})"

PLAUSIBLE_BIRTH_DATES = f"""
SELECT t.*, dob_clean FROM ({RAW_AND_PARSED_BIRTH_DATES}) t JOIN ({CLEAN_CUSTOMERS}) USING (id)
"""

BIRTH_DATE_STATUSES = f"SELECT id, dob, dob_flag FROM ({CLEAN_CUSTOMERS})"
CUSTOMER_TYPES = f"SELECT id, name, customer_type FROM ({CLEAN_CUSTOMERS})"
PARSED_PRICES = f"SELECT vin, price, price_clean FROM ({CLEAN_SALES})"
FLAGGED_SALES = f"SELECT * EXCLUDE (cleaned_at) FROM ({CLEAN_SALES})"

VALID_SALES_ROWS = f"""
SELECT customer_id, model, invoice_date, price_clean, vin, price, created_at FROM ({VALID_SALES})
"""

SALE_MONTHS = "SELECT vin, invoice_date, strftime(invoice_date, '%Y-%m') AS periode FROM sales_raw"
PRICE_CLASSES = f"SELECT *, {PRICE_CLASS} AS class FROM ({PARSED_PRICES})"
SOLD_VINS = "SELECT vin FROM sales_raw GROUP BY vin"
FLAGGED_TICKETS = f"SELECT service_ticket, vin, vin_in_sales FROM ({CLEAN_AFTER_SALES})"

VISITS_OF_SOLD_VEHICLES = f"""
SELECT * EXCLUDE (vin_in_sales, cleaned_at) FROM ({CLEAN_AFTER_SALES}) WHERE vin_in_sales
"""

VISITS_WITH_NAMES = (
    "SELECT v.*, name FROM after_sales_raw v JOIN customers_raw ON id = customer_id"
)

VISITS_WITH_ADDRESSES = """
SELECT v.*, address, city, province
FROM after_sales_raw v LEFT JOIN customer_addresses USING (customer_id)
"""

VISIT_YEARS = """
SELECT service_ticket, service_date, year(service_date)::VARCHAR AS periode FROM after_sales_raw
"""

VISIT_COUNT_PRIORITIES = f"""
SELECT year(service_date)::VARCHAR AS periode, vin, customer_id,
    count(service_ticket) AS count_service, {priority_sql("count_service")} AS priority
FROM after_sales_raw GROUP BY periode, vin, customer_id
"""

ONE_LINE_ADDRESSES = (
    f"SELECT customer_id, {ONE_LINE_ADDRESS} AS address FROM customer_addresses"
)
