"""What the core jobs return at the default run time, in DuckDB SQL. The tests compare the two."""

RUN_TIME = "TIMESTAMP '2026-03-28 00:00:00'"
TODAY = "DATE '2026-03-28'"
WHITESPACE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"


def strip_sql(text: str) -> str:
    """SQL for a text without its outer white space."""
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def normalize_whitespace_sql(text: str) -> str:
    """SQL for a text with single inner spaces and none outside; null if it is blank."""
    return f"nullif(trim(regexp_replace({text}, '{WHITESPACE}+', ' ', 'g'), ' '), '')"


def folded(text: str) -> str:
    """SQL for a text without case and accents."""
    return f"strip_accents(lower({text}))"


def parse_integer_sql(text: str) -> str:
    """SQL for a sign and digits as a 64-bit number, else null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def priority_sql(visits: str) -> str:
    """SQL for the priority that a number of visits earns."""
    return f"CASE WHEN {visits} < 5 THEN 'LOW' WHEN {visits} < 11 THEN 'MED' ELSE 'HIGH' END"


ONE_LINE_ADDRESS = """coalesce(array_to_string(
    [trim(part, ' ') FOR part IN [address, city, province] IF trim(part, ' ') <> ''], ', '), '')"""

PRICE_CLASS = """CASE WHEN price_clean > 400000000 THEN 'HIGH'
    WHEN price_clean > 250000000 THEN 'MEDIUM'
    WHEN price_clean >= 100000000 THEN 'LOW' ELSE 'UNKNOWN' END"""

PARSED_BIRTH_DATES = rf"""
WITH typed AS (
    SELECT *, {strip_sql("dob")} AS text, regexp_extract_all(dob, '[0-9]+') AS f FROM customers_raw)
SELECT id, name, dob, created_at, TRY_CAST(CASE
    WHEN regexp_full_match(text, '\d{{4}}(-\d\d?-|/\d\d?/)\d\d?')
        THEN concat_ws('-', f[1], f[2], f[3])
    WHEN regexp_full_match(text, '\d\d?(-\d\d?-|/\d\d?/)\d{{4}}')
        THEN concat_ws('-', f[3], f[2], f[1]) END AS DATE) AS dob_parsed
FROM typed
"""

CLEAN_CUSTOMERS = f"""
SELECT id, name, dob, created_at,
    CASE WHEN year(dob_parsed) > 1920 AND dob_parsed <= {TODAY} THEN dob_parsed END AS dob_clean,
    CASE WHEN dob_clean IS NOT NULL THEN 'OK' WHEN dob IS NULL THEN 'NULL'
        ELSE 'INVALID_VALUE' END AS dob_flag,
    CASE WHEN name IS NULL THEN 'UNKNOWN'
        WHEN regexp_matches(upper(name),
            '(^|{WHITESPACE})(PT|CV|UD|KOPERASI|YAYASAN|FIRMA|LTD|LLC)($|{WHITESPACE})')
        THEN 'CORPORATE' ELSE 'INDIVIDUAL' END AS customer_type,
    {RUN_TIME} AS cleaned_at
FROM ({PARSED_BIRTH_DATES})
"""

CLEAN_SALES = rf"""
WITH unmarked AS (
    SELECT *, regexp_replace(translate(price, '.,', ''), '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS digits
    FROM sales_raw),
priced AS (SELECT * EXCLUDE (digits), {parse_integer_sql("digits")} AS price_clean FROM unmarked)
SELECT *, row_number() OVER (
        PARTITION BY customer_id, model, invoice_date, price_clean
        ORDER BY created_at NULLS LAST, vin NULLS LAST, price NULLS LAST) > 1 AS is_duplicate,
    {RUN_TIME} AS cleaned_at
FROM priced
"""

CLEAN_AFTER_SALES = f"""
SELECT *,
    EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM v.vin) AS vin_in_sales,
    {RUN_TIME} AS cleaned_at
FROM after_sales_raw v
"""

CLEAN_LAYER_SIZES = f"""
SELECT 'customers_clean' AS table_name, count(*) AS n_rows, 8 AS n_columns,
    count(*) FILTER (dob_flag <> 'OK') AS n_flagged
FROM ({CLEAN_CUSTOMERS})
UNION ALL SELECT 'sales_clean', count(*), 9, count(*) FILTER (is_duplicate) FROM ({CLEAN_SALES})
UNION ALL SELECT 'after_sales_clean', count(*), 9, count(*) FILTER (NOT vin_in_sales)
FROM ({CLEAN_AFTER_SALES})
"""

VALID_SALES = f"""
SELECT *, {PRICE_CLASS} AS class
FROM ({CLEAN_SALES}) WHERE price_clean IS NOT NULL AND NOT is_duplicate
"""

MONTHLY_REVENUE = f"""
SELECT strftime(invoice_date, '%Y-%m') AS periode, class, min(model) AS model,
    sum(price_clean)::BIGINT AS total, count(*) AS n_sales
FROM ({VALID_SALES}) GROUP BY periode, class, {folded("model")}
"""

SALES_SUMMARY = (
    f"SELECT * EXCLUDE (n_sales), {RUN_TIME} AS updated_at FROM ({MONTHLY_REVENUE})"
)

YEARLY_VISITS = f"""
SELECT year(service_date)::VARCHAR AS periode, min(vin) AS vin, min(name) AS customer_name,
    min(address) AS address, min(city) AS city, min(province) AS province,
    count(service_ticket) AS count_service
FROM ({CLEAN_AFTER_SALES}) v
JOIN (SELECT id AS customer_id, name FROM customers_raw) USING (customer_id)
LEFT JOIN customer_addresses USING (customer_id)
WHERE vin_in_sales
GROUP BY periode, {", ".join(map(folded, ["vin", "name", "address", "city", "province"]))}
"""

AFTERSALES_ROWS = f"""
SELECT periode, vin, customer_name, {ONE_LINE_ADDRESS} AS address,
    count_service::INTEGER AS count_service, {priority_sql("count_service")} AS priority
FROM ({YEARLY_VISITS})
"""

AFTERSALES_SUMMARY = f"SELECT *, {RUN_TIME} AS updated_at FROM ({AFTERSALES_ROWS})"

VALIDATED_SALES_SUMMARY = f"""
SELECT *, periode IS NULL OR model IS NULL OR length(model) > 50 AS bad FROM ({SALES_SUMMARY})
"""

VALIDATED_AFTERSALES_SUMMARY = f"""
SELECT *, periode IS NULL OR vin IS NULL OR length(vin) > 20
    OR coalesce(length(customer_name), 0) > 100
    OR count(*) OVER (PARTITION BY periode, {folded("vin")}) > 1 AS bad
FROM ({AFTERSALES_SUMMARY})
"""

MART_REFRESH_OUTCOMES = f"""
WITH marts AS (
    SELECT 'dm_sales_summary' AS mart, count(*) AS candidate_rows,
        count(*) FILTER (bad) AS bad_rows, sum(total) FILTER (NOT bad) AS good_sum
    FROM ({VALIDATED_SALES_SUMMARY})
    UNION ALL
    SELECT 'dm_aftersales_summary', count(*), count(*) FILTER (bad),
        sum(count_service) FILTER (NOT bad)
    FROM ({VALIDATED_AFTERSALES_SUMMARY}))
SELECT mart, mode, candidate_rows, bad_rows, mode = 'quarantine' OR bad_rows = 0 AS published,
    candidate_rows - bad_rows AS mart_rows, coalesce(good_sum, 0)::BIGINT AS mart_sum
FROM (SELECT *, unnest(['quarantine', 'strict']) AS mode FROM marts)
"""

SOURCE_TABLE_LOADS = """
WITH offered AS (
    SELECT 'customers_raw' AS table_name, count(*) AS n,
        count(*) FILTER (length(name) > 100 OR length(dob) > 20) AS too_long,
        4 * n - count(id) - count(name) - count(dob) - count(created_at) AS nulls
    FROM customers_raw
    UNION ALL
    SELECT 'sales_raw', count(*) AS n,
        count(*) FILTER (length(vin) > 20 OR length(model) > 50 OR length(price) > 20),
        6 * n - count(vin) - count(customer_id) - count(model) - count(invoice_date)
            - count(price) - count(created_at)
    FROM sales_raw
    UNION ALL
    SELECT 'after_sales_raw', count(*) AS n,
        count(*) FILTER (length(service_ticket) > 20 OR length(vin) > 20 OR length(model) > 50
            OR length(service_type) > 10),
        7 * n - count(service_ticket) - count(vin) - count(customer_id) - count(model)
            - count(service_date) - count(service_type) - count(created_at)
    FROM after_sales_raw
    UNION ALL
    SELECT 'customer_addresses', count(*) AS n,
        count(*) FILTER (length(city) > 100 OR length(province) > 100),
        7 * n - count(id) - count(customer_id) - count(address) - count(city) - count(province)
            - count(created_at) - count(ingested_at)
    FROM customer_addresses)
SELECT table_name, n AS rows_offered, too_long AS rows_too_long,
    if(too_long = 0, n, 0) AS rows_loaded, if(too_long = 0, "nulls", 0) AS null_cells
FROM offered
"""

SALES_REPORT = f"""
SELECT row_number() OVER (
        ORDER BY periode NULLS FIRST, class, {folded("model")} NULLS FIRST) AS sort_rank,
    periode, class, model, total
FROM ({MONTHLY_REVENUE})
"""

SERVICE_REPORT = f"""
SELECT rank() OVER (ORDER BY periode::INTEGER DESC NULLS LAST, count_service DESC) AS sort_rank, *
FROM ({AFTERSALES_ROWS})
"""
