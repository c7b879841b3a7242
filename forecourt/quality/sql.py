"""What the data quality reports return, in DuckDB SQL. The tests compare the two."""

from forecourt.plans.sql import (
    AFTERSALES_ROWS,
    CLEAN_AFTER_SALES,
    CLEAN_CUSTOMERS,
    CLEAN_SALES,
    VALID_SALES,
    ONE_LINE_ADDRESS,
    folded,
    priority_sql,
    normalize_whitespace_sql,
    strip_sql,
)

_KEYS = [
    ("customers_raw", "id"),
    ("customer_addresses", "id"),
    ("customer_addresses", "customer_id"),
    ("address_updates", "customer_id"),
]
_MAX_LENGTHS = {
    "customers_raw": {"name": 100, "dob": 20},
    "sales_raw": {"vin": 20, "model": 50, "price": 20},
    "after_sales_raw": {
        "service_ticket": 20,
        "vin": 20,
        "model": 50,
        "service_type": 10,
    },
    "customer_addresses": {"city": 100, "province": 100},
    "address_updates": {"city": 100, "province": 100},
}
_RULES = [
    *[(name, key, "not_null", f"{key} IS NULL") for name, key in _KEYS],
    *[
        (name, key, "unique", f"count({key}) OVER (PARTITION BY {key}) > 1")
        for name, key in _KEYS
    ],
    *[
        (name, column, "max_length", f"length({column}) > {limit}")
        for name, limits in _MAX_LENGTHS.items()
        for column, limit in limits.items()
    ],
]
_OTHER_COLUMNS = {
    "customers_raw": ["id", "created_at"],
    "sales_raw": ["customer_id", "invoice_date", "created_at"],
    "after_sales_raw": ["customer_id", "service_date", "created_at"],
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS rows_checked, count(*) FILTER (broken) AS violations
    FROM (SELECT {broken} AS broken FROM {table})"""
    for table, column, rule, broken in _RULES
)

LABEL_FREQUENCIES = f"""
SELECT column_name, value, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value))::INTEGER AS sort_rank
FROM (SELECT unnest(['dob_flag', 'customer_type']) AS column_name,
    unnest([dob_flag, customer_type]) AS value FROM ({CLEAN_CUSTOMERS}))
GROUP BY column_name, value
"""

RUN_COUNTERS = f"""
SELECT table_name, unnest(metrics) AS metric, unnest(counts) AS n_rows FROM (
    SELECT 'customers_raw' AS table_name, ['read', 'invalid_dob'] AS metrics,
        [count(*), count(*) FILTER (dob_flag = 'INVALID_VALUE')] AS counts
    FROM ({CLEAN_CUSTOMERS})
    UNION ALL SELECT 'sales_raw', ['read', 'unpriced', 'duplicate'],
        [count(*), count(*) - count(price_clean), count(*) FILTER (is_duplicate)]
    FROM ({CLEAN_SALES})
    UNION ALL SELECT 'after_sales_raw', ['read', 'orphan'],
        [count(*), count(*) FILTER (NOT vin_in_sales)]
    FROM ({CLEAN_AFTER_SALES})
    UNION ALL SELECT 'address_updates', ['read', 'dropped', 'upserted'],
        [count(*), count(*) - count(customer_id), count(customer_id)]
    FROM address_updates)
"""

DAILY_TREND = f"""
WITH days AS (
    SELECT table_name, created_at::DATE AS entry_date, count(*) AS n_rows,
        count(*) FILTER (bad) AS n_bad
    FROM (SELECT 'sales_raw' AS table_name, created_at, is_duplicate OR price_clean IS NULL AS bad
        FROM ({CLEAN_SALES})
        UNION ALL SELECT 'after_sales_raw', created_at, NOT vin_in_sales FROM ({CLEAN_AFTER_SALES}))
    WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, n_bad / n_rows AS bad_share, sum(n_bad) OVER w / sum(n_rows) OVER w AS usual_share,
    coalesce(n_bad * sum(n_rows) OVER w > 2 * n_rows * sum(n_bad) OVER w, false) AS alert
FROM days WINDOW w AS (PARTITION BY table_name ORDER BY entry_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = column in _MAX_LENGTHS[table]
    blank = f"count(*) FILTER ({strip_sql('v')} = '')" if is_text else "NULL::BIGINT"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
    coalesce(max(n), 0) AS top_count, {blank} AS n_blank,
    ({"max(length(v))" if is_text else "NULL"})::INTEGER AS max_length
FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n FROM {table})"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, others in _OTHER_COLUMNS.items()
    for column in [*_MAX_LENGTHS[table], *others]
)

TEXT_FORMATS = f"""
SELECT column_name,
    regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS n_rows, count(*) FILTER (accepted) AS n_accepted, min(v) AS example
FROM (SELECT 'dob' AS column_name, dob AS v, dob_clean IS NOT NULL AS accepted
    FROM ({CLEAN_CUSTOMERS})
    UNION ALL SELECT 'price', price, price_clean IS NOT NULL FROM ({CLEAN_SALES}))
WHERE v IS NOT NULL GROUP BY ALL
"""

ENTRY_LAGS = """
WITH entries AS (
    SELECT *, entered - happened AS days FROM (
        SELECT 'sales_raw' AS table_name, invoice_date AS happened, created_at::DATE AS entered
        FROM sales_raw
        UNION ALL SELECT 'after_sales_raw', service_date, created_at::DATE FROM after_sales_raw))
SELECT table_name, strftime(happened, '%Y-%m') AS periode, count(*) AS n_rows,
    count(*) FILTER (days > 0) AS n_late, count(*) FILTER (days < 0) AS n_early,
    count(*) FILTER (entered > last_day(happened)) AS n_after_month,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100]::INTEGER AS lag_p99,
    max(days)::INTEGER AS lag_max
FROM entries WHERE days IS NOT NULL GROUP BY table_name, periode
"""

REVENUE_RECONCILIATION = f"""
SELECT strftime(invoice_date, '%Y-%m') AS periode, count(*) AS raw_rows,
    count(*) - count(price_clean) AS unpriced_rows,
    count(price_clean) FILTER (is_duplicate) AS duplicate_rows,
    count(price_clean) FILTER (NOT is_duplicate) AS counted_rows,
    coalesce(sum(price_clean), 0)::BIGINT AS gross_total,
    coalesce(sum(price_clean) FILTER (is_duplicate), 0)::BIGINT AS duplicate_total,
    coalesce(sum(price_clean) FILTER (NOT is_duplicate), 0)::BIGINT AS mart_total
FROM ({CLEAN_SALES}) GROUP BY periode
"""

SERVICE_RECONCILIATION = f"""
WITH fates AS (
    SELECT year(service_date)::VARCHAR AS periode, a.id IS NULL AS unaddressed,
        CASE WHEN NOT vin_in_sales THEN 'vin' WHEN c.id IS NULL THEN 'customer'
            WHEN service_ticket IS NULL THEN 'ticket' ELSE 'counted' END AS fate
    FROM ({CLEAN_AFTER_SALES}) v LEFT JOIN customers_raw c ON c.id = v.customer_id
    LEFT JOIN customer_addresses a ON a.customer_id = v.customer_id)
SELECT periode, count(*) AS raw_rows, count(*) FILTER (fate = 'vin') AS unknown_vin_rows,
    count(*) FILTER (fate = 'customer') AS unknown_customer_rows,
    count(*) FILTER (fate = 'ticket') AS no_ticket_rows,
    count(*) FILTER (fate = 'counted') AS counted_rows,
    count(*) FILTER (fate = 'counted' AND unaddressed) AS no_address_rows
FROM fates GROUP BY periode
"""

MART_KEY_CONFLICTS = f"""
SELECT periode, min(m.vin) AS vin,
    CASE WHEN periode IS NULL OR min(m.vin) IS NULL THEN 'NULL_KEY'
        WHEN count(*) > 1 THEN 'REPEATED_KEY' END AS reason,
    count(*) AS mart_rows, count(DISTINCT customer_name) AS n_names,
    sum(m.count_service)::BIGINT AS count_service,
    {priority_sql("sum(m.count_service)")} AS merged_priority
FROM ({AFTERSALES_ROWS}) m GROUP BY periode, {folded("m.vin")} HAVING reason IS NOT NULL
"""

DUPLICATE_SALES = f"""
SELECT customer_id, model, invoice_date, price_clean, count(*) AS n_rows,
    count(DISTINCT vin) AS n_vins,
    CASE WHEN n_vins < 2 THEN 'SAME_VEHICLE' WHEN n_vins = n_rows THEN 'DIFFERENT_VEHICLES'
        ELSE 'MIXED' END AS kind,
    price_clean * (n_rows - 1) AS excluded_total,
    min(created_at) AS first_entered, max(created_at) AS last_entered
FROM ({CLEAN_SALES}) GROUP BY customer_id, model, invoice_date, price_clean HAVING n_rows > 1
"""

LATEST_TICKETS = """
SELECT *, count(*) OVER w AS n_rows,
    count(DISTINCT (vin, customer_id, model, service_date, service_type, created_at)) OVER w
        AS n_versions,
    count(DISTINCT vin) OVER w AS n_vins
FROM after_sales_raw WHERE service_ticket IS NOT NULL
WINDOW w AS (PARTITION BY service_ticket)
QUALIFY row_number() OVER (PARTITION BY service_ticket
    ORDER BY created_at DESC NULLS LAST, vin, customer_id, model, service_date, service_type) = 1
"""

PRICE_OUTLIERS = f"""
SELECT *, CASE WHEN 2 * price_clean::HUGEINT < median_price THEN 'LOW'
    WHEN price_clean > 2 * median_price::HUGEINT THEN 'HIGH' END AS direction
FROM (SELECT vin, customer_id, model, invoice_date, price, price_clean,
        quantile_disc(price_clean, 0.5) OVER (
            PARTITION BY year(invoice_date), upper(trim(model, ' '))) AS median_price
    FROM ({VALID_SALES}) WHERE model IS NOT NULL AND invoice_date IS NOT NULL)
WHERE direction IS NOT NULL
"""

UNSOLD_VEHICLES = f"""
SELECT vin, count(*) AS visits, count(DISTINCT customer_id) AS n_customers,
    min(service_date) AS first_service, max(service_date) AS last_service,
    coalesce(upper(trim(vin, ' ')) IN (SELECT upper(trim(s.vin, ' ')) FROM sales_raw s), false)
        AS spelling_only
FROM ({CLEAN_AFTER_SALES}) WHERE NOT vin_in_sales GROUP BY vin
"""


def one_edit_apart_sql(a: str, b: str, swaps: bool = False) -> str:
    """SQL for whether two different texts are one edit apart, counted in code points."""
    swap = f"OR ({a}[i] = {b}[i + 1] AND {a}[i + 1] = {b}[i] AND {a}[i + 2:] = {b}[i + 2:])"
    return f"""({a} <> {b} AND list_bool_or([left({a}, i - 1) = left({b}, i - 1) AND (
        {a}[i + 1:] IN ({b}[i + 1:], {b}[i:]) OR {a}[i:] = {b}[i + 1:] {swap if swaps else ""})
        FOR i IN generate_series(1, length({a}) + 1)]))"""


# An edit leaves the first or the last third of a VIN untouched, which spares most comparisons.
VIN_SUGGESTIONS = f"""
WITH sold AS (
    SELECT upper(trim(vin, ' ')) AS v, list(customer_id) AS people FROM sales_raw
    GROUP BY v HAVING v <> ''),
brought AS (
    SELECT upper(trim(vin, ' ')) AS v, list(customer_id) AS people, count(*) AS visits
    FROM after_sales_raw GROUP BY v HAVING v <> ''),
orphans AS MATERIALIZED (
    SELECT *, left(v, length(v) // 3) AS head, right(v, length(v) // 3) AS tail
    FROM brought ANTI JOIN sold USING (v)),
near AS MATERIALIZED (
    SELECT o.v AS vin, visits, s.v AS candidate, list_has_any(o.people, s.people) AS bought
    FROM orphans o JOIN sold s ON starts_with(s.v, head) OR ends_with(s.v, tail))
SELECT vin, visits, count(*) AS n_candidates,
    first(candidate ORDER BY bought DESC, candidate) AS suggested_vin,
    bool_or(bought) AS same_customer
FROM near WHERE {one_edit_apart_sql("vin", "candidate", swaps=True)} GROUP BY vin, visits
"""

UNKNOWN_CUSTOMERS = """
SELECT customer_id, count(*) FILTER (t = 1) AS sales_rows, count(*) FILTER (t = 2) AS service_rows,
    count(*) FILTER (t = 3) AS address_rows, count(*) FILTER (t = 4) AS update_rows
FROM (SELECT customer_id, 1 AS t FROM sales_raw
    UNION ALL SELECT customer_id, 2 FROM after_sales_raw
    UNION ALL SELECT customer_id, 3 FROM customer_addresses
    UNION ALL SELECT customer_id, 4 FROM address_updates)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_raw)
GROUP BY customer_id
"""

VISIT_VERDICTS = """
SELECT service_ticket, v.vin, v.customer_id, service_date,
    CASE WHEN v.vin IS NULL OR service_date IS NULL THEN 'UNCHECKABLE'
        WHEN NOT EXISTS (SELECT 1 FROM sales_raw d
            WHERE d.vin = v.vin AND d.invoice_date IS NOT NULL) THEN 'NEVER_SOLD'
        WHEN s.vin IS NULL THEN 'BEFORE_SALE'
        WHEN v.customer_id <> s.customer_id THEN 'OTHER_CUSTOMER'
        WHEN upper(trim(v.model, ' ')) <> upper(trim(s.model, ' ')) THEN 'OTHER_MODEL'
        ELSE 'OK' END AS verdict,
    s.customer_id AS buyer_id, s.invoice_date
FROM (SELECT *, row_number() OVER () AS visit FROM after_sales_raw) v
LEFT JOIN sales_raw s ON s.vin = v.vin AND s.invoice_date <= service_date
QUALIFY row_number() OVER (PARTITION BY visit
    ORDER BY s.invoice_date DESC, s.created_at DESC NULLS LAST, s.customer_id, s.model) = 1
"""

ONE_ROW_PER_VEHICLE = f"""
WITH vehicles AS (
    SELECT year(service_date)::VARCHAR AS periode, min(v.vin) AS vin,
        first(customer_id ORDER BY service_date DESC, customer_id) AS contact,
        count(service_ticket)::INTEGER AS count_service
    FROM after_sales_raw v
    WHERE service_date IS NOT NULL AND v.vin IN (SELECT vin FROM sales_raw)
        AND customer_id IN (SELECT id FROM customers_raw)
    GROUP BY periode, {folded("v.vin")})
SELECT periode, vin, name AS customer_name, {ONE_LINE_ADDRESS} AS address, count_service,
    {priority_sql("count_service")} AS priority
FROM vehicles JOIN customers_raw c ON c.id = contact
LEFT JOIN customer_addresses ON customer_id = contact
"""

REPAIRED_PRICES = rf"""
WITH medians AS (
    SELECT upper(trim(model, ' ')) AS line, year(invoice_date) AS y,
        quantile_disc(price_clean, 0.5) AS median_price
    FROM ({VALID_SALES}) GROUP BY line, y),
bare AS (
    SELECT *, regexp_replace(lower({normalize_whitespace_sql("price")}), '^(rp\.?|idr) ?', '') AS written,
        regexp_replace(written, ' ?(jt|juta)$', '') AS amount,
        translate(regexp_replace(amount, '[.,](\d\d?|-)$', ''), '., ', '') AS whole,
        regexp_extract(amount, '[.,](\d\d?)$', 1) AS decimals
    FROM ({CLEAN_SALES}))
SELECT vin, customer_id, model, invoice_date, price, created_at, price_clean, median_price,
    TRY_CAST(whole || if(written LIKE '%j%', rpad(decimals, 6, '0'), '') AS BIGINT)
        AS repaired_price,
    coalesce(repaired_price BETWEEN median_price / 2 AND median_price * 2, false) AS plausible
FROM bare LEFT JOIN medians ON line = upper(trim(model, ' ')) AND y = year(invoice_date)
WHERE regexp_full_match(amount, '(\d+|\d\d?\d?( \d\d\d)+)([.,](\d\d?|-))?'
        || '|\d\d?\d?((\.\d\d\d)+(,(\d\d?|-))?|(,\d\d\d)+(\.(\d\d?|-))?)')
    AND repaired_price IS NOT NULL AND repaired_price IS DISTINCT FROM price_clean
"""

MISDATED_VISITS = """
SELECT service_ticket, vin, service_date, created_at, years_off::INTEGER AS years_off,
    (service_date - to_years(years_off::INTEGER))::DATE AS corrected_date
FROM (SELECT *, year(service_date) - year(created_at) + unnest([0, 1]) AS years_off
    FROM after_sales_raw)
WHERE years_off <> 0 AND created_at::DATE - corrected_date BETWEEN 0 AND 7
"""

MISSPELT_CITIES = f"""
WITH cities AS (
    SELECT c, sum(k)::BIGINT AS n, first(p ORDER BY k DESC, p) FILTER (p IS NOT NULL) AS usual
    FROM (SELECT lower({normalize_whitespace_sql("city")}) AS c, lower({normalize_whitespace_sql("province")}) AS p, count(*) AS k
        FROM customer_addresses GROUP BY c, p)
    GROUP BY c),
pairs AS MATERIALIZED (
    SELECT a.c AS city, a.n AS n_addresses, b.c AS suggested_city, b.n AS suggested_addresses
    FROM cities a JOIN cities b ON b.n >= 10 * a.n AND coalesce(a.usual = b.usual, true))
SELECT * FROM pairs WHERE {one_edit_apart_sql("city", "suggested_city", swaps=True)}
QUALIFY row_number() OVER (PARTITION BY city ORDER BY suggested_addresses DESC, suggested_city) = 1
"""
