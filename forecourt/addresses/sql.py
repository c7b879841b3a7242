"""DuckDB reference queries that the tests compare with the address jobs' output."""

from forecourt.plans.sql import RUN_TIME, normalize_whitespace_sql, strip_sql
from forecourt.schemas import ADDRESS_PARTS

STRIPPED_PARTS = ", ".join(f"{strip_sql(part)} AS {part}" for part in ADDRESS_PARTS)
MAX_ID = "(SELECT coalesce(max(id), 0) FROM customer_addresses)"

DAILY_UPDATES = f"""
SELECT customer_id, drop_date, line_no, {STRIPPED_PARTS}, created_at
FROM address_updates WHERE customer_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, drop_date)
"""

LATEST_UPDATES = f"""
SELECT * FROM ({DAILY_UPDATES}) QUALIFY drop_date = max(drop_date) OVER (PARTITION BY customer_id)
"""

MERGED_ADDRESSES = f"""
SELECT coalesce(s.id, {MAX_ID} + row_number() OVER (
        PARTITION BY s.id IS NULL ORDER BY customer_id)) AS id,
    customer_id, u.address, u.city, u.province, u.created_at, {RUN_TIME} AS ingested_at,
    if(s.id IS NULL, 'INSERTED', 'UPDATED') AS action
FROM ({LATEST_UPDATES}) u LEFT JOIN customer_addresses s USING (customer_id)
UNION ALL
SELECT *, 'KEPT' FROM customer_addresses ANTI JOIN address_updates USING (customer_id)
"""

FIRST_ADDRESSES_OF_NEW_CUSTOMERS = f"""
WITH firsts AS (
    SELECT * FROM address_updates ANTI JOIN customer_addresses USING (customer_id)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY drop_date, line_no) = 1)
SELECT {MAX_ID} + row_number() OVER (ORDER BY drop_date, line_no) AS id,
    customer_id, address, city, province, created_at, NULL::TIMESTAMP AS ingested_at
FROM firsts
"""

APPENDED_ADDRESSES = f"""
SELECT * FROM customer_addresses UNION ALL SELECT * FROM ({FIRST_ADDRESSES_OF_NEW_CUSTOMERS})
"""

ADDRESS_CHANGE_FLAGS = f"""
SELECT *, row_number() OVER w = 1 AS is_first,
    address IS DISTINCT FROM lag(address) OVER w OR city IS DISTINCT FROM lag(city) OVER w
        OR province IS DISTINCT FROM lag(province) OVER w AS differs
FROM (SELECT customer_id, drop_date, address, city, province FROM ({DAILY_UPDATES})
    UNION ALL SELECT customer_id, NULL, {STRIPPED_PARTS} FROM customer_addresses)
WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date NULLS FIRST)
"""

ADDRESS_HISTORY = f"""
SELECT customer_id, (row_number() OVER w)::INTEGER AS version, address, city, province,
    drop_date AS valid_from, lead(drop_date) OVER w AS valid_to,
    lead(drop_date) OVER w IS NULL AS is_current
FROM ({ADDRESS_CHANGE_FLAGS}) WHERE is_first OR differs
WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date NULLS FIRST)
"""

ADDRESS_AT_SERVICE = f"""
WITH visits AS (SELECT *, row_number() OVER () AS visit FROM after_sales_raw),
known AS (
    SELECT customer_id, 'DROP' AS origin, drop_date, address, city, province FROM ({DAILY_UPDATES})
    UNION ALL SELECT customer_id, 'STORED', NULL, {STRIPPED_PARTS} FROM customer_addresses)
SELECT service_ticket, vin, v.customer_id, service_date, coalesce(origin, 'NONE') AS origin,
    drop_date, address, city, province
FROM visits v LEFT JOIN known k
    ON k.customer_id = v.customer_id AND (drop_date IS NULL OR drop_date <= service_date)
QUALIFY row_number() OVER (PARTITION BY visit ORDER BY drop_date DESC NULLS LAST) = 1
"""

ADDRESS_DROP_AUDIT = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY))::DATE
        AS drop_date
    FROM address_updates),
drops AS (
    SELECT drop_date, count(line_no) AS rows_read, count(line_no) - count(customer_id) AS no_key,
        max(landed_at)::DATE > drop_date AS late
    FROM calendar LEFT JOIN address_updates USING (drop_date) GROUP BY drop_date)
SELECT drop_date,
    CASE WHEN rows_read = 0 THEN 'MISSING' WHEN late THEN 'LATE' ELSE 'ON_TIME' END AS status,
    rows_read, no_key AS rows_dropped, count(*) FILTER (is_first) AS n_inserted,
    count(*) FILTER (NOT is_first AND differs) AS n_changed,
    count(*) FILTER (NOT is_first AND NOT differs) AS n_unchanged
FROM drops LEFT JOIN ({ADDRESS_CHANGE_FLAGS}) USING (drop_date) GROUP BY ALL
"""

LATE_DROP_OVERWRITES = f"""
WITH applied AS (
    SELECT customer_id, drop_date, {STRIPPED_PARTS} FROM address_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY landed_at DESC, drop_date DESC, line_no DESC) = 1)
SELECT customer_id, a.drop_date AS applied_drop, n.drop_date AS newest_drop,
    a.address AS stale_address, n.address, n.city, n.province
FROM applied a JOIN ({LATEST_UPDATES}) n USING (customer_id)
WHERE a.address IS DISTINCT FROM n.address OR a.city IS DISTINCT FROM n.city
    OR a.province IS DISTINCT FROM n.province
"""

STANDARD_PLACES = f"""
WITH tidy AS (
    SELECT customer_id, {normalize_whitespace_sql("city")} AS c, {normalize_whitespace_sql("province")} AS p
    FROM customer_addresses),
voted AS (
    SELECT *, count(*) OVER (PARTITION BY c) AS c_votes, count(*) OVER (PARTITION BY p) AS p_votes
    FROM tidy),
standard AS (
    SELECT customer_id,
        first_value(c) OVER (PARTITION BY lower(c) ORDER BY c_votes DESC, c) AS city,
        first_value(p) OVER (PARTITION BY lower(p) ORDER BY p_votes DESC, p) AS province
    FROM voted),
usual AS (
    SELECT city, province AS usual_province FROM standard WHERE province IS NOT NULL
    GROUP BY city, province
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, province) = 1)
SELECT customer_id, city, province, usual_province,
    coalesce(province <> usual_province, false) AS province_differs
FROM standard LEFT JOIN usual USING (city)
"""
