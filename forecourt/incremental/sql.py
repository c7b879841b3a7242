"""DuckDB reference queries for the incremental jobs, as diffs between two full rebuilds."""

from forecourt.addresses.sql import MERGED_ADDRESSES
from forecourt.plans.sql import (
    AFTERSALES_ROWS,
    CLEAN_AFTER_SALES,
    CLEAN_SALES,
    MONTHLY_REVENUE,
    folded,
)

IS_HISTORY = "coalesce(created_at < TIMESTAMP '2026-01-01', false)"

APPENDED_SALES = f"""
SELECT * EXCLUDE (cleaned_at), bool_or({IS_HISTORY}) OVER (
    PARTITION BY customer_id, model, invoice_date, price_clean) AS seen_in_history
FROM ({CLEAN_SALES}) QUALIFY NOT {IS_HISTORY}
"""

UPDATED_VISITS = f"""
WITH sold_before AS (SELECT vin FROM sales_raw WHERE {IS_HISTORY})
SELECT * EXCLUDE (cleaned_at), CASE WHEN NOT {IS_HISTORY} THEN 'NEW'
    WHEN vin_in_sales AND NOT EXISTS (
        SELECT 1 FROM sold_before s WHERE s.vin IS NOT DISTINCT FROM v.vin) THEN 'CORRECTED'
    ELSE 'SAME' END AS change
FROM ({CLEAN_AFTER_SALES}) v
"""

MOVED_TOTALS = f"""
WITH old_sales AS (SELECT * FROM sales_raw WHERE {IS_HISTORY}),
before AS (WITH sales_raw AS (FROM old_sales) FROM ({MONTHLY_REVENUE}))
SELECT a.periode, a.class, a.model, b.total AS old_total, a.total AS new_total,
    coalesce(a.periode < '2026-01', false) AS restated
FROM ({MONTHLY_REVENUE}) a LEFT JOIN before b
    ON a.periode IS NOT DISTINCT FROM b.periode AND a.class = b.class
    AND {folded("a.model")} IS NOT DISTINCT FROM {folded("b.model")}
WHERE a.total IS DISTINCT FROM b.total
"""

AFTERSALES_CHANGES = f"""
WITH old_sales AS (SELECT * FROM sales_raw WHERE {IS_HISTORY}),
old_visits AS (SELECT * FROM after_sales_raw WHERE {IS_HISTORY}),
merged AS ({MERGED_ADDRESSES}),
before AS (
    WITH sales_raw AS (FROM old_sales), after_sales_raw AS (FROM old_visits)
    FROM ({AFTERSALES_ROWS})),
after AS (WITH customer_addresses AS (FROM merged) FROM ({AFTERSALES_ROWS}))
SELECT 'REMOVED' AS change, * FROM (FROM before EXCEPT ALL FROM after)
UNION ALL SELECT 'ADDED', * FROM (FROM after EXCEPT ALL FROM before)
"""
