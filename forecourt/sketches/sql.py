"""Reference DuckDB SQL for the exact results used to validate the approximate jobs."""

from forecourt.plans.sql import CLEAN_SALES
from forecourt.reports.sql import STANDARDIZED_SALES

DISTINCT_COUNTS = """
SELECT periode, count(*) AS visits, count(DISTINCT vin) AS vehicles,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(service_date, '%Y-%m') AS m, unnest([m, m[:4], 'ALL']) AS periode
    FROM after_sales_raw WHERE service_date IS NOT NULL)
GROUP BY periode
"""

PRICES_PER_MODEL_AND_YEAR = f"""
SELECT model, sale_year, list(price_clean) AS prices FROM ({STANDARDIZED_SALES}) GROUP BY ALL
"""

SERVICED_VINS = """
SELECT vin, count(*) AS visits, EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin = v.vin) AS sold
FROM after_sales_raw v WHERE vin IS NOT NULL GROUP BY vin
"""

AUDIT_POPULATION = f"""
SELECT CASE WHEN price_clean IS NULL THEN 'UNPRICED' WHEN is_duplicate THEN 'DUPLICATE'
        ELSE 'COUNTED' END AS outcome,
    year(invoice_date) AS sale_year,
    count(*) OVER (PARTITION BY outcome, sale_year) AS stratum_rows,
    vin, customer_id, model, invoice_date, price, created_at
FROM ({CLEAN_SALES})
"""
