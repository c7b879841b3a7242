"""DuckDB SQL for the rows that each model must score, excluding the prediction column."""

from forecourt.plans.sql import CLEAN_CUSTOMERS, CLEAN_SALES
from forecourt.reports.sql import STANDARDIZED_SALES

SALES_TO_PRICE = f"""
SELECT vin, customer_id, model, invoice_date, price_clean FROM ({CLEAN_SALES})
WHERE NOT is_duplicate AND (price_clean IS NULL OR invoice_date >= '2025-07-01')
"""

RECENTLY_SERVICED_VEHICLES = """
SELECT vin, -max(d) FILTER (d < 0) AS days_idle, count(*) FILTER (d BETWEEN 0 AND 364) = 0 AS lapsed
FROM (SELECT vin, (service_date - DATE '2025-03-28')::INTEGER AS d FROM after_sales_raw)
WHERE vin IN (SELECT vin FROM sales_raw WHERE invoice_date < '2025-03-28')
GROUP BY vin HAVING days_idle <= 365
"""

CUSTOMER_ACTIVITY = f"""
SELECT id, count(price_clean) AS n_sales, coalesce(sum(price_clean), 0)::BIGINT AS total,
    (SELECT count(*) FROM after_sales_raw WHERE customer_id = id) AS n_visits
FROM customers_raw LEFT JOIN ({STANDARDIZED_SALES}) s ON s.customer_id = id GROUP BY id
"""

MODEL_VISITS = """
SELECT upper(trim(model, ' ')) AS model, service_date FROM after_sales_raw WHERE model IS NOT NULL
"""

VISITS_ON_FORECAST_DAYS = f"""
WITH known AS (SELECT DISTINCT model FROM ({MODEL_VISITS}) WHERE service_date < '2026-02-28')
SELECT model, service_date, count(v.model) AS actual
FROM (SELECT model, DATE '2026-02-28' + unnest(range(28))::INTEGER AS service_date FROM known)
LEFT JOIN ({MODEL_VISITS}) v USING (model, service_date) GROUP BY ALL
"""

RECENT_DAILY_MEANS = f"""
SELECT model, count(*) / 28 AS recent FROM ({MODEL_VISITS})
WHERE DATE '2026-02-28' - service_date BETWEEN 1 AND 28 GROUP BY model
"""

NAMED_CUSTOMERS = f"""
SELECT id, name, customer_type, coalesce(created_at < '2025-01-01', false) AS in_training
FROM ({CLEAN_CUSTOMERS}) WHERE name IS NOT NULL
"""
