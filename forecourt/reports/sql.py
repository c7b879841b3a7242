"""What the business reports return, in DuckDB SQL. The tests compare the two."""

from forecourt.plans.sql import (
    CLEAN_CUSTOMERS,
    VALID_SALES,
    ONE_LINE_ADDRESS,
    TODAY,
    priority_sql,
    strip_sql,
)

STANDARDIZED_SALES = f"""
SELECT customer_id, upper(trim(model, ' ')) AS model, invoice_date, price_clean, class,
    year(invoice_date)::INTEGER AS sale_year
FROM ({VALID_SALES})
"""

DATED_SALES = (
    f"FROM ({STANDARDIZED_SALES}) WHERE model IS NOT NULL AND invoice_date IS NOT NULL"
)

SALES_SUBTOTALS = f"""
SELECT ['sale_year,class,model', 'sale_year,class', 'sale_year,model', 'sale_year', 'class,model',
        'class', 'model', 'all'][grouping(sale_year, class, model) + 1] AS grouped_by,
    sale_year, class, model, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
    sum(price_clean)::BIGINT AS total
FROM ({STANDARDIZED_SALES}) GROUP BY CUBE (sale_year, class, model) HAVING count(*) > 0
"""

MONTHLY_GROWTH = f"""
WITH sold AS (SELECT *, date_trunc('month', invoice_date) AS month FROM ({DATED_SALES})),
calendar AS (
    SELECT model, unnest(generate_series(
        min(month), (SELECT max(month) FROM sold), INTERVAL 1 MONTH)) AS month
    FROM sold GROUP BY model),
monthly AS (
    SELECT model, month, coalesce(sum(price_clean), 0)::BIGINT AS total
    FROM calendar LEFT JOIN sold USING (model, month) GROUP BY model, month)
SELECT model, strftime(month, '%Y-%m') AS periode, total,
    (sum(total) OVER (PARTITION BY model, year(month) ORDER BY month))::BIGINT AS year_to_date,
    (total - lag(total) OVER w) / nullif(lag(total) OVER w, 0) AS month_growth,
    (total - lag(total, 12) OVER w) / nullif(lag(total, 12) OVER w, 0) AS year_growth
FROM monthly WINDOW w AS (PARTITION BY model ORDER BY month)
"""

TOP_MODELS = f"""
SELECT province, sale_year, model, count(*) AS n_sales, sum(price_clean)::BIGINT AS total,
    (rank() OVER (PARTITION BY province, sale_year ORDER BY total DESC))::INTEGER AS model_rank
FROM ({DATED_SALES}) LEFT JOIN (
    SELECT customer_id, nullif(upper({strip_sql("province")}), '') AS province
    FROM customer_addresses) USING (customer_id)
GROUP BY province, sale_year, model QUALIFY model_rank <= 3
"""

REVENUE_BY_CUSTOMER_TYPE = f"""
SELECT sale_year, coalesce(c.customer_type, 'NO_CUSTOMER') AS customer_type,
    CASE WHEN c.customer_type = 'INDIVIDUAL' AND dob_clean <= invoice_date THEN (sale_year
        - year(dob_clean) - (strftime(invoice_date, '%m%d') < strftime(dob_clean, '%m%d'))::INTEGER
    ) // 10 * 10 END::INTEGER AS age_decade,
    class, count(*) AS n_sales, sum(price_clean)::BIGINT AS total
FROM ({STANDARDIZED_SALES}) LEFT JOIN ({CLEAN_CUSTOMERS}) c ON id = customer_id GROUP BY ALL
"""

REVENUE_CONCENTRATION = f"""
WITH buyers AS (
    SELECT customer_id, count(*) AS n_sales, sum(price_clean)::BIGINT AS total
    FROM ({STANDARDIZED_SALES}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, row_number() OVER w AS revenue_rank, (sum(total) OVER w)::BIGINT AS running_total,
    running_total / nullif(sum(total) OVER (), 0) AS running_share
FROM buyers WINDOW w AS (ORDER BY total DESC, customer_id)
"""

CUSTOMER_RECORDS = f"""
SELECT c.id, name, customer_type, dob_clean, {ONE_LINE_ADDRESS} AS address,
    coalesce(n_sales, 0) AS n_sales, coalesce(total, 0) AS total, last_purchase,
    coalesce(n_visits, 0) AS n_visits, coalesce(n_vehicles, 0) AS n_vehicles, last_service
FROM ({CLEAN_CUSTOMERS}) c LEFT JOIN customer_addresses a ON a.customer_id = c.id
LEFT JOIN (SELECT customer_id, count(*) AS n_sales, sum(price_clean)::BIGINT AS total,
        max(invoice_date) AS last_purchase
    FROM ({STANDARDIZED_SALES}) GROUP BY customer_id) s ON s.customer_id = c.id
LEFT JOIN (SELECT customer_id, count(*) AS n_visits, count(DISTINCT vin) AS n_vehicles,
        max(service_date) AS last_service
    FROM after_sales_raw GROUP BY customer_id) v ON v.customer_id = c.id
"""

REPURCHASES = f"""
WITH steps AS (
    SELECT lag(model) OVER w AS from_model, model AS to_model,
        invoice_date - lag(invoice_date) OVER w AS days
    FROM (SELECT DISTINCT customer_id, invoice_date, model FROM ({DATED_SALES}))
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, model))
SELECT from_model, to_model, count(*) AS n_pairs,
    n_pairs / sum(n_pairs) OVER (PARTITION BY from_model) AS share, avg(days) AS mean_days
FROM steps WHERE from_model IS NOT NULL GROUP BY from_model, to_model
"""

OWNERSHIP_PERIODS = """
WITH days AS (
    SELECT vin, invoice_date,
        first(customer_id ORDER BY created_at DESC NULLS LAST, customer_id) AS buyer
    FROM sales_raw WHERE vin IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY vin, invoice_date),
handovers AS (
    SELECT * FROM days
    QUALIFY buyer IS DISTINCT FROM lag(buyer) OVER (PARTITION BY vin ORDER BY invoice_date)),
periods AS (
    SELECT vin, (row_number() OVER w)::INTEGER AS owner_no, buyer AS customer_id,
        invoice_date AS owned_from, lead(invoice_date) OVER w AS owned_to
    FROM handovers WINDOW w AS (PARTITION BY vin ORDER BY invoice_date))
SELECT p.*, count(v.vin) AS visits,
    count(*) FILTER (v.customer_id <> p.customer_id) AS visits_by_others
FROM periods p LEFT JOIN after_sales_raw v ON v.vin = p.vin AND service_date >= owned_from
    AND service_date < coalesce(owned_to, 'infinity')
GROUP BY ALL
"""

OVERDUE_VEHICLES = f"""
WITH used AS (FROM after_sales_raw WHERE vin IS NOT NULL AND service_date <= {TODAY}),
gaps AS (
    SELECT *, service_date - lag(service_date) OVER (PARTITION BY vin ORDER BY service_date) AS gap
    FROM used),
habits AS (
    SELECT vin, max(service_date) AS last_service,
        (quantile_disc(gap, 0.5) FILTER (gap > 0))::INTEGER AS usual_gap,
        last_service + usual_gap AS due_date, ({TODAY} - due_date)::INTEGER AS days_overdue,
        first(customer_id ORDER BY service_date DESC, customer_id)
            FILTER (customer_id IS NOT NULL) AS customer_id
    FROM gaps GROUP BY vin)
SELECT h.*, name AS customer_name FROM habits h LEFT JOIN customers_raw ON id = customer_id
WHERE due_date < {TODAY}
"""

REPEAT_VISIT_RATES = """
WITH distinct_visits AS (
    SELECT DISTINCT vin, service_date, upper(trim(service_type, ' ')) AS service_type,
        upper(trim(model, ' ')) AS model
    FROM after_sales_raw
    WHERE vin IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL)
SELECT model, service_type, count(*) AS visits, count(*) FILTER (came_back) AS comebacks,
    comebacks / visits AS comeback_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM distinct_visits l
        WHERE l.vin = v.vin AND l.service_type = v.service_type
        AND l.service_date - v.service_date BETWEEN 1 AND 30) AS came_back
    FROM distinct_visits v)
GROUP BY model, service_type
"""

VISITS_SINCE_SALE = f"""
SELECT s.*, service_date
FROM (SELECT vin, min(invoice_date) AS sold_on FROM sales_raw
    WHERE vin IS NOT NULL AND invoice_date <= {TODAY} GROUP BY vin) s
LEFT JOIN after_sales_raw v ON v.vin = s.vin AND service_date BETWEEN sold_on AND {TODAY}
"""

RETENTION_COHORTS = f"""
WITH lives AS (
    SELECT *, strftime(sold_on, '%Y-%m') AS cohort, (service_date - sold_on) // 365 AS age_year
    FROM ({VISITS_SINCE_SALE})),
grid AS (
    SELECT cohort, count(DISTINCT vin) AS vehicles,
        unnest(generate_series(0, ({TODAY} - min(sold_on)) // 365)) AS age_year
    FROM lives GROUP BY cohort)
SELECT cohort, age_year::INTEGER AS age_year, vehicles, count(DISTINCT vin) AS serviced,
    serviced / vehicles AS retention
FROM grid LEFT JOIN lives USING (cohort, age_year) GROUP BY cohort, age_year, vehicles
"""

FIRST_SERVICE_CURVE = f"""
WITH waits AS (
    SELECT year(sold_on)::INTEGER AS sale_year, count(service_date) > 0 AS came,
        (coalesce(min(service_date), {TODAY}) - sold_on)::INTEGER AS wait_days
    FROM ({VISITS_SINCE_SALE}) GROUP BY vin, sold_on),
steps AS (
    SELECT sale_year, wait_days, count(*) AS serviced,
        (SELECT count(*) FROM waits o
            WHERE o.sale_year = w.sale_year AND o.wait_days >= w.wait_days) AS at_risk
    FROM waits w WHERE came GROUP BY sale_year, wait_days)
SELECT *,
    product(1 - serviced / at_risk) OVER (PARTITION BY sale_year ORDER BY wait_days) AS survival
FROM steps
"""

PRIORITY_TRANSITIONS = f"""
WITH years AS (
    SELECT vin, year(service_date) AS y, {priority_sql("count(service_ticket)")} AS priority
    FROM after_sales_raw
    WHERE service_date IS NOT NULL AND vin IN (SELECT vin FROM sales_raw)
        AND customer_id IN (SELECT id FROM customers_raw)
    GROUP BY vin, y)
SELECT coalesce(a.y, b.y - 1)::INTEGER AS from_year, coalesce(a.priority, 'NONE') AS from_priority,
    coalesce(b.priority, 'NONE') AS to_priority, count(*) AS vehicles
FROM years a FULL JOIN years b ON a.vin = b.vin AND b.y = a.y + 1
WHERE from_year BETWEEN (SELECT min(y) FROM years) AND 2025 GROUP BY ALL
"""
