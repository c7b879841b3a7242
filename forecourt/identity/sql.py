"""DuckDB reference queries for the identity jobs, using pairwise comparison on small tables."""

from forecourt.plans.sql import CLEAN_CUSTOMERS, VALID_SALES, normalize_whitespace_sql
from forecourt.quality.sql import one_edit_apart_sql

MATCH_ATTRIBUTES = f"""
SELECT c.id, lower({normalize_whitespace_sql("name")}) AS called, dob_clean, lower({normalize_whitespace_sql("address")}) AS street
FROM ({CLEAN_CUSTOMERS}) c LEFT JOIN customer_addresses ON customer_id = c.id
"""

DUPLICATE_REGISTRATIONS = f"""
WITH traits AS ({MATCH_ATTRIBUTES}),
pairs AS MATERIALIZED (
    SELECT a.id, b.id AS other, a.called AS x, b.called AS y
    FROM traits a JOIN traits b ON a.dob_clean = b.dob_clean AND b.id < a.id)
SELECT id, first(other ORDER BY x <> y, other) AS match_id, min((x <> y)::INTEGER) AS edits,
    count(*) AS n_matches
FROM pairs WHERE x = y OR {one_edit_apart_sql("x", "y")} GROUP BY id
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE traits AS MATERIALIZED ({MATCH_ATTRIBUTES}),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM traits a JOIN traits b USING (called, dob_clean)
    UNION SELECT a.id, b.id FROM traits a JOIN traits b USING (called, street)
    UNION SELECT a.id, b.id FROM traits a JOIN traits b USING (dob_clean, street)),
reach(id, root) AS (
    SELECT id, id FROM traits
    UNION SELECT b, root FROM reach JOIN links ON a = id WHERE root < b)
SELECT id, min(root) AS cluster_id, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reach GROUP BY id
"""

MASTER_CUSTOMERS = f"""
WITH members AS (
    SELECT cluster_id, name, dob_clean, a.id AS address_id, address, city, province,
        row_number() OVER (ORDER BY c.created_at DESC NULLS LAST, c.id DESC) AS age,
        (SELECT sum(price_clean) FROM ({VALID_SALES}) s WHERE s.customer_id = c.id) AS spent,
        (SELECT count(*) FROM after_sales_raw v WHERE v.customer_id = c.id) AS came
    FROM ({CLEAN_CUSTOMERS}) c JOIN ({IDENTITY_CLUSTERS}) USING (id)
    LEFT JOIN customer_addresses a ON a.customer_id = c.id)
SELECT cluster_id, count(*) AS members, arg_min(name, age) AS name,
    arg_min(dob_clean, age) AS dob_clean,
    first(address ORDER BY address_id IS NULL, age) AS address,
    first(city ORDER BY address_id IS NULL, age) AS city,
    first(province ORDER BY address_id IS NULL, age) AS province,
    coalesce(sum(spent), 0)::BIGINT AS total, sum(came)::BIGINT AS visits
FROM members GROUP BY cluster_id
"""

SHARING_GROUPS = """
WITH RECURSIVE shared AS MATERIALIZED (
    FROM (SELECT vin, customer_id FROM sales_raw UNION SELECT vin, customer_id FROM after_sales_raw)
    WHERE vin IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vin) <= 10),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM shared a JOIN shared b USING (vin)),
reach(customer_id, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, root FROM reach JOIN links ON a = customer_id WHERE root < b),
grouped AS (SELECT customer_id, min(root) AS group_id FROM reach GROUP BY customer_id)
SELECT * FROM grouped JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS n_customers, count(DISTINCT vin) AS n_vehicles
    FROM grouped JOIN shared USING (customer_id) GROUP BY group_id) USING (group_id)
"""
