"""SQL restatements of the customer-journey reports (DuckDB dialect)."""

from pedalytics.operators.clean_sql import PRIMARY, with_prelude

PATHS_AFTER_FIRST_CYCLE = with_prelude(f"""
bought AS (
    SELECT DISTINCT customer_key, subcategory_key AS s, order_date FROM priced
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND subcategory_key IS NOT NULL),
owners AS (SELECT customer_key, min(order_date) AS start FROM bought WHERE s IN {PRIMARY} GROUP BY customer_key),
later AS (
    SELECT customer_key, s, order_date - start AS day FROM bought JOIN owners USING (customer_key) WHERE order_date > start),
one AS (SELECT customer_key, CAST(s AS VARCHAR) AS path, min(day) AS day FROM later GROUP BY ALL),
two AS (
    SELECT o.customer_key, o.path || '>' || l.s AS path, min(l.day) AS day
    FROM one o JOIN later l ON l.customer_key = o.customer_key AND l.day > o.day GROUP BY ALL),
three AS (
    SELECT o.customer_key, o.path || '>' || l.s AS path, min(l.day) AS day
    FROM two o JOIN later l ON l.customer_key = o.customer_key AND l.day > o.day GROUP BY ALL)
SELECT path, count(*) AS customers, CAST(median(day) AS DOUBLE) AS median_days
FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
GROUP BY path HAVING count(*) * 100 >= 5 * (SELECT count(*) FROM owners)
""")

NEW_CYCLE_BUYER_ORIGIN = with_prelude(f"""
cycles AS (SELECT * FROM priced WHERE subcategory_key IN {PRIMARY} AND order_date IS NOT NULL),
launched AS (SELECT product_key FROM cycles GROUP BY product_key HAVING year(min(order_date)) > 2020),
buyers AS (
    SELECT product_key, subcategory_key, customer_key, min(order_date) AS day
    FROM cycles JOIN launched USING (product_key) WHERE customer_key IS NOT NULL GROUP BY ALL),
origins AS (
    SELECT b.product_key, b.subcategory_key, b.customer_key, count(c.order_date) > 0 AS owner,
           coalesce(bool_or(c.subcategory_key = b.subcategory_key), false) AS same
    FROM buyers b LEFT JOIN cycles c ON c.customer_key = b.customer_key AND c.order_date < b.day GROUP BY ALL)
SELECT product_key, subcategory_key, count(*) AS buyers, count(*) FILTER (same) AS same_subcategory,
       count(*) FILTER (owner AND NOT same) AS other_subcategory, count(*) FILTER (NOT owner) AS first_cycle
FROM origins GROUP BY product_key, subcategory_key
""")
