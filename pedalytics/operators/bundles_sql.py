"""SQL restatements of the bundle and offer reports (DuckDB dialect)."""

from pedalytics.operators.clean_sql import PRIMARY, ratio, with_prelude

PRODUCT_BUNDLE_PAIRS = with_prelude(f"""
held AS (
    SELECT DISTINCT order_number, product_key FROM sales
    WHERE product_key IN (SELECT product_key FROM product_lookup WHERE product_key IS NOT NULL)),
sizes AS (SELECT product_key, count(*) AS orders FROM held GROUP BY product_key),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY ALL),
total AS (SELECT count(DISTINCT order_number) AS n FROM held)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       {ratio("(orders_together * n)", "(x.orders * y.orders)")} AS lift
FROM pairs JOIN sizes x ON x.product_key = product_a JOIN sizes y ON y.product_key = product_b, total
""")

CROSS_SELL_OFFERS = with_prelude(f"""
owned AS (
    SELECT DISTINCT customer_key, product_key, subcategory_key IN {PRIMARY} AS is_cycle
    FROM priced WHERE customer_key IS NOT NULL AND subcategory_key IS NOT NULL),
together AS (
    SELECT c.product_key AS cycle, a.product_key, count(*) AS buyers
    FROM owned c JOIN owned a ON a.customer_key = c.customer_key AND c.is_cycle AND NOT a.is_cycle
    GROUP BY ALL),
targets AS (
    SELECT customer_key FROM owned WHERE customer_key IN (SELECT customer_key FROM customers)
    GROUP BY customer_key HAVING bool_and(is_cycle)),
scores AS (
    SELECT o.customer_key, t.product_key, CAST(sum(t.buyers) AS BIGINT) AS score
    FROM owned o JOIN targets USING (customer_key) JOIN together t ON t.cycle = o.product_key
    GROUP BY ALL)
SELECT customer_key, CAST(row_number() OVER best AS INT) AS rank, product_key, score FROM scores
WINDOW best AS (PARTITION BY customer_key ORDER BY score DESC, product_key) QUALIFY rank <= 3
""")
