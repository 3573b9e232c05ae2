"""Reference SQL (DuckDB) for the tables the batch jobs write."""

from pedalytics.operators.clean_sql import with_prelude

_CLEAN_ORDER_LINES = """
SELECT DISTINCT ON (order_number, order_line_item)
       order_number, order_date, stock_date, order_line_item, product_key, customer_key,
       territory_key, order_quantity, loaded_at
FROM order_lines WHERE order_quantity IS NOT NULL
ORDER BY order_number, order_line_item, loaded_at
"""

INGEST_ORDER_LINES = _CLEAN_ORDER_LINES
BUCKETED_SALES_LAYOUT = _CLEAN_ORDER_LINES

INGEST_RETURN_LINES = """
SELECT return_date, territory_key, product_key, return_quantity,
       CAST(year(return_date) AS INTEGER) AS return_year
FROM return_lines
"""

BUILD_ENRICHED_SALES_TABLE = with_prelude("""
SELECT order_number, order_line_item, order_date, product_key, customer_key, territory_key,
       order_quantity, subcategory_key, product_price, product_cost, category_key,
       CAST(order_quantity * product_price AS DECIMAL(38,4)) AS line_revenue,
       CAST(order_quantity * product_cost AS DECIMAL(38,4)) AS line_cost
FROM enriched
""")

LOAD_LOOKUP_FILES = """
SELECT s.subcategory_key, s.subcategory_name, s.category_key, c.category_name
FROM subcategory_lookup s JOIN category_lookup c ON s.category_key = c.category_key
"""

CUSTOMER_DIMENSION_UPSERT = """
SELECT DISTINCT ON (customer_key) * FROM customer_lookup WHERE customer_key IS NOT NULL
ORDER BY customer_key, updated_at DESC
"""

CUSTOMER_DIMENSION_HISTORY = """
WITH v AS (SELECT DISTINCT ON (customer_key, updated_at)
                  customer_key, annual_income, occupation, email_address, updated_at
           FROM customer_lookup WHERE customer_key IS NOT NULL)
SELECT customer_key, annual_income, occupation, email_address, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_key ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_key ORDER BY updated_at) IS NULL
           AS is_current
FROM v
"""
