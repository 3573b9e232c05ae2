"""The basket report restated in SQL (DuckDB dialect), for checking it."""

from __future__ import annotations

from pedalytics.operators.clean_sql import PRIMARY, with_prelude

ORDER_BASKET_SIZE = with_prelude(f"""
baskets AS (
    SELECT s.order_number, min(s.order_date) AS first_date, count(*) AS basket_lines,
           sum(s.order_quantity) AS units,
           bool_or(coalesce(c.subcategory_key IN {PRIMARY}, false)) AS has_primary
    FROM sales s LEFT JOIN catalogue c ON s.product_key = c.product_key
    GROUP BY s.order_number)
SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(basket_lines AS BIGINT) AS basket_lines,
       has_primary, CAST(count(*) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM baskets WHERE first_date IS NOT NULL
GROUP BY ALL
""")
