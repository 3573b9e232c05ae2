"""The inventory-age report restated in SQL (DuckDB dialect), for checking it."""

from __future__ import annotations

from pedalytics.operators.clean_sql import with_prelude

STOCK_TO_ORDER_DAYS = with_prelude("""
aged AS (
    SELECT year(s.order_date) AS year, sc.subcategory_key, sc.subcategory_name,
           date_diff('day', s.stock_date, s.order_date) AS days
    FROM sales s JOIN catalogue c ON s.product_key = c.product_key
                 JOIN subcategory_lookup sc ON c.subcategory_key = sc.subcategory_key
    WHERE s.order_date IS NOT NULL AND s.stock_date IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, subcategory_key, subcategory_name,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(days) AS BIGINT) AS total_days,
       CAST(sum(days) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM aged
GROUP BY year, subcategory_key, subcategory_name
""")
