"""Reference SQL (DuckDB) for the KPI routine and monthly trends."""

from pedalytics.operators.clean_sql import COST, REVENUE, markup, whole, with_prelude

KPI_PROCEDURE = with_prelude(f"""
SELECT count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS units, {REVENUE} AS revenue,
       {markup(REVENUE, COST)} AS markup_pct, count(DISTINCT customer_key) AS customers
FROM priced
""")

MONTHLY_SALES_TREND = with_prelude(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS units,
       {whole(REVENUE)} AS revenue, {whole(markup(REVENUE, COST))} AS markup_pct,
       count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products
FROM priced WHERE order_date IS NOT NULL
GROUP BY 1, 2
""")

_MONTHLY = f"""
monthly AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           {whole(REVENUE)} AS revenue
    FROM priced WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""

CUMULATIVE_REVENUE = with_prelude(_MONTHLY + """
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING
                               AND CURRENT ROW) AS BIGINT) AS cumulative_revenue
FROM monthly
""")

MOVING_AVERAGE_REVENUE = with_prelude(_MONTHLY + """
SELECT year, month, revenue,
       CAST(round(avg(revenue) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING
                                     AND CURRENT ROW), 0) AS BIGINT) AS moving_avg
FROM monthly
""")

REVENUE_EXTREME_MONTHS = with_prelude(_MONTHLY + """
SELECT * FROM (SELECT 'best' AS extreme, year, month, revenue FROM monthly
               WHERE revenue IS NOT NULL ORDER BY revenue DESC, year, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS extreme, year, month, revenue FROM monthly
               WHERE revenue IS NOT NULL ORDER BY revenue ASC, year, month LIMIT 1)
""")
