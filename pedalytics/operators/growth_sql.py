"""SQL restatements of the growth and income reports (DuckDB dialect)."""

from pedalytics.operators.clean_sql import PRIMARY, income_band, with_prelude

LIKE_FOR_LIKE_GROWTH = with_prelude("""
latest AS (SELECT date_trunc('month', max(order_date)) + INTERVAL 1 MONTH AS after FROM sales),
sums AS (
    SELECT country, subcategory_key,
           CAST(coalesce(sum(order_quantity * product_price) FILTER (order_date >= after - INTERVAL 12 MONTH), 0)
                AS DECIMAL(38,4)) AS revenue,
           CAST(coalesce(sum(order_quantity * product_price) FILTER (order_date < after - INTERVAL 12 MONTH), 0)
                AS DECIMAL(38,4)) AS previous_revenue
    FROM enriched JOIN territory_lookup USING (territory_key), latest
    WHERE order_date >= after - INTERVAL 24 MONTH AND order_date < after
    GROUP BY country, subcategory_key)
SELECT *, CASE WHEN previous_revenue <> 0 THEN CAST(revenue - previous_revenue AS DOUBLE) * 100 / CAST(previous_revenue AS DOUBLE)
          END AS growth_pct
FROM sums
""")

REVENUE_BY_INCOME_AT_PURCHASE = with_prelude(f"""
versions AS (
    SELECT customer_key, annual_income, updated_at,
           row_number() OVER (PARTITION BY customer_key ORDER BY updated_at, annual_income) AS version
    FROM customer_lookup WHERE customer_key IS NOT NULL),
bought AS (
    SELECT s.order_number, s.order_line_item, any_value(s.customer_key) AS customer_key,
           max(v.version) FILTER (CAST(v.updated_at AS DATE) <= s.order_date) AS chosen,
           any_value(s.order_quantity * c.product_price) AS spent
    FROM sales s JOIN versions v USING (customer_key)
         LEFT JOIN catalogue c ON c.product_key = s.product_key AND c.subcategory_key IN {PRIMARY}
    WHERE s.order_date IS NOT NULL GROUP BY s.order_number, s.order_line_item, s.order_date),
placed AS (
    SELECT b.customer_key, {income_band("v.annual_income")} AS income_band, spent
    FROM bought b JOIN versions v ON v.customer_key = b.customer_key AND v.version = coalesce(b.chosen, 1))
SELECT income_band, count(DISTINCT customer_key) AS customers,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(sum(spent), 0) AS DOUBLE) / count(DISTINCT customer_key) AS revenue_per_customer
FROM placed GROUP BY income_band
""")
