"""Reference SQL (DuckDB) for the customer reports."""

from pedalytics.operators.clean_sql import (
    PRIMARY, REVENUE, income_band, ratio, whole, with_prelude,
)

INCOME_RANGE = with_prelude("""
SELECT max(annual_income) AS max_income, min(annual_income) AS min_income FROM customers
""")

INCOME_DISTRIBUTION = with_prelude("""
SELECT annual_income, count(*) AS customers FROM customers GROUP BY annual_income
""")

CUSTOMER_COUNT = """
SELECT count(customer_key) AS customers, count(DISTINCT customer_key) AS distinct_customers
FROM customer_lookup
"""

NEW_CUSTOMERS_BY_YEAR = with_prelude("""
firsts AS (SELECT customer_key, min(order_date) AS d FROM sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS new_customers FROM firsts GROUP BY 1
""")

_VALUE = f"""
per AS (SELECT s.customer_key, count(*) AS lines,
               sum(s.order_quantity * c.product_price)
                   FILTER (WHERE c.subcategory_key IN {PRIMARY}) AS primary_amount
        FROM sales s LEFT JOIN catalogue c ON s.product_key = c.product_key
        WHERE s.customer_key IS NOT NULL GROUP BY 1),
value AS (SELECT cu.customer_key, cu.annual_income,
                 {income_band('cu.annual_income')} AS income_band,
                 CAST(coalesce(per.lines, 0) AS BIGINT) AS lines,
                 {whole('per.primary_amount')} AS primary_revenue
          FROM customers cu LEFT JOIN per ON cu.customer_key = per.customer_key)
"""

BUILD_CUSTOMER_VALUE_TABLE = with_prelude(_VALUE + "SELECT * FROM value")

REVENUE_BY_INCOME_BAND = with_prelude(_VALUE + """
SELECT income_band, count(*) AS customers,
       CAST(sum(primary_revenue) AS DOUBLE) / count(*) AS revenue_per_customer
FROM value WHERE lines <> 0 GROUP BY income_band
""")

INACTIVE_CUSTOMER_SHARE = with_prelude(f"""
counts AS (SELECT count(*) FILTER (WHERE customer_key NOT IN
                      (SELECT customer_key FROM sales WHERE customer_key IS NOT NULL)) AS inactive,
                  count(*) AS total FROM customers)
SELECT {ratio('inactive', 'total', 4, True)} AS inactive_pct FROM counts
""")

_MIX = f"""
mix AS (SELECT customer_key,
               CAST(sum(order_quantity) FILTER (WHERE subcategory_key IN {PRIMARY}) AS BIGINT)
                   AS primary_units,
               CAST(sum(order_quantity) FILTER (WHERE subcategory_key NOT IN {PRIMARY})
                   AS BIGINT) AS addon_units,
               max(order_date) AS last_order_date
        FROM priced WHERE customer_key IS NOT NULL AND subcategory_key IS NOT NULL GROUP BY 1),
anchor AS (SELECT max(order_date) AS a FROM sales)
"""

CUSTOMER_PRODUCT_MIX = with_prelude(_MIX + "SELECT * FROM mix")

PRIMARY_ONLY_CUSTOMERS = with_prelude(_MIX + """
SELECT customer_key FROM mix
WHERE primary_units IS NOT NULL AND addon_units IS NULL
  AND customer_key IN (SELECT customer_key FROM customers)
""")

BULK_ADDON_CUSTOMER_COUNT = with_prelude(_MIX + """
SELECT count(*) AS customers FROM mix WHERE addon_units > 20 AND primary_units IS NULL
""")

CHURN_RISK_CUSTOMERS = with_prelude(_MIX + """
SELECT customer_key, addon_units,
       CAST(date_diff('day', last_order_date, (SELECT a FROM anchor)) AS INTEGER) AS days_idle
FROM mix
WHERE addon_units > 20 AND primary_units IS NULL
  AND date_diff('day', last_order_date, (SELECT a FROM anchor)) > 60
""")

CROSS_SELL_CUSTOMERS = with_prelude(_MIX + """
SELECT customer_key, addon_units, last_order_date,
       CAST(date_diff('day', last_order_date, (SELECT a FROM anchor)) AS INTEGER)
           AS days_since_last
FROM mix WHERE primary_units >= 1 AND addon_units >= 10
""")

_LOYAL = f"""
hist AS (SELECT customer_key, CAST(sum(order_quantity) AS BIGINT) AS units,
                min(order_date) AS first_order_date, max(order_date) AS last_order_date
         FROM priced WHERE subcategory_key IN {PRIMARY} AND customer_key IS NOT NULL
           AND order_date IS NOT NULL GROUP BY 1),
loyal AS (SELECT customer_key, units, first_order_date,
                 CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM sales))
                      AS INTEGER) AS days_since_last,
                 CAST(date_diff('day', first_order_date, last_order_date) AS INTEGER) AS span_days
          FROM hist)
"""

LOYAL_CUSTOMERS = with_prelude(_LOYAL + """
SELECT * FROM loyal WHERE units > 2 AND days_since_last < 100 AND span_days > 300
""")

SAME_DAY_PURCHASE_SEQUENCE = with_prelude(f"""
SELECT order_number, order_line_item, customer_key, order_date, order_quantity,
       CAST(row_number() OVER (PARTITION BY customer_key, order_date
                               ORDER BY order_quantity, order_number, order_line_item)
            AS INTEGER) AS sequence
FROM priced WHERE subcategory_key IN {PRIMARY}
""")

NEW_CUSTOMERS_BY_INCOME_BAND = with_prelude(f"""
firsts AS (SELECT customer_key, min(order_date) AS d FROM sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT {income_band('c.annual_income')} AS income_band, count(*) AS new_customers
FROM firsts f JOIN customers c ON f.customer_key = c.customer_key
WHERE year(f.d) = 2022 GROUP BY 1
""")

TOP_CUSTOMERS_BY_COUNTRY = with_prelude(f"""
per AS (SELECT p.customer_key, t.country, {whole(REVENUE)} AS revenue
        FROM priced p JOIN territory_lookup t ON p.territory_key = t.territory_key
        WHERE p.customer_key IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST)
                          AS INTEGER) AS rank FROM per)
SELECT customer_key, country, revenue, rank FROM ranked WHERE rank <= 3
""")

CUSTOMER_SEGMENT_SIZES = with_prelude(_MIX + "," + _LOYAL + """
SELECT 'primary_only' AS segment, count(*) AS customers FROM mix
    WHERE primary_units IS NOT NULL AND addon_units IS NULL
      AND customer_key IN (SELECT customer_key FROM customers)
UNION ALL
SELECT 'bulk_addon', count(*) FROM mix WHERE addon_units > 20 AND primary_units IS NULL
UNION ALL
SELECT 'churn_risk', count(*) FROM mix WHERE addon_units > 20 AND primary_units IS NULL
    AND date_diff('day', last_order_date, (SELECT a FROM anchor)) > 60
UNION ALL
SELECT 'cross_sell', count(*) FROM mix WHERE primary_units >= 1 AND addon_units >= 10
UNION ALL
SELECT 'loyal', count(*) FROM loyal WHERE units > 2 AND days_since_last < 100 AND span_days > 300
""")
