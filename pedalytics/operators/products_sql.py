"""Reference SQL (DuckDB) for the category and primary-line product reports."""

from pedalytics.operators.clean_sql import (
    COST, PRIMARY, REVENUE, markup, ratio, whole, with_prelude,
)

BUILD_CATEGORY_SUMMARY_TABLE = with_prelude(f"""
per AS (SELECT category_key, count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS units,
               {REVENUE} AS revenue, {COST} AS cost
        FROM enriched GROUP BY 1)
SELECT c.category_name, CAST(coalesce(per.lines, 0) AS BIGINT) AS lines, per.units,
       {whole('per.revenue')} AS revenue, {whole(markup('per.revenue', 'per.cost'))} AS markup_pct
FROM category_lookup c LEFT JOIN per ON c.category_key = per.category_key
""")

CATEGORY_REVENUE_SHARE = with_prelude(f"""
per AS (SELECT category_key, {whole(REVENUE)} AS revenue FROM enriched GROUP BY 1),
cats AS (SELECT c.category_name, per.revenue FROM category_lookup c
         LEFT JOIN per ON c.category_key = per.category_key)
SELECT category_name, revenue,
       CAST(revenue AS DOUBLE) * 100.0 / CAST((SELECT sum(revenue) FROM cats) AS DOUBLE)
           AS share_pct
FROM cats
""")

PRIMARY_SUBCATEGORY_BY_YEAR = with_prelude(f"""
g AS (SELECT subcategory_name, CAST(year(order_date) AS INTEGER) AS year,
             count(DISTINCT product_key) AS products,
             CAST(sum(product_price) AS DOUBLE) / count(product_price) AS avg_price,
             CAST(sum(order_quantity) AS BIGINT) AS units, {REVENUE} AS revenue, {COST} AS cost,
             count(DISTINCT month(order_date)) AS months
      FROM enriched WHERE subcategory_key IN {PRIMARY} AND order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT subcategory_name, year, products, avg_price, units, {whole('revenue')} AS revenue,
       {ratio('units', 'months')} AS units_per_month, {whole(markup('revenue', 'cost'))} AS markup_pct
FROM g
""")

PRIMARY_SUBCATEGORY_SUMMARY = with_prelude(f"""
g AS (SELECT subcategory_name, count(DISTINCT product_key) AS products,
             CAST(sum(order_quantity) AS BIGINT) AS units, {REVENUE} AS revenue, {COST} AS cost,
             count(DISTINCT order_date) AS days
      FROM enriched WHERE subcategory_key IN {PRIMARY} GROUP BY 1)
SELECT subcategory_name, products, units, {whole('revenue')} AS revenue,
       {ratio('units', 'days')} AS units_per_day, {whole(markup('revenue', 'cost'))} AS markup_pct
FROM g
""")

UNSOLD_PRODUCTS = with_prelude(f"""
SELECT product_key, subcategory_key, product_price FROM catalogue c
WHERE subcategory_key IN {PRIMARY}
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.product_key = c.product_key)
""")

PRIMARY_REVENUE_PER_LINE_BY_YEAR = with_prelude(f"""
g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, {REVENUE} AS revenue, {COST} AS cost,
             count(*) AS lines, count(DISTINCT product_key) AS products
      FROM enriched WHERE subcategory_key IN {PRIMARY} AND order_date IS NOT NULL GROUP BY 1)
SELECT year, {whole('revenue')} AS revenue, lines, products,
       CAST({whole('revenue')} AS DOUBLE) / lines AS revenue_per_line,
       {markup('revenue', 'cost')} AS markup_pct
FROM g
""")


def _velocity(predicate: str) -> str:
    return with_prelude(f"""
g AS (SELECT subcategory_name, CAST(year(order_date) AS INTEGER) AS year,
             CAST(sum(order_quantity) AS BIGINT) AS units,
             count(DISTINCT month(order_date)) AS months
      FROM enriched WHERE subcategory_key IN {PRIMARY} AND {predicate}
        AND order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT subcategory_name, year, units, {ratio('units', 'months')} AS units_per_month FROM g)
SELECT subcategory_name, year, units, units_per_month,
       lag(units_per_month) OVER (PARTITION BY subcategory_name ORDER BY year) AS previous,
       CAST(units_per_month - lag(units_per_month) OVER (PARTITION BY subcategory_name
                                                         ORDER BY year) AS DECIMAL(18,4))
           AS yoy_change
FROM r
""")


YOY_VELOCITY_LOW_PRICE = _velocity("product_price < 1500")
YOY_VELOCITY_HIGH_PRICE = _velocity("product_price > 2000")

TOP_PRODUCTS_BY_COUNTRY = with_prelude(f"""
per AS (SELECT p.product_key, t.country, {whole(REVENUE)} AS revenue
        FROM priced p JOIN territory_lookup t ON p.territory_key = t.territory_key
        WHERE p.subcategory_key IN {PRIMARY} GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST)
                          AS INTEGER) AS rank FROM per)
SELECT product_key, country, revenue, rank FROM ranked WHERE rank <= 3
""")

TOP_PRODUCTS_IN_PERIOD = with_prelude(f"""
SELECT product_key, subcategory_key, product_price, CAST(sum(order_quantity) AS BIGINT) AS units
FROM priced
WHERE subcategory_key IN {PRIMARY} AND order_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
GROUP BY 1, 2, 3 ORDER BY units DESC, product_key LIMIT 10
""")

LAPSED_PRODUCTS = with_prelude(f"""
SELECT product_key, subcategory_key, product_price,
       CAST(sum(order_quantity) FILTER (WHERE year(order_date) = 2020) AS BIGINT) AS units
FROM priced WHERE subcategory_key IN {PRIMARY} AND order_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE year(order_date) = 2020) > 0
   AND count(*) FILTER (WHERE year(order_date) > 2020) = 0
""")

OLD_VS_NEW_PRODUCTS = with_prelude(f"""
firsts AS (SELECT product_key, min(order_date) AS d FROM sales
           WHERE order_date IS NOT NULL GROUP BY 1),
lines AS (SELECT e.*, CASE WHEN year(f.d) = 2020 THEN 'old' ELSE 'new' END AS product_type
          FROM enriched e LEFT JOIN firsts f ON e.product_key = f.product_key
          WHERE e.subcategory_key IN {PRIMARY}
            AND e.order_date BETWEEN DATE '2021-07-01' AND DATE '2022-06-30')
SELECT subcategory_key, product_type, count(DISTINCT product_key) AS products,
       CAST(sum(product_price) AS DOUBLE) / count(product_price) AS avg_price,
       CAST(sum(order_quantity) AS BIGINT) AS units
FROM lines GROUP BY 1, 2
""")

EVERGREEN_PRODUCTS = with_prelude(f"""
SELECT product_key, subcategory_key, product_price, CAST(sum(order_quantity) AS BIGINT) AS units
FROM enriched WHERE subcategory_key IN {PRIMARY} AND order_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING min(year(order_date)) = 2020 AND max(year(order_date)) = 2022
""")

PRODUCT_LIFECYCLE_REPORT = with_prelude(f"""
y AS (SELECT product_key, CAST(min(year(order_date)) AS INTEGER) AS first_year,
             CAST(max(year(order_date)) AS INTEGER) AS last_year,
             CAST(sum(order_quantity) AS BIGINT) AS units
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT c.product_key, c.subcategory_key, c.product_price, y.first_year, y.last_year, y.units,
       y.first_year IS NULL AS unsold,
       coalesce(y.last_year = 2020, false) AS lapsed,
       coalesce(y.first_year > 2020, false) AS launched_later,
       coalesce(y.first_year = 2020 AND y.last_year = 2022, false) AS evergreen
FROM catalogue c LEFT JOIN y ON c.product_key = y.product_key
WHERE c.subcategory_key IN {PRIMARY}
""")
