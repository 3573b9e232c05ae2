"""Reference SQL (DuckDB) for country performance and return rates."""

from pedalytics.operators.clean_sql import COST, REVENUE, markup, ratio, with_prelude

COUNTRY_PERFORMANCE = with_prelude(f"""
SELECT t.country, count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS units,
       {REVENUE} AS revenue, CAST(sum(product_price) AS DOUBLE) / count(product_price) AS avg_price,
       {markup(REVENUE, COST)} AS markup_pct
FROM priced p JOIN territory_lookup t ON p.territory_key = t.territory_key
GROUP BY t.country
""")


def _subcategory_rates(digits: int) -> str:
    return f"""
returned AS (SELECT c.subcategory_key, sum(r.return_quantity) AS returned
             FROM return_lines r JOIN catalogue c ON r.product_key = c.product_key GROUP BY 1),
sold AS (SELECT subcategory_key, CAST(sum(order_quantity) AS BIGINT) AS units
         FROM enriched GROUP BY 1),
rates AS (SELECT s.subcategory_key, s.units,
                 {ratio('r.returned', 's.units', digits, True)} AS return_rate
          FROM sold s JOIN returned r ON s.subcategory_key = r.subcategory_key)
"""


RETURN_RATE_BY_SUBCATEGORY = with_prelude(_subcategory_rates(2) + """
SELECT * FROM rates ORDER BY return_rate DESC, subcategory_key LIMIT 10
""")

HIGH_RETURN_SUBCATEGORIES = with_prelude(_subcategory_rates(2) + """
SELECT * FROM rates WHERE return_rate > 3.5
""")

RETURN_RATE_BY_CATEGORY = with_prelude(_subcategory_rates(4) + """
SELECT sc.category_key, CAST(sum(r.units) AS BIGINT) AS units,
       avg(CAST(r.return_rate AS DOUBLE)) AS avg_return_rate
FROM rates r JOIN subcategory_lookup sc ON r.subcategory_key = sc.subcategory_key
GROUP BY 1
""")

RETURN_RATE_BY_COUNTRY = with_prelude(f"""
ret AS (SELECT t.country, count(*) AS returns FROM return_lines r
        JOIN territory_lookup t ON r.territory_key = t.territory_key GROUP BY 1),
sold AS (SELECT t.country, CAST(sum(order_quantity) AS BIGINT) AS units FROM sales s
         JOIN territory_lookup t ON s.territory_key = t.territory_key GROUP BY 1)
SELECT s.country, s.units, {ratio('r.returns', 's.units', 4, True)} AS return_rate
FROM sold s JOIN ret r ON s.country = r.country
""")

RETURN_RATE_BY_YEAR = with_prelude(f"""
l AS (SELECT CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines FROM enriched
      WHERE order_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(year(return_date) AS INTEGER) AS year, count(*) AS returns FROM return_lines
      WHERE product_key IS NOT NULL AND return_date IS NOT NULL GROUP BY 1)
SELECT l.year, l.lines, {ratio('r.returns', 'l.lines', 4, True)} AS return_rate
FROM l JOIN r ON l.year = r.year
""")

COUNTRY_SCORECARD = with_prelude(f"""
s AS (SELECT t.country,
             count(c.product_key) AS lines,
             CAST(sum(s.order_quantity) FILTER (WHERE c.product_key IS NOT NULL) AS BIGINT)
                 AS units,
             CAST(sum(s.order_quantity * c.product_price) AS DECIMAL(38,4)) AS revenue,
             CAST(sum(s.order_quantity * c.product_cost) AS DECIMAL(38,4)) AS cost,
             CAST(sum(s.order_quantity) AS BIGINT) AS all_units
      FROM sales s JOIN territory_lookup t ON s.territory_key = t.territory_key
      LEFT JOIN catalogue c ON s.product_key = c.product_key
      GROUP BY 1),
r AS (SELECT t.country, count(*) AS returns FROM return_lines r
      JOIN territory_lookup t ON r.territory_key = t.territory_key GROUP BY 1)
SELECT s.country, s.lines, s.units, s.revenue, {markup('s.revenue', 's.cost')} AS markup_pct,
       CAST(coalesce(r.returns, 0) AS BIGINT) AS returns,
       {ratio('coalesce(r.returns, 0)', 's.all_units', 4, True)} AS return_rate
FROM s LEFT JOIN r ON s.country = r.country
""")
