"""Reference SQL (DuckDB) for the add-on line reports."""

from pedalytics.operators.clean_sql import (
    COST, PRIMARY, REVENUE, markup, ratio, whole, with_prelude,
)

_ADDON = f"""
addon AS (SELECT * FROM enriched WHERE subcategory_key NOT IN {PRIMARY})
"""

ADDON_PRODUCT_PERFORMANCE = with_prelude(_ADDON + f"""
SELECT subcategory_name, subcategory_key, product_key, product_price,
       count(customer_key) AS lines,
       {ratio('sum(order_quantity)', 'count(customer_key)')} AS units_per_line,
       {whole(REVENUE)} AS revenue, {markup(REVENUE, COST)} AS markup_pct
FROM addon GROUP BY 1, 2, 3, 4
""")

ADDON_SUBCATEGORY_PERFORMANCE = with_prelude(_ADDON + f"""
SELECT subcategory_name, count(customer_key) AS lines,
       {ratio('sum(order_quantity)', 'count(customer_key)')} AS units_per_line,
       {whole(REVENUE)} AS revenue, {whole(markup(REVENUE, COST))} AS markup_pct
FROM addon GROUP BY 1
""")

_LISTED = f"""
listed AS (SELECT c.product_key, c.product_price, sc.subcategory_name, sc.category_key,
                  cl.category_name
           FROM catalogue c JOIN subcategory_lookup sc ON c.subcategory_key = sc.subcategory_key
           JOIN category_lookup cl ON sc.category_key = cl.category_key
           WHERE c.subcategory_key NOT IN {PRIMARY}),
sell AS (SELECT l.category_name, l.category_key, count(*) AS products,
                count(*) FILTER (WHERE l.product_key IN (SELECT product_key FROM sales
                                                          WHERE product_key IS NOT NULL)) AS sold
         FROM listed l GROUP BY 1, 2),
sold_lines AS (SELECT l.category_key, CAST(sum(s.order_quantity) AS BIGINT) AS units,
                      {whole('sum(s.order_quantity * l.product_price)')} AS revenue
               FROM sales s JOIN listed l ON s.product_key = l.product_key GROUP BY 1)
"""

CATEGORY_SELL_THROUGH = with_prelude(_LISTED + """
SELECT sell.category_name, sell.category_key, sell.products, sell.sold,
       sell.products - sell.sold AS unsold, sold_lines.units, sold_lines.revenue
FROM sell LEFT JOIN sold_lines ON sell.category_key = sold_lines.category_key
""")

UNSOLD_SHARE_BY_CATEGORY = with_prelude(_LISTED + f"""
SELECT category_name, {ratio('products - sold', 'products', 4, True)} AS unsold_pct FROM sell
""")

ADDON_SALES_BY_YEAR = with_prelude(_ADDON + f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, count(customer_key) AS lines,
       {ratio('sum(order_quantity)', 'count(DISTINCT month(order_date))')} AS units_per_month,
       {whole(REVENUE)} AS revenue, {markup(REVENUE, COST)} AS markup_pct
FROM addon WHERE order_date IS NOT NULL GROUP BY 1
""")

ADDON_ATTACH_BY_PRICE_BAND = with_prelude(_ADDON + f""",
prim AS (SELECT customer_key, avg(product_price) AS mean_price, max(order_date) AS last
         FROM priced WHERE subcategory_key IN {PRIMARY} AND customer_key IS NOT NULL GROUP BY 1),
acc AS (SELECT customer_key, sum(order_quantity) AS units,
               sum(order_quantity * product_price) AS revenue
        FROM addon WHERE customer_key IS NOT NULL GROUP BY 1),
joined AS (SELECT CASE WHEN p.mean_price IS NULL THEN NULL WHEN p.mean_price < 1000 THEN 'low'
                       WHEN p.mean_price <= 2000 THEN 'mid' ELSE 'high' END AS price_band,
                  a.units, a.revenue
           FROM prim p JOIN acc a ON p.customer_key = a.customer_key
           WHERE year(p.last) = 2022)
SELECT price_band, avg(CAST(units AS DOUBLE)) AS avg_addon_units,
       avg(CAST(revenue AS DOUBLE)) AS avg_addon_revenue
FROM joined GROUP BY 1
""")

ADDON_SUBCATEGORY_PRODUCTIVITY = with_prelude(_ADDON + f""",
listed AS (SELECT sc.subcategory_name, count(*) AS products
           FROM catalogue c JOIN subcategory_lookup sc ON c.subcategory_key = sc.subcategory_key
           WHERE c.subcategory_key NOT IN {PRIMARY} GROUP BY 1),
sold AS (SELECT subcategory_name, count(DISTINCT product_key) AS sold,
                count(customer_key) AS lines FROM addon GROUP BY 1)
SELECT l.subcategory_name, {ratio('s.lines', 's.sold')} AS lines_per_product, l.products,
       l.products - coalesce(s.sold, 0) AS unsold
FROM listed l LEFT JOIN sold s ON l.subcategory_name = s.subcategory_name
""")

_RATIOS = _ADDON + f""",
ratios AS (SELECT subcategory_name, product_key,
                  CASE WHEN product_price IS NULL THEN 'high' WHEN product_price < 20 THEN 'low'
                       WHEN product_price <= 50 THEN 'mid' ELSE 'high' END AS price_band,
                  CAST({ratio('sum(order_quantity)', 'count(customer_key)')} AS DOUBLE) AS ratio
           FROM addon GROUP BY subcategory_name, product_key, product_price)
"""

ADDON_QUANTITY_BY_SUBCATEGORY_BAND = with_prelude(_RATIOS + """
SELECT subcategory_name, price_band, avg(ratio) AS avg_units_per_line FROM ratios GROUP BY 1, 2
""")

ADDON_QUANTITY_BY_PRICE_BAND = with_prelude(_RATIOS + """
SELECT price_band, avg(ratio) AS avg_units_per_line FROM ratios GROUP BY 1
""")

_UNITS = _ADDON + """,
units AS (SELECT product_key, subcategory_name, product_price,
                 CAST(sum(order_quantity) AS BIGINT) AS units FROM addon GROUP BY 1, 2, 3)
"""

TOP_ADDON_PRODUCTS = with_prelude(_UNITS + """
SELECT * FROM units ORDER BY units DESC, product_key LIMIT 5
""")

BOTTOM_ADDON_PRODUCTS = with_prelude(_UNITS + """
SELECT * FROM units ORDER BY units ASC, product_key LIMIT 5
""")

ADDON_LINE_GROWTH = with_prelude(_ADDON + """,
per AS (SELECT CAST(year(order_date) AS INTEGER) AS year, count(customer_key) AS lines
        FROM addon WHERE order_date IS NOT NULL GROUP BY 1)
SELECT year, lines,
       CAST(lines - lag(lines) OVER (ORDER BY year) AS DOUBLE) * 100.0
           / CAST(lag(lines) OVER (ORDER BY year) AS DOUBLE) AS growth_pct
FROM per
""")
