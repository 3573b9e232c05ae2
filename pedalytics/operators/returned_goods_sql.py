"""SQL restatements of the sales and returns reports (DuckDB dialect)."""

from pedalytics.operators.clean_sql import ratio, with_prelude

SALES_RETURNS_CUBE = with_prelude("""
moves AS (
    SELECT year(order_date) AS year, territory_key, product_key, 1 AS lines, order_quantity AS units, NULL AS returned
    FROM sales WHERE order_date IS NOT NULL
    UNION ALL
    SELECT year(return_date), territory_key, product_key, 0, NULL, return_quantity
    FROM return_lines WHERE return_date IS NOT NULL)
SELECT CAST(year AS INT) AS year, country, category_key, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(units * product_price), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(sum(returned), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(returned * product_price), 0) AS DECIMAL(38,4)) AS returned_value
FROM moves JOIN catalogue USING (product_key) JOIN subcategory_lookup USING (subcategory_key)
     JOIN territory_lookup USING (territory_key)
GROUP BY CUBE (year, country, category_key)
""")

UNUSUAL_RETURN_RATES = with_prelude(f"""
sold AS (SELECT product_key, sum(order_quantity) AS n FROM sales GROUP BY product_key),
back AS (SELECT product_key, coalesce(sum(return_quantity), 0) AS n FROM return_lines GROUP BY product_key),
moved AS (
    SELECT c.product_key, sc.category_key, coalesce(sold.n, 0) AS sold_units, coalesce(back.n, 0) AS returned_units
    FROM catalogue c JOIN subcategory_lookup sc USING (subcategory_key)
         LEFT JOIN sold USING (product_key) LEFT JOIN back ON back.product_key = c.product_key
    WHERE sold.n IS NOT NULL OR back.n IS NOT NULL),
totals AS (
    SELECT *, sum(sold_units) OVER category AS all_sold, sum(returned_units) OVER category AS all_returned
    FROM moved WINDOW category AS (PARTITION BY category_key)),
indexed AS (
    SELECT *, CASE WHEN all_sold = 0 THEN {ratio("(returned_units + 5)", "5")}
        ELSE {ratio("((returned_units + 5) * all_sold)", "(sold_units * all_returned + 5 * all_sold)")} END AS return_index
    FROM totals)
SELECT product_key, category_key, CAST(sold_units AS BIGINT) AS sold_units, CAST(returned_units AS BIGINT) AS returned_units,
       return_index, return_index > 1.5 AS unusual
FROM indexed
""")
