"""The cleaning rules written in SQL (DuckDB dialect), for checking reports.

Each report module has a ``*_sql`` sibling holding one query per report over
the raw tables, registered as views under their own names. The queries
restate each report independently of the DataFrame code; tests run both and
compare the results.
"""

from __future__ import annotations

# Clean sales lines, the catalogue (larger price wins, NULL loses), the latest
# customer versions, priced lines and enriched lines.
PRELUDE = """
sales AS (
    SELECT DISTINCT ON (order_number, order_line_item)
           order_number, order_line_item, order_date, stock_date, product_key, customer_key,
           territory_key, order_quantity
    FROM order_lines WHERE order_quantity IS NOT NULL
    ORDER BY order_number, order_line_item, loaded_at),
catalogue AS (
    SELECT DISTINCT ON (product_key) product_key, subcategory_key, product_price, product_cost
    FROM product_lookup WHERE product_key IS NOT NULL
    ORDER BY product_key, product_price DESC NULLS LAST, subcategory_key NULLS LAST,
             product_cost DESC NULLS LAST),
customers AS (
    SELECT DISTINCT ON (customer_key) customer_key, annual_income
    FROM customer_lookup WHERE customer_key IS NOT NULL
    ORDER BY customer_key, updated_at DESC),
priced AS (
    SELECT s.order_number, s.order_line_item, s.order_date, s.product_key, s.customer_key,
           s.territory_key, s.order_quantity, c.subcategory_key, c.product_price, c.product_cost
    FROM sales s JOIN catalogue c ON s.product_key = c.product_key),
enriched AS (
    SELECT p.*, sc.category_key, sc.subcategory_name
    FROM priced p JOIN subcategory_lookup sc ON p.subcategory_key = sc.subcategory_key)
"""


def with_prelude(body: str) -> str:
    """``WITH <prelude>, <body>`` where body continues the CTE list or starts the query."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {PRELUDE.strip()}\n{body}"
    return f"WITH {PRELUDE.strip()},\n{body}"


def ratio(n: str, d: str, digits: int = 4, percent: bool = False) -> str:
    """n / d (x 100) rounded half up to ``digits`` places, exactly, as DECIMAL(18,4)."""
    scale = 10 ** digits * (100 if percent else 1)
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE CAST(CAST("
            f"(CAST({n} AS HUGEINT) * {2 * scale} + CAST({d} AS HUGEINT)) // "
            f"(2 * CAST({d} AS HUGEINT)) AS DECIMAL(38,0)) * {1 / 10 ** digits:.{digits}f}"
            f" AS DECIMAL(18,4)) END)")


def markup(rev: str, cost: str) -> str:
    """(rev - cost) x 100 / cost in double precision, NULL if cost is 0 or NULL."""
    return (f"(CASE WHEN ({cost}) IS NULL OR ({cost}) = 0 THEN NULL ELSE "
            f"(CAST({rev} AS DOUBLE) - CAST({cost} AS DOUBLE)) * 100.0 / CAST({cost} AS DOUBLE)"
            f" END)")


def whole(x: str) -> str:
    """Round half up to a whole number, as BIGINT."""
    return f"CAST(round({x}, 0) AS BIGINT)"


REVENUE = "CAST(sum(order_quantity * product_price) AS DECIMAL(38,4))"
COST = "CAST(sum(order_quantity * product_cost) AS DECIMAL(38,4))"

# Primary product line: these subcategory keys; the add-on line is every other
# non-NULL subcategory.
PRIMARY = "(1, 2, 3)"


def income_band(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} < 30000 THEN 'very low' "
            f"WHEN {col} < 60000 THEN 'low' WHEN {col} < 90000 THEN 'mid' "
            f"WHEN {col} < 120000 THEN 'high' ELSE 'very high' END)")
