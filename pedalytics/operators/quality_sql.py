"""Reference SQL (DuckDB) for the data-quality audits."""

from pedalytics.operators.clean_sql import with_prelude
from pedalytics.sources.tables import SCHEMAS

CUSTOMER_KEY_FREQUENCY = """
SELECT customer_key, count(*) AS occurrences FROM customer_lookup GROUP BY customer_key
"""

PRODUCT_KEY_FREQUENCY = """
SELECT product_key, count(*) AS occurrences FROM product_lookup GROUP BY product_key
"""

CUSTOMER_NULL_ROWS = """
SELECT customer_key, birth_date, gender, annual_income, occupation FROM customer_lookup
WHERE birth_date IS NULL OR gender IS NULL OR annual_income IS NULL OR occupation IS NULL
"""

ORDER_LINE_NULL_ROWS = """
SELECT order_number, product_key, customer_key, territory_key, order_line_item, order_quantity
FROM order_lines
WHERE product_key IS NULL OR customer_key IS NULL OR territory_key IS NULL
   OR order_line_item IS NULL OR order_quantity IS NULL
"""

ORDER_LINE_DUPLICATE_AUDIT = """
SELECT (SELECT count(*) FROM order_lines) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_number, order_line_item FROM order_lines))
           AS distinct_lines,
       (SELECT count(order_date) FROM order_lines) AS dated_rows
"""

TABLE_INSPECTION_AUDIT = """
SELECT (SELECT count(*) FROM customer_lookup) AS customer_rows,
       (SELECT count(*) FROM (SELECT customer_key FROM customer_lookup
            WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
           AS repeated_customer_keys,
       (SELECT count(*) FROM customer_lookup WHERE birth_date IS NULL OR gender IS NULL
            OR annual_income IS NULL OR occupation IS NULL) AS customer_null_rows,
       (SELECT count(*) FROM order_lines) AS sales_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS sales_distinct_rows,
       (SELECT count(*) FROM order_lines WHERE product_key IS NULL OR customer_key IS NULL
            OR territory_key IS NULL OR order_line_item IS NULL OR order_quantity IS NULL)
           AS sales_null_rows,
       (SELECT count(*) FROM order_lines WHERE order_quantity IS NULL) AS sales_rows_deleted,
       (SELECT count(*) FROM product_lookup) AS product_rows,
       (SELECT count(*) FROM (SELECT product_key FROM product_lookup
            WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
           AS repeated_product_keys
"""


def _orphans(source: str, rows: str, key: str, lookup: str, lookup_key: str) -> str:
    return f"""
SELECT '{source}' AS source, '{key}' AS key_name,
       count(*) FILTER (WHERE r.{key} IS NULL) AS null_rows,
       count(*) FILTER (WHERE r.{key} IS NOT NULL AND r.{key} NOT IN
           (SELECT {lookup_key} FROM {lookup} WHERE {lookup_key} IS NOT NULL)) AS unknown_rows,
       count(DISTINCT r.{key}) FILTER (WHERE r.{key} IS NOT NULL AND r.{key} NOT IN
           (SELECT {lookup_key} FROM {lookup} WHERE {lookup_key} IS NOT NULL)) AS unknown_keys
FROM {rows} r"""


ORPHAN_KEY_AUDIT = with_prelude("\nUNION ALL".join([
    _orphans("order_lines", "sales", "product_key", "product_lookup", "product_key"),
    _orphans("order_lines", "sales", "customer_key", "customer_lookup", "customer_key"),
    _orphans("order_lines", "sales", "territory_key", "territory_lookup", "territory_key"),
    _orphans("return_lines", "return_lines", "product_key", "product_lookup", "product_key"),
    _orphans("return_lines", "return_lines", "territory_key", "territory_lookup",
             "territory_key"),
    _orphans("product_lookup", "catalogue", "subcategory_key", "subcategory_lookup",
             "subcategory_key"),
]))

FEED_LATENESS_PROFILE = """
SELECT CAST(date_diff('day', order_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS rows
FROM order_lines WHERE order_date IS NOT NULL
GROUP BY 1
"""


def column_profile(table: str, column: str) -> str:
    """The profile of one column of a raw table."""
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count(DISTINCT {column}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_rows
FROM {table}"""


PROFILE_SALES_DATABASE = "\nUNION ALL".join(column_profile(t, f.name) for t, fields in SCHEMAS.items() for f in fields)
