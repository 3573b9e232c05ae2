"""Data-quality audits of the raw feeds: repeated keys, NULLs, copies and orphan keys.

Audits read the tables as delivered, with no de-duplication, so that they see
the faults the cleaning rules later remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.sources.tables import SalesModel, brought_together

# A column with more different values than this is not counted before its values are shuffled.
MANY_VALUES = 50_000


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per distinct key, in no order."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def rows_with_nulls(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows where any of ``columns`` is NULL (an empty string is not), projected to
    ``keep`` and ``columns``; repeated rows are kept."""
    return df.where(_any_null(columns)).select(*keep, *columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` without ``columns``; unlike ``DataFrame.drop`` an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*columns)


def delete_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` without rows that have a NULL in any of ``columns``."""
    return df.dropna(subset=list(columns))


def duplicate_row_audit(order_lines: DataFrame) -> DataFrame:
    """Row count, distinct-row count (NULLs equal), distinct-line count and dated rows.

    Rows are hash-partitioned by line key, so identical rows meet in one task
    and both the distinct rows and the distinct lines are counted after that
    single exchange.
    """
    distinct = (order_lines.repartition("order_number", "order_line_item")
                .groupBy(*order_lines.columns)
                .agg(F.count(F.lit(1)).alias("_n")))
    rows = distinct.agg(F.sum("_n").cast("bigint").alias("total_rows"),
                        F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum(F.when(F.col("order_date").isNotNull(), F.col("_n")))
                        .cast("bigint").alias("dated_rows"))
    lines = (distinct.select("order_number", "order_line_item").distinct()
             .agg(F.count(F.lit(1)).alias("distinct_lines")))
    return rows.select("total_rows", "distinct_rows", lines.scalar().alias("distinct_lines"),
                       F.coalesce("dated_rows", F.lit(0)).cast("bigint").alias("dated_rows"))


CUSTOMER_AUDIT_COLUMNS = ("birth_date", "gender", "annual_income", "occupation")
SALES_AUDIT_COLUMNS = ("product_key", "customer_key", "territory_key", "order_line_item",
                       "order_quantity")
# Customer attributes the analyses never read, removed from the audited copy.
UNUSED_CUSTOMER_COLUMNS = ("marital_status", "total_children", "education_level", "home_owner")


def customer_null_rows(m: SalesModel) -> DataFrame:
    """Customer rows lacking a birth date, gender, income or occupation."""
    return rows_with_nulls(m.raw("customer_lookup"), CUSTOMER_AUDIT_COLUMNS, ["customer_key"])


def order_line_null_rows(m: SalesModel) -> DataFrame:
    """Order lines lacking a product, customer, territory, line number or quantity."""
    return rows_with_nulls(m.raw("order_lines"), SALES_AUDIT_COLUMNS, ["order_number"])


def _repeated_keys(df: DataFrame, key: str) -> Column:
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    return counts.agg(F.count(F.lit(1))).scalar()


def table_inspection_audit(m: SalesModel) -> DataFrame:
    """One row summarising the inspection of customers, sales and products."""
    customers = m.raw("customer_lookup")
    products = m.raw("product_lookup")
    sales = m.raw("order_lines")
    distinct = sales.repartition("order_number", "order_line_item").groupBy(*sales.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(_any_null(SALES_AUDIT_COLUMNS).cast("int")).alias("_null"),
        F.max(F.col("order_quantity").isNull().cast("int")).alias("_noqty"))
    sales_row = distinct.agg(
        F.sum("_n").cast("bigint").alias("sales_rows"),
        F.count(F.lit(1)).alias("sales_distinct_rows"),
        F.sum(F.col("_n") * F.col("_null")).cast("bigint").alias("sales_null_rows"),
        F.sum(F.col("_n") * F.col("_noqty")).cast("bigint").alias("sales_rows_deleted"))
    customer_row = customers.agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_if(_any_null(CUSTOMER_AUDIT_COLUMNS)).alias("customer_null_rows"))
    z = F.lit(0).cast("bigint")
    return sales_row.select(
        customer_row.select("customer_rows").scalar().alias("customer_rows"),
        _repeated_keys(customers, "customer_key").alias("repeated_customer_keys"),
        customer_row.select("customer_null_rows").scalar().alias("customer_null_rows"),
        F.coalesce("sales_rows", z).alias("sales_rows"),
        "sales_distinct_rows",
        F.coalesce("sales_null_rows", z).alias("sales_null_rows"),
        F.coalesce("sales_rows_deleted", z).alias("sales_rows_deleted"),
        products.agg(F.count(F.lit(1))).scalar().alias("product_rows"),
        _repeated_keys(products, "product_key").alias("repeated_product_keys"))


def _orphan_counts(df: DataFrame, key: str, lookup_keys: DataFrame, prefix: str):
    """Aggregates counting NULL keys, rows with an unknown key and distinct unknown keys."""
    flag = f"_{prefix}_known"
    joined = df.join(lookup_keys.select(F.col(lookup_keys.columns[0]).alias(key),
                                        F.lit(True).alias(flag)), key, "left")
    unknown = F.col(key).isNotNull() & F.col(flag).isNull()
    return joined, [F.count_if(F.col(key).isNull()).alias(f"{prefix}_null"),
                    F.count_if(unknown).alias(f"{prefix}_unknown"),
                    F.count_distinct(F.when(unknown, F.col(key))).alias(f"{prefix}_keys")]


def _distinct_keys(m: SalesModel, table: str, key: str, small: bool) -> DataFrame:
    keys = m.raw(table).select(key).where(F.col(key).isNotNull()).distinct()
    return m.small(table, keys) if small else keys


def orphan_key_audit(m: SalesModel) -> DataFrame:
    """Rows whose keys match no lookup row: the lines joins would silently drop.

    One row per (source, key_name). Sales lines are checked against the product,
    customer and territory lookups in one pass; return rows against products and
    territories; distinct catalogue products against the subcategory lookup.
    """
    sales = m.sales.select("product_key", "customer_key", "territory_key")
    aggs = []
    for key, table, small in (("product_key", "product_lookup", True),
                              ("customer_key", "customer_lookup", False),
                              ("territory_key", "territory_lookup", True)):
        sales, a = _orphan_counts(sales, key, _distinct_keys(m, table, key, small), key)
        aggs += a
    sales_row = sales.agg(*aggs)
    returns = m.returns.select("product_key", "territory_key")
    raggs = []
    for key, table in (("product_key", "product_lookup"), ("territory_key", "territory_lookup")):
        returns, a = _orphan_counts(returns, key, _distinct_keys(m, table, key, True), key)
        raggs += a
    returns_row = returns.agg(*raggs)
    products = m.catalogue.select("subcategory_key")
    products, paggs = _orphan_counts(
        products, "subcategory_key",
        _distinct_keys(m, "subcategory_lookup", "subcategory_key", True), "subcategory_key")
    products_row = products.agg(*paggs)

    def rows(df: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
        stacked = [F.struct(F.lit(source).alias("source"), F.lit(k).alias("key_name"),
                            F.col(f"{k}_null").alias("null_rows"),
                            F.col(f"{k}_unknown").alias("unknown_rows"),
                            F.col(f"{k}_keys").alias("unknown_keys")) for k in keys]
        return df.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")

    return (rows(sales_row, "order_lines", ["product_key", "customer_key", "territory_key"])
            .unionByName(rows(returns_row, "return_lines", ["product_key", "territory_key"]))
            .unionByName(rows(products_row, "product_lookup", ["subcategory_key"])))


def feed_lateness_profile(m: SalesModel) -> DataFrame:
    """Order-line rows by the days from their order_date to the day they landed.

    Every delivered row counts, copies and re-sends included, because each is a
    load the feed performed; rows without an order date are left out. The
    grouping key has one value per day of delay, so the aggregate is combined
    map-side and the exchange carries a few hundred partial rows per task.
    """
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return (m.raw("order_lines").where(F.col("order_date").isNotNull())
            .groupBy(late.cast("int").alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULL rows, distinct values and the rows of the most frequent
    value.

    Columns with few values are counted before the shuffle. For those with many, such a count would
    keep most of the table in memory, so their values are shuffled first, to as many tasks as they need."""
    sizes = df.agg(*(F.approx_count_distinct(c).alias(c) for c in df.columns)).first()
    many = [c for c in df.columns if sizes[c] > MANY_VALUES]

    def values(columns: Sequence[str]) -> DataFrame:
        pairs = (F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns)
        return df.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")

    def occurrences(rows: DataFrame) -> DataFrame:
        return rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    few = [c for c in df.columns if c not in many]
    parts = [occurrences(values(few))] if few else []
    if many:
        parts.append(occurrences(brought_together(values(many), "column_name", "value")))
    counted = reduce(DataFrame.unionByName, parts)
    known = F.col("value").isNotNull()
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(~known, F.col("n"))).alias("null_rows"),
        F.count_if(known).alias("distinct_values"), F.max(F.when(known, F.col("n"))).alias("top_rows"))
    columns = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
    return columns.join(found, "column_name", "left").select("table_name", "column_name", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "null_rows", "distinct_values", "top_rows")))
