"""Batch jobs that load, clean and materialise tables.

Every job takes the folder of raw tables and, optionally, a root folder for its
output; by default output goes under the session's shared folder
(``spark.checkpoint.dir``), in a folder of its own per raw-table folder. Jobs
write with mode "overwrite", so a rerun replaces its output instead of
appending, and each returns its table read back from storage, which also cuts
the lineage of later work. The two merge jobs (customer dimension and history)
merge into their own previous output for the same feed, so a replay of the
feed changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions.measures import DEFAULT_INCOME_CUTS
from pedalytics.operators import approx, dimensions, marts, products, quality, returned_goods
from pedalytics.plans.mart import stored_model
from pedalytics.sources import lookup_files
from pedalytics.sources.sinks import materialize_table, register_view, write_bucketed
from pedalytics.sources.tables import DATABASE, ORDER_LINES, SCHEMAS, brought_together, load_model
from pedalytics.sources.workspace import table_path

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]


def clean_order_lines(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean lines, quarantined rows).

    Rows with NULL order_quantity are quarantined. Of the rest, copies sharing
    (order_number, order_line_item) collapse to the copy with the earliest
    loaded_at; every column of the kept row is unchanged. Rows with NULL keys or
    dates stay, for the audits to report.
    """
    has_qty = F.col("order_quantity").isNotNull()
    quarantine = order_lines.where(~has_qty)
    others = [c for c in ORDER_LINE_COLUMNS if c not in ("order_number", "order_line_item",
                                                        "loaded_at")]
    earliest = F.min(F.struct("loaded_at", *others)).alias("_r")
    clean = (brought_together(order_lines, "order_number", "order_line_item").where(has_qty)
             .groupBy("order_number", "order_line_item").agg(earliest)
             .select("order_number", "_r.order_date", "_r.stock_date", "order_line_item",
                     "_r.product_key", "_r.customer_key", "_r.territory_key",
                     "_r.order_quantity", "_r.loaded_at"))
    return clean, quarantine


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def run_order_lines_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None
                           ) -> IngestResult:
    """Load the raw order-line feed into a clean sales table.

    Writes the clean lines partitioned by order year and month, the quarantined
    rows, and a one-row report of rows read, kept, quarantined and dropped as
    copies.
    """
    m = load_model(spark, tables_dir)
    raw = m.raw("order_lines")
    clean, quarantine = clean_order_lines(raw)
    clean = clean.withColumns({"order_year": F.year("order_date"),
                               "order_month": F.month("order_date")})
    clean_path = table_path(spark, "sales_clean", out_root, tables_dir)
    quarantine_path = table_path(spark, "sales_quarantine", out_root, tables_dir)
    stored = materialize_table(clean, clean_path, ["order_year", "order_month"])
    stored_q = materialize_table(quarantine, quarantine_path)
    counts = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_if(F.col("order_quantity").isNull()).alias("rows_quarantined"))
    kept = stored.agg(F.count(F.lit(1))).scalar()
    report = counts.select("rows_read", kept.alias("rows_kept"), "rows_quarantined",
                           (F.col("rows_read") - kept - F.col("rows_quarantined"))
                           .alias("rows_dropped_as_copies"))
    report = materialize_table(report.coalesce(1),
                               table_path(spark, "sales_ingest_report", out_root, tables_dir))
    return IngestResult(stored.select(*ORDER_LINE_COLUMNS), stored_q, report)


def ingest_order_lines(spark: SparkSession, tables_dir: str, out_root: str | None = None
                       ) -> DataFrame:
    """The clean sales table written by :func:`run_order_lines_ingest`."""
    return run_order_lines_ingest(spark, tables_dir, out_root).clean


def ingest_return_lines(spark: SparkSession, tables_dir: str, out_root: str | None = None
                        ) -> DataFrame:
    """Load every return record into a returns table partitioned by return year.

    Return records carry no identifier, so equal rows may be distinct returns;
    nothing is de-duplicated or dropped.
    """
    m = load_model(spark, tables_dir)
    df = m.raw("return_lines").withColumn("return_year", F.year("return_date"))
    stored = materialize_table(df, table_path(spark, "returns", out_root, tables_dir),
                               ["return_year"])
    return stored.select("return_date", "territory_key", "product_key", "return_quantity",
                         F.col("return_year").cast("int").alias("return_year"))


def build_enriched_sales_table(spark: SparkSession, tables_dir: str,
                               out_root: str | None = None) -> DataFrame:
    """Materialise sales lines joined to price, cost, subcategory and category,
    partitioned by order year."""
    m = load_model(spark, tables_dir)
    df = marts.enriched_sales(m).withColumn("order_year", F.year("order_date"))
    stored = materialize_table(df, table_path(spark, "enriched_sales", out_root, tables_dir),
                               ["order_year"])
    return stored.drop("order_year")


def build_category_summary_table(spark: SparkSession, tables_dir: str,
                                 out_root: str | None = None) -> DataFrame:
    """Materialise the per-category KPI summary, unsold categories included."""
    m = load_model(spark, tables_dir)
    return materialize_table(products.category_summary(m),
                             table_path(spark, "category_summary", out_root, tables_dir))


def build_customer_value_table(spark: SparkSession, tables_dir: str,
                               out_root: str | None = None,
                               income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> DataFrame:
    """Materialise every customer with income band, line count and primary revenue."""
    m = load_model(spark, tables_dir)
    return materialize_table(marts.customer_value(m, income_cuts),
                             table_path(spark, "customer_value", out_root, tables_dir))


def bucketed_sales_layout(spark: SparkSession, tables_dir: str, buckets: int = 64,
                          out_root: str | None = None, table_name: str = "sales_by_product"
                          ) -> DataFrame:
    """Lay the clean sales lines out in ``buckets`` buckets by product key, each bucket
    sorted by product key, so repeated joins on product need no shuffle."""
    m = load_model(spark, tables_dir)
    clean, _ = clean_order_lines(m.raw("order_lines"))
    return write_bucketed(clean, table_name, "product_key", buckets,
                          table_path(spark, table_name, out_root, tables_dir))


def run_table_inspection(spark: SparkSession, tables_dir: str, out_root: str | None = None
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inspect customers, sales and products; write the trimmed customer table and the
    sales table without NULL-quantity rows. The inputs stay untouched.

    Returns (audit row, customers table, sales table).
    """
    m = load_model(spark, tables_dir)
    customers = quality.drop_columns(m.raw("customer_lookup"), quality.UNUSED_CUSTOMER_COLUMNS)
    sales = quality.delete_null_rows(m.raw("order_lines"), ["order_quantity"])
    stored_c = materialize_table(customers,
                                 table_path(spark, "customers_inspected", out_root, tables_dir))
    stored_s = materialize_table(sales, table_path(spark, "sales_inspected", out_root, tables_dir))
    return quality.table_inspection_audit(m), stored_c, stored_s


def table_inspection_audit(spark: SparkSession, tables_dir: str, out_root: str | None = None
                           ) -> DataFrame:
    """The one-row inspection summary of :func:`run_table_inspection`."""
    return run_table_inspection(spark, tables_dir, out_root)[0]


def load_lookup_files(spark: SparkSession, tables_dir: str, out_root: str | None = None
                      ) -> DataFrame:
    """Exchange the category and subcategory lookups as delimited text and load them back.

    Each lookup is written as one text file in the exchange format, read back
    with a declared schema and registered as a named table; the result joins
    each subcategory to its category.
    """
    m = load_model(spark, tables_dir)
    cat_path = table_path(spark, "category_lookup_csv", out_root, tables_dir)
    sub_path = table_path(spark, "subcategory_lookup_csv", out_root, tables_dir)
    lookup_files.write_csv_table(m.raw("category_lookup"), cat_path)
    lookup_files.write_csv_table(m.raw("subcategory_lookup"), sub_path)
    cats = register_view(
        lookup_files.read_csv_table(spark, cat_path, lookup_files.CATEGORY_FILE_SCHEMA),
        "category_lookup_file")
    subs = register_view(
        lookup_files.read_csv_table(spark, sub_path, lookup_files.SUBCATEGORY_FILE_SCHEMA),
        "subcategory_lookup_file")
    return (subs.join(cats, "category_key", "inner")
            .select("subcategory_key", "subcategory_name", "category_key", "category_name"))


def _latest_version(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest version under ``root`` whose write finished, and its number (-1 if none).

    Versions are folders ``version=<n>``. Only those marked as complete count, and one that
    cannot be read raises an error instead of starting the history afresh.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    latest = max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=-1)
    return (spark.read.parquet(f"{root}/version={latest}") if latest >= 0 else None), latest


def _merge_versioned(spark: SparkSession, root: str, batch: DataFrame, merge) -> DataFrame:
    """Merge ``batch`` into the latest version under ``root`` and store the result as
    the next version, so the version being read is never overwritten."""
    current, number = _latest_version(spark, root)
    return materialize_table(merge(current, batch), f"{root}/version={number + 1}")


def upsert_customer_batches(spark: SparkSession, batches: Sequence[DataFrame], root: str
                            ) -> DataFrame:
    """Merge customer-version batches, in the given order, into the dimension at ``root``.

    After each batch the dimension holds, per customer_key, the version with the
    latest updated_at; an older version never overwrites a newer one, and a
    replayed batch changes nothing.
    """
    out = None
    for batch in batches:
        out = _merge_versioned(spark, root, batch, dimensions.upsert_latest)
    return out


def customer_dimension_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None
                              ) -> DataFrame:
    """Merge the customer lookup feed into the customer dimension (latest version per key)."""
    m = load_model(spark, tables_dir)
    return upsert_customer_batches(spark, [m.raw("customer_lookup")],
                                   table_path(spark, "customer_dimension", out_root, tables_dir))


def merge_customer_history_batches(spark: SparkSession, batches: Sequence[DataFrame], root: str
                                   ) -> DataFrame:
    """Merge customer-version batches into the versioned history at ``root``."""
    out = None
    for batch in batches:
        out = _merge_versioned(spark, root, batch, dimensions.merge_history)
    return out


def customer_dimension_history(spark: SparkSession, tables_dir: str,
                               out_root: str | None = None) -> DataFrame:
    """Merge the customer lookup feed into the customer history (one row per version
    with its validity interval)."""
    m = load_model(spark, tables_dir)
    root = table_path(spark, "customer_history", out_root, tables_dir)
    return merge_customer_history_batches(spark, [m.raw("customer_lookup")], root)


def sales_returns_cube(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store sales and returns by year, country and category with every subtotal, for dashboards."""
    return materialize_table(returned_goods.sales_returns_cube(stored_model(spark, tables_dir)),
                             table_path(spark, "sales_returns_cube", out_root, tables_dir))


def store_buyer_sketches(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store a summary of each month's and category's buyers, from which any period can be answered."""
    return materialize_table(approx.buyer_sketches(stored_model(spark, tables_dir)),
                             table_path(spark, "buyer_sketches", out_root, tables_dir))


def buyers_in_any_period(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Distinct buyers per category for every range of months, from the stored summaries."""
    return approx.buyers_in_periods(store_buyer_sketches(spark, tables_dir, out_root))


def store_database(spark: SparkSession, tables_dir: str, database: str, out_root: str | None = None) -> str:
    """Store the seven raw tables unchanged in the catalog database ``database``, replacing those of an
    earlier run. Returns the source under which every report can read them."""
    if tables_dir == DATABASE + database:
        raise ValueError("a database cannot be stored in itself")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    m = load_model(spark, tables_dir)
    for name in SCHEMAS:
        path = table_path(spark, f"databases/{database}/{name}", out_root)
        m.raw(name).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.{name}")
    return DATABASE + database


def profile_sales_database(spark: SparkSession, tables_dir: str, database: str = "sales_raw",
                           out_root: str | None = None) -> DataFrame:
    """Store the raw tables in ``database`` and profile every column there, as one row each."""
    stored = load_model(spark, store_database(spark, tables_dir, database, out_root))
    profiles = [quality.column_profile(stored.raw(name), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)
