"""Declared schemas of the raw feeds, and the :class:`SalesModel` bundle.

Every table is read with its declared schema, never an inferred one. The model
also holds the cleaning rules that every report shares, so that each rule is
written once:

- sales lines: one row per (order_number, order_line_item), without NULL
  order_quantity; of the copies of a line, the one loaded first is kept;
- catalogue: one row per product_key, the row with the larger product_price
  (a NULL price loses);
- customers: one row per customer_key, the version with the latest
  ``updated_at``.

Small lookups are broadcast only after their size has been checked against a
row bound; above it, joins fall back to shuffle joins chosen by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("stock_date", T.DateType()),
    T.StructField("order_line_item", T.IntegerType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("territory_key", T.IntegerType()),
    T.StructField("order_quantity", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RETURN_LINES = T.StructType([
    T.StructField("return_date", T.DateType()),
    T.StructField("territory_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("return_quantity", T.IntegerType()),
])

CUSTOMER_LOOKUP = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("annual_income", T.DecimalType(12, 2)),
    T.StructField("total_children", T.IntegerType()),
    T.StructField("education_level", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("home_owner", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_LOOKUP = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("subcategory_key", T.IntegerType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_color", T.StringType()),
    T.StructField("product_size", T.StringType()),
    T.StructField("product_style", T.StringType()),
    T.StructField("product_cost", T.DecimalType(12, 4)),
    T.StructField("product_price", T.DecimalType(12, 4)),
])

SUBCATEGORY_LOOKUP = T.StructType([
    T.StructField("subcategory_key", T.IntegerType()),
    T.StructField("subcategory_name", T.StringType()),
    T.StructField("category_key", T.IntegerType()),
])

CATEGORY_LOOKUP = T.StructType([
    T.StructField("category_key", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

TERRITORY_LOOKUP = T.StructType([
    T.StructField("territory_key", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "return_lines": RETURN_LINES,
    "customer_lookup": CUSTOMER_LOOKUP,
    "product_lookup": PRODUCT_LOOKUP,
    "subcategory_lookup": SUBCATEGORY_LOOKUP,
    "category_lookup": CATEGORY_LOOKUP,
    "territory_lookup": TERRITORY_LOOKUP,
}

# Subcategory keys of the primary product line (complete cycles); every other
# known subcategory belongs to the add-on line (components, apparel, gear).
PRIMARY_SUBCATEGORIES = (1, 2, 3)

# Largest row count of a lookup that is still broadcast to every task.
BROADCAST_MAX_ROWS = 100_000

# Rows that one task sorts or groups in memory, on average.
ROWS_PER_TASK = 500_000


#: Marks a source of raw tables as a catalog database instead of a folder.
DATABASE = "database:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema: ``<tables_dir>/<name>.parquet``, or the table
    ``name`` of a catalog database if ``tables_dir`` is ``database:<its name>``."""
    if tables_dir.startswith(DATABASE):
        return spark.table(f"`{tables_dir.removeprefix(DATABASE)}`.{name}").select(
            *(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields))
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if ``df`` holds at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def brought_together(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one task.

    The number of tasks follows the number of rows, so a task's sort or hash map stays in memory
    however large the table is. Near-unique keys gain nothing from an aggregate before the shuffle."""
    return df.repartition(8 + df.count() // ROWS_PER_TASK, *keys)


@dataclass
class SalesModel:
    """The seven tables of the retail snowflake schema and the shared cleaning rules."""

    spark: SparkSession
    tables_dir: str
    primary_subcategories: tuple[int, ...] = PRIMARY_SUBCATEGORIES
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    #: Gives a stored clean table by its name; without it they are made from the raw feeds.
    stored: Callable[[str], DataFrame] | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    # raw feeds -------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _lookup(self, name: str, stored: str) -> DataFrame:
        """A table that needs no cleaning: as stored, or else the raw one."""
        return self.raw(name) if self.stored is None else self.stored(stored).select(*SCHEMAS[name].names)

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A lookup (or a relation derived from it) hinted for broadcast if the raw table is small.

        The model remembers the answer, so it holds for one report and is fresh for the next."""
        out = self.raw(name) if df is None else df
        if ("small", name) not in self._cache:
            self._cache["small", name] = fits_broadcast(self.raw(name), self.broadcast_max_rows)
        return F.broadcast(out) if self._cache["small", name] else out

    # cleaned relations -------------------------------------------------------
    @property
    def sales(self) -> DataFrame:
        """Clean sales lines: one row per (order_number, order_line_item), no NULL quantity.

        Of the copies of a line, the one loaded first (earliest ``loaded_at``)
        is kept; each column is taken with ``min_by``, so columns a report does
        not read are pruned before the shuffle. Line keys are nearly unique (a
        few percent of rows are copies), so a map-side partial aggregate would
        build a hash map as large as its input and save almost no shuffle; the
        rows are hash-partitioned by the key first and de-duplicated after the
        exchange, in parallel.
        """
        if "sales" not in self._cache and self.stored is not None:
            self._cache["sales"] = self.stored("sales").select(
                "order_number", "order_line_item", "order_date", "stock_date", "product_key",
                "customer_key", "territory_key", "order_quantity")
        if "sales" not in self._cache:
            first = {c: F.min_by(c, "loaded_at").alias(c)
                     for c in ("order_date", "stock_date", "product_key", "customer_key",
                               "territory_key", "order_quantity")}
            lines = (brought_together(self.raw("order_lines"), "order_number", "order_line_item")
                     .where(F.col("order_quantity").isNotNull())
                     .groupBy("order_number", "order_line_item")
                     .agg(*first.values()))
            self._cache["sales"] = lines
        return self._cache["sales"]

    @property
    def returns(self) -> DataFrame:
        """Every return record; returns carry no identifier, so repeats are real."""
        return self._lookup("return_lines", "returns")

    @property
    def catalogue(self) -> DataFrame:
        """One row per product_key: the row with the larger price (NULL loses).

        Ties between differing rows are broken by the smaller subcategory_key and
        then the larger cost, so the choice is deterministic.
        """
        if "catalogue" not in self._cache and self.stored is not None:
            products = self.stored("products").where(F.col("product_key").isNotNull())
            self._cache["catalogue"] = self.small("product_lookup", products.select(
                "product_key", "subcategory_key", "product_price", "product_cost"))
        if "catalogue" not in self._cache:
            smaller = (-F.col("subcategory_key")).alias("smaller")
            best = F.max(F.struct("product_price", smaller, "product_cost", "subcategory_key")).alias("b")
            cat = (self.raw("product_lookup")
                   .where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(best)
                   .select("product_key", "b.subcategory_key", "b.product_price", "b.product_cost"))
            self._cache["catalogue"] = self.small("product_lookup", cat)
        return self._cache["catalogue"]

    @property
    def subcategories(self) -> DataFrame:
        return self.small("subcategory_lookup", self._lookup("subcategory_lookup", "subcategories"))

    @property
    def categories(self) -> DataFrame:
        return self.small("category_lookup", self._lookup("category_lookup", "categories"))

    @property
    def territories(self) -> DataFrame:
        return self.small("territory_lookup", self._lookup("territory_lookup", "territories"))

    @property
    def customers(self) -> DataFrame:
        """One row per customer_key with the annual income of its latest version.

        Keys are nearly unique, so rows are partitioned by key before the
        aggregate rather than pre-aggregated map-side.
        """
        if "customers" not in self._cache and self.stored is not None:
            self._cache["customers"] = (self.stored("customers").where(F.col("customer_key").isNotNull())
                                        .select("customer_key", "annual_income"))
        if "customers" not in self._cache:
            self._cache["customers"] = (
                brought_together(self.raw("customer_lookup"), "customer_key")
                .where(F.col("customer_key").isNotNull())
                .groupBy("customer_key")
                .agg(F.max_by("annual_income", "updated_at").alias("annual_income")))
        return self._cache["customers"]

    # line predicates ----------------------------------------------------------
    def is_primary(self, subcategory: str = "subcategory_key"):
        return F.col(subcategory).isin(*self.primary_subcategories)

    def is_addon(self, subcategory: str = "subcategory_key"):
        c = F.col(subcategory)
        return c.isNotNull() & ~c.isin(*self.primary_subcategories)

    # joined relations ------------------------------------------------------------
    def priced_sales(self) -> DataFrame:
        """Sales lines whose product is in the catalogue, with price, cost and subcategory."""
        return self.sales.join(self.catalogue, "product_key", "inner")

    def enriched_sales(self) -> DataFrame:
        """Priced lines whose subcategory is known, with the category key."""
        sub = self.subcategories.select("subcategory_key", "category_key")
        return self.priced_sales().join(sub, "subcategory_key", "inner")

    def anchor_date(self):
        """Latest order date over all sales lines, as a scalar subquery Column."""
        return self.sales.agg(F.max("order_date")).scalar()


def load_model(spark: SparkSession, tables_dir: str, **options) -> SalesModel:
    """Bundle the raw tables found in ``tables_dir`` (one Parquet file per table)."""
    return SalesModel(spark, tables_dir, **options)
