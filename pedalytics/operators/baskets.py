"""Order baskets: how many lines and units an order holds, and whether it has a cycle.

An order is the set of clean sales lines sharing an order_number. Its year is
that of its earliest dated line; orders without a dated line are left out. An
order holds the primary line if any of its products is a catalogue product of
a primary subcategory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.sources.tables import SalesModel


def order_baskets(m: SalesModel) -> DataFrame:
    """One row per dated order: year, basket_lines, units, has_primary.

    The aggregate by order_number is combined map-side before its shuffle, so
    even an order with a very large share of the lines costs one partial row per
    task; the catalogue is a checked broadcast.
    """
    lines = m.sales.join(m.catalogue.select("product_key", "subcategory_key"), "product_key",
                         "left")
    return (lines.groupBy("order_number")
            .agg(F.min("order_date").alias("first_date"),
                 F.count(F.lit(1)).alias("basket_lines"),
                 F.sum("order_quantity").alias("units"),
                 F.max(F.coalesce(m.is_primary(), F.lit(False))).alias("has_primary"))
            .where(F.col("first_date").isNotNull())
            .select(F.year("first_date").alias("year"), "basket_lines",
                    F.col("units").cast("bigint").alias("units"), "has_primary"))


def order_basket_size(m: SalesModel) -> DataFrame:
    """Orders and units per year, basket size in lines, and whether the order has a cycle."""
    return (order_baskets(m)
            .groupBy("year", "basket_lines", "has_primary")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"))
            .select(F.col("year").cast("int").alias("year"),
                    F.col("basket_lines").cast("bigint").alias("basket_lines"),
                    "has_primary", "orders", "units"))
