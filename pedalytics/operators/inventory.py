"""Inventory age: how long goods sat in stock before they were ordered.

A line's stock age is the days from its stock_date to its order_date. Lines
lacking either date, a catalogue product or a known subcategory are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.measures import double_ratio
from pedalytics.sources.tables import SalesModel


def stock_to_order_days(m: SalesModel) -> DataFrame:
    """Per order year and subcategory: lines, total, mean, least and most days in stock.

    Grouping keys are a year and one of a few dozen subcategories, so the
    aggregate is combined map-side and only partial rows cross the shuffle.
    """
    subs = m.subcategories.select("subcategory_key", "subcategory_name")
    days = F.datediff("order_date", "stock_date")
    lines = (m.priced_sales()
             .where(F.col("order_date").isNotNull() & F.col("stock_date").isNotNull())
             .join(subs, "subcategory_key", "inner"))
    per = (lines.groupBy(F.year("order_date").alias("year"), "subcategory_key",
                         "subcategory_name")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(days).cast("bigint").alias("total_days"),
                F.min(days).alias("min_days"), F.max(days).alias("max_days")))
    return per.select(F.col("year").cast("int").alias("year"), "subcategory_key",
                      "subcategory_name", "lines", "total_days",
                      double_ratio("total_days", "lines").alias("mean_days"),
                      F.col("min_days").cast("int").alias("min_days"),
                      F.col("max_days").cast("int").alias("max_days"))
