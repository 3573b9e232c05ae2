"""Derived tables that several reports read: enriched lines, customer value, product mix.

Each is aggregated before it is joined, so that a join never fans out fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    DEFAULT_INCOME_CUTS, Period, in_period, income_band, line_amount, round_whole,
)
from pedalytics.sources.tables import SalesModel


def _lines_in(m: SalesModel, period: Period) -> DataFrame:
    cond = in_period("order_date", period)
    return m.sales if cond is None else m.sales.where(cond)


def enriched_sales(m: SalesModel) -> DataFrame:
    """Sales lines with price, cost, subcategory and category; unmatched lines drop out.

    A line needs a catalogue product whose subcategory is in the subcategory
    lookup. Both lookups are broadcast, so the fact side is never shuffled here.
    """
    return (m.enriched_sales()
            .withColumn("line_revenue", line_amount("order_quantity", "product_price"))
            .withColumn("line_cost", line_amount("order_quantity", "product_cost"))
            .select("order_number", "order_line_item", "order_date", "product_key",
                    "customer_key", "territory_key", "order_quantity", "subcategory_key",
                    "product_price", "product_cost", "category_key", "line_revenue", "line_cost"))


def customer_value(m: SalesModel, income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS,
                   period: Period = None) -> DataFrame:
    """Every customer with an income band, a line count and whole-currency primary revenue.

    ``lines`` counts all of the customer's sales lines (0 if none), whatever the
    product. ``primary_revenue`` sums quantity x price over primary-line lines,
    rounded half up, and is NULL when the customer bought no primary product.
    The per-customer aggregate and the customer table are both partitioned by
    customer_key, so the outer join adds no further shuffle.
    """
    lines = _lines_in(m, period).where(F.col("customer_key").isNotNull())
    priced = lines.join(m.catalogue.select("product_key", "subcategory_key", "product_price"),
                        "product_key", "left")
    primary_amount = F.when(m.is_primary(), line_amount("order_quantity", "product_price"))
    per_customer = (priced.groupBy("customer_key")
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum(primary_amount).alias("primary_amount")))
    return (m.customers.join(per_customer, "customer_key", "left")
            .select("customer_key", "annual_income",
                    income_band("annual_income", income_cuts).alias("income_band"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    round_whole("primary_amount").alias("primary_revenue")))


def customer_product_mix(m: SalesModel, period: Period = None) -> DataFrame:
    """Per buyer, primary and add-on units side by side, with the last purchase date.

    Only lines of a catalogue product with a subcategory count: primary lines
    have a primary subcategory, add-on lines any other non-NULL one. A buyer
    need not be in the customer lookup. One conditional aggregate replaces a scan
    per product line.
    """
    priced = (_lines_in(m, period)
              .where(F.col("customer_key").isNotNull())
              .join(m.catalogue.select("product_key", "subcategory_key"), "product_key", "inner")
              .where(F.col("subcategory_key").isNotNull()))
    return (priced.groupBy("customer_key")
            .agg(F.sum(F.when(m.is_primary(), F.col("order_quantity"))).cast("bigint")
                 .alias("primary_units"),
                 F.sum(F.when(m.is_addon(), F.col("order_quantity"))).cast("bigint")
                 .alias("addon_units"),
                 F.max("order_date").alias("last_order_date")))


def customer_profile(m: SalesModel, income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS,
                     period: Period = None) -> DataFrame:
    """Every customer as last recorded, with an income band and a sales line count (0 if none)."""
    kept = ["birth_date", "gender", "annual_income", "occupation"]
    latest = (m.raw("customer_lookup").groupBy("customer_key")
              .agg(F.max(F.struct("updated_at", *kept)).alias("c")).select("customer_key", "c.*"))
    lines = (_lines_in(m, period).where(F.col("customer_key").isNotNull())
             .groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines")))
    return latest.join(lines, "customer_key", "left").select(
        "customer_key", *kept, income_band("annual_income", income_cuts).alias("income_band"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
