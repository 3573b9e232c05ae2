"""Revenue against the year before, and by what customers earned when they bought."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    DEFAULT_INCOME_CUTS, MONEY, double_ratio, income_band, line_amount,
)
from pedalytics.sources.tables import SalesModel


def like_for_like_growth(m: SalesModel, months: int = 12) -> DataFrame:
    """Revenue per country and subcategory in the last ``months`` calendar months and in the same
    months a year earlier. Groups that sold in only one of the two periods have a row as well."""
    if not 1 <= months <= 12:
        raise ValueError("months must lie between 1 and 12")
    after = F.add_months(F.trunc(m.anchor_date(), "month"), 1)
    date = F.col("order_date")

    def within(end: F.Column) -> F.Column:
        return (date >= F.add_months(end, -months)) & (date < end)

    current, previous = within(after), within(F.add_months(after, -12))
    amount = line_amount("order_quantity", "product_price")

    def revenue(period: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(period, amount)), F.lit(0)).cast(MONEY)

    return (m.sales.where(current | previous).join(m.catalogue, "product_key")
            .join(m.subcategories.select("subcategory_key"), "subcategory_key")
            .join(m.territories.select("territory_key", "country"), "territory_key")
            .groupBy("country", "subcategory_key").agg(revenue(current).alias("revenue"), revenue(previous).alias("previous_revenue"))
            .withColumn("growth_pct", double_ratio(F.col("revenue") - F.col("previous_revenue"), "previous_revenue", 100.0)))


def revenue_by_income_at_purchase(m: SalesModel, cuts: Sequence[float] = DEFAULT_INCOME_CUTS) -> DataFrame:
    """Cycle revenue per buyer, by the income that the customer had on the day of each purchase.

    A customer's few versions travel as one sorted list, so sales meet them in a plain join on the
    customer and look up the version in force; dates are never joined."""
    version = F.struct("updated_at", "annual_income")
    versions = (m.raw("customer_lookup").where("customer_key is not null").groupBy("customer_key")
                .agg(F.sort_array(F.collect_set(version)).alias("versions")))
    in_force = F.filter("versions", lambda v: F.to_date(v["updated_at"]) <= F.col("order_date"))
    chosen = F.coalesce(F.try_element_at(in_force, F.lit(-1)), F.col("versions")[0])
    cycles = m.catalogue.where(m.is_primary()).select("product_key", "product_price")
    spent = line_amount("order_quantity", "product_price")
    return (m.sales.where("order_date is not null").join(cycles, "product_key", "left").join(versions, "customer_key")
            .groupBy(income_band(chosen["annual_income"], cuts).alias("income_band"), "customer_key")
            .agg(F.sum(spent).alias("spent"))
            .groupBy("income_band").agg(F.count(F.lit(1)).alias("customers"),
                                        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("revenue"))
            .withColumn("revenue_per_customer", double_ratio("revenue", "customers")))
