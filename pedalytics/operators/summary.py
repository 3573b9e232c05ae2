"""Headline figures computed over the reports: extreme months, segment sizes, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    Period, double_ratio, exact_ratio, in_period, period_bounds,
)
from pedalytics.operators.addons import category_sell_through
from pedalytics.operators.products import category_summary
from pedalytics.operators.trends import monthly_revenue
from pedalytics.sources.tables import SalesModel


def revenue_extreme_months(m: SalesModel) -> DataFrame:
    """The best and the worst month by revenue; among equal revenues the earliest wins."""
    months = monthly_revenue(m).where(F.col("revenue").isNotNull())
    best = (months.orderBy(F.col("revenue").desc(), "year", "month").limit(1)
            .select(F.lit("best").alias("extreme"), "year", "month", "revenue"))
    worst = (months.orderBy(F.col("revenue").asc(), "year", "month").limit(1)
             .select(F.lit("worst").alias("extreme"), "year", "month", "revenue"))
    return best.unionByName(worst)


def customer_segment_sizes(m: SalesModel, period: Period = None) -> DataFrame:
    """Head counts of the rule-based segments, from one pass over the sales lines.

    primary_only: known customers with primary and no add-on lines; bulk_addon:
    more than 20 add-on units and no primary; churn_risk: bulk_addon idle more
    than 60 days before the anchor date; cross_sell: at least 1 primary and 10
    add-on units; loyal: more than 2 primary units, last purchase under 100 days
    before the anchor and a first-to-last span over 300 days (all time). The
    period applies to every segment but loyal.
    """
    cond = in_period("order_date", period)
    in_p = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    lines = (m.sales.where(F.col("customer_key").isNotNull())
             .join(m.catalogue.select("product_key", "subcategory_key"), "product_key", "inner"))
    primary, addon = m.is_primary(), m.is_addon()
    dated_primary = primary & F.col("order_date").isNotNull()
    per = (lines.groupBy("customer_key")
           .agg(F.sum(F.when(in_p & primary, F.col("order_quantity"))).alias("p_units"),
                F.sum(F.when(in_p & addon, F.col("order_quantity"))).alias("a_units"),
                F.max(F.when(in_p & (primary | addon), F.col("order_date"))).alias("last"),
                F.sum(F.when(dated_primary, F.col("order_quantity"))).alias("l_units"),
                F.min(F.when(dated_primary, F.col("order_date"))).alias("l_first"),
                F.max(F.when(dated_primary, F.col("order_date"))).alias("l_last")))
    known = m.customers.select("customer_key", F.lit(True).alias("known"))
    per = per.join(known, "customer_key", "left")
    anchor_all = m.anchor_date()
    _, end = period_bounds(period)
    anchor = anchor_all if end is None else F.least(anchor_all, F.lit(end))
    bulk = (F.col("a_units") > 20) & F.col("p_units").isNull()
    counts = per.agg(
        F.count_if(F.col("known").isNotNull() & F.col("p_units").isNotNull()
                   & F.col("a_units").isNull()).alias("primary_only"),
        F.count_if(bulk).alias("bulk_addon"),
        F.count_if(bulk & (F.datediff(anchor, F.col("last")) > 60)).alias("churn_risk"),
        F.count_if((F.col("p_units") >= 1) & (F.col("a_units") >= 10)).alias("cross_sell"),
        F.count_if((F.col("l_units") > 2) & (F.datediff(anchor_all, F.col("l_last")) < 100)
                   & (F.datediff(F.col("l_last"), F.col("l_first")) > 300)).alias("loyal"))
    return counts.unpivot([], ["primary_only", "bulk_addon", "churn_risk", "cross_sell", "loyal"],
                          "segment", "customers")


def category_revenue_share(m: SalesModel) -> DataFrame:
    """Each category's rounded revenue as a percentage of all categories' revenue."""
    summary = category_summary(m).select("category_name", "revenue")
    total = F.sum("revenue").over(Window.partitionBy())
    return summary.withColumn("share_pct", double_ratio("revenue", total, 100.0))


def unsold_share_by_category(m: SalesModel, period: Period = None) -> DataFrame:
    """Unsold add-on products as a percentage of those listed, per category."""
    return category_sell_through(m, period).select(
        "category_name", exact_ratio("unsold", "products", 4, percent=True).alias("unsold_pct"))
