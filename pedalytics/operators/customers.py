"""Customer reports: income, acquisition, inactivity, rule-based segments and rankings.

Every per-customer measure is one aggregate keyed by customer_key; segments
are filters over it. Recency is measured from the anchor date (the latest order
date in the data, capped at the end of the period), passed as a scalar
subquery so that it stays inside the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    DEFAULT_INCOME_CUTS, Period, double_ratio, exact_ratio, in_period, in_year,
    income_band, line_amount, money_sum, period_bounds, round_whole,
)
from pedalytics.operators.marts import customer_product_mix, customer_value
from pedalytics.sources.tables import SalesModel


def income_range(m: SalesModel) -> DataFrame:
    """Largest and smallest annual income over the latest customer versions."""
    return m.customers.agg(F.max("annual_income").alias("max_income"),
                           F.min("annual_income").alias("min_income"))


def income_distribution(m: SalesModel) -> DataFrame:
    """Customers per distinct annual income; NULL income is one group."""
    return (m.customers.groupBy("annual_income")
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_count(m: SalesModel) -> DataFrame:
    """Rows with a customer key (repeats counted) and distinct customer keys."""
    return m.raw("customer_lookup").agg(
        F.count("customer_key").alias("customers"),
        F.count_distinct("customer_key").alias("distinct_customers"))


def first_purchases(m: SalesModel) -> DataFrame:
    """Each buyer's earliest order date; undated lines and NULL keys are ignored."""
    return (m.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_key").agg(F.min("order_date").alias("first_order_date")))


def new_customers_by_year(m: SalesModel) -> DataFrame:
    """Buyers counted by the calendar year of their first purchase."""
    return (first_purchases(m)
            .groupBy(F.year("first_order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def revenue_by_income_band(m: SalesModel, income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS
                           ) -> DataFrame:
    """Buyers per income band and their rounded primary revenue per buyer.

    The sum of rounded primary revenue (NULL skipped) is divided by every buyer
    in the band, including those who bought no primary product.
    """
    buyers = customer_value(m, income_cuts).where(F.col("lines") != 0)
    return (buyers.groupBy("income_band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("primary_revenue").alias("revenue"))
            .select("income_band", "customers",
                    double_ratio("revenue", "customers").alias("revenue_per_customer")))


def inactive_customer_share(m: SalesModel, period: Period = None) -> DataFrame:
    """Percentage of customers with no sales line in the period, to four places."""
    cond = in_period("order_date", period)
    lines = m.sales if cond is None else m.sales.where(cond)
    buyers = (lines.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(F.lit(True).alias("bought")))
    return (m.customers.join(buyers, "customer_key", "left")
            .agg(F.count_if(F.col("bought").isNull()).alias("inactive"),
                 F.count(F.lit(1)).alias("customers"))
            .select(exact_ratio("inactive", "customers", 4, percent=True).alias("inactive_pct")))


def _line_flags(m: SalesModel, period: Period) -> DataFrame:
    cond = in_period("order_date", period)
    lines = m.sales if cond is None else m.sales.where(cond)
    return (lines.where(F.col("customer_key").isNotNull())
            .join(m.catalogue.select("product_key", "subcategory_key"), "product_key", "inner")
            .groupBy("customer_key")
            .agg(F.max(m.is_primary()).alias("has_primary"),
                 F.max(m.is_addon()).alias("has_addon")))


def primary_only_customers(m: SalesModel, period: Period = None) -> DataFrame:
    """Known customers with a primary-line line and no add-on line in the period."""
    flags = _line_flags(m, period).where(
        F.col("has_primary") & ~F.coalesce(F.col("has_addon"), F.lit(False)))
    return flags.join(m.customers, "customer_key", "left_semi").select("customer_key")


def rank_within(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Rows whose rank by ``value`` (descending, NULL last) within ``group`` is at most k.

    Ties share a rank, so a group may return more than k rows. Spark limits each
    group to its top ranks before the shuffle, so the exchange stays small even
    when one group holds most rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    return (df.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k))


def top_customers_by_country(m: SalesModel, k: int = 3) -> DataFrame:
    """Top customers by whole-currency revenue within each country, keeping ties.

    A line's country is that of its own territory, not the buyer's home.
    """
    terr = m.territories.select("territory_key", "country")
    per = (m.priced_sales().where(F.col("customer_key").isNotNull())
           .join(terr, "territory_key", "inner")
           .groupBy("customer_key", "country")
           .agg(round_whole(money_sum(line_amount("order_quantity", "product_price")))
                .alias("revenue")))
    return rank_within(per, "country", "revenue", k).select(
        "customer_key", "country", "revenue", F.col("rank").cast("int").alias("rank"))


def anchor_date(m: SalesModel, period: Period = None) -> Column:
    """Latest order date over all lines, no later than the end of ``period``."""
    anchor = m.anchor_date()
    _, end = period_bounds(period)
    return anchor if end is None else F.least(anchor, F.lit(end))


def bulk_addon_customers(m: SalesModel, units_over: int = 20, period: Period = None
                         ) -> DataFrame:
    """Buyers with more than ``units_over`` add-on units and no primary purchase."""
    return (customer_product_mix(m, period)
            .where((F.col("addon_units") > units_over) & F.col("primary_units").isNull()))


def bulk_addon_customer_count(m: SalesModel, units_over: int = 20, period: Period = None
                              ) -> DataFrame:
    """Number of bulk add-on buyers who never bought the primary line."""
    return bulk_addon_customers(m, units_over, period).agg(
        F.count(F.lit(1)).alias("customers"))


def churn_risk_customers(m: SalesModel, units_over: int = 20, idle_days: int = 60,
                         period: Period = None) -> DataFrame:
    """Bulk add-on buyers idle for more than ``idle_days`` days before the anchor date."""
    idle = F.datediff(anchor_date(m, period), F.col("last_order_date"))
    return (bulk_addon_customers(m, units_over, period)
            .withColumn("days_idle", idle.cast("int"))
            .where(F.col("days_idle") > idle_days)
            .select("customer_key", "addon_units", "days_idle"))


def cross_sell_customers(m: SalesModel, min_primary: int = 1, min_addon: int = 10,
                         period: Period = None) -> DataFrame:
    """Buyers of at least ``min_primary`` primary and ``min_addon`` add-on units, in any order."""
    since = F.datediff(anchor_date(m, period), F.col("last_order_date")).cast("int")
    return (customer_product_mix(m, period)
            .where((F.col("primary_units") >= min_primary) & (F.col("addon_units") >= min_addon))
            .select("customer_key", "addon_units", "last_order_date",
                    since.alias("days_since_last")))


def primary_purchase_history(m: SalesModel) -> DataFrame:
    """Per customer over dated primary lines: units, first and last order date."""
    return (m.priced_sales()
            .where(m.is_primary() & F.col("customer_key").isNotNull()
                   & F.col("order_date").isNotNull())
            .groupBy("customer_key")
            .agg(F.sum("order_quantity").cast("bigint").alias("units"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def loyal_customers(m: SalesModel, units_over: int = 2, recent_days: int = 100,
                    span_days: int = 300) -> DataFrame:
    """Primary-line buyers with repeated, recent and long-standing purchases."""
    since = F.datediff(m.anchor_date(), F.col("last_order_date")).cast("int")
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date")).cast("int")
    return (primary_purchase_history(m)
            .withColumns({"days_since_last": since, "span_days": span})
            .where((F.col("units") > units_over) & (F.col("days_since_last") < recent_days)
                   & (F.col("span_days") > span_days))
            .select("customer_key", "units", "first_order_date", "days_since_last", "span_days"))


def same_day_purchase_sequence(m: SalesModel, repeats_only: bool = False) -> DataFrame:
    """Numbers each customer's primary-line lines within a day, smallest quantity first.

    Ties are broken by order number and line item so that numbering is stable.
    NULL customers and NULL dates form their own groups. With ``repeats_only``
    only customer-days with two or more lines are returned.
    """
    key = ["customer_key", "order_date"]
    w = Window.partitionBy(*key).orderBy("order_quantity", "order_number", "order_line_item")
    df = (m.priced_sales().where(m.is_primary())
          .select("order_number", "order_line_item", "customer_key", "order_date",
                  "order_quantity")
          .withColumn("sequence", F.row_number().over(w).cast("int")))
    if repeats_only:
        df = (df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
              .where(F.col("_n") >= 2).drop("_n"))
    return df


def new_customers_by_income_band(m: SalesModel, year: int = 2022,
                                 income_cuts: Sequence[float] = DEFAULT_INCOME_CUTS
                                 ) -> DataFrame:
    """Per income band, known customers whose first dated purchase falls in ``year``."""
    new = first_purchases(m).where(in_year("first_order_date", year))
    return (m.customers.join(new, "customer_key", "inner")
            .groupBy(income_band("annual_income", income_cuts).alias("income_band"))
            .agg(F.count(F.lit(1)).alias("new_customers")))
