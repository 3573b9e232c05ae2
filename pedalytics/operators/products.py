"""Category and primary-line product reports: summaries, velocity, rankings, life cycles.

Per-product facts (first and last sale, units) are aggregates keyed by
product_key; they hold at most one row per catalogue product, so joining them
back to lines broadcasts a relation bounded by the (size-checked) catalogue.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    double_ratio, exact_ratio, in_period, in_year, line_amount, markup_pct, markup_whole,
    money_sum, round_whole, Period,
)
from pedalytics.operators.customers import rank_within
from pedalytics.sources.tables import SalesModel


def _revenue_cost():
    return (money_sum(line_amount("order_quantity", "product_price")).alias("revenue"),
            money_sum(line_amount("order_quantity", "product_cost")).alias("cost"))


def category_summary(m: SalesModel) -> DataFrame:
    """Lines, units, rounded revenue and markup for every category, sold or not.

    An unsold category has 0 lines and NULL elsewhere. Lines are aggregated per
    category before the outer join to the category lookup.
    """
    per = (m.enriched_sales().groupBy("category_key")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("order_quantity").cast("bigint").alias("units"), *_revenue_cost()))
    return (per.join(m.categories, "category_key", "right")
            .select("category_name",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    "units", round_whole("revenue").alias("revenue"),
                    markup_whole("revenue", "cost").alias("markup_pct")))


def _primary_enriched(m: SalesModel) -> DataFrame:
    names = m.subcategories.select("subcategory_key", "subcategory_name")
    return (m.enriched_sales().where(m.is_primary())
            .join(names, "subcategory_key", "inner"))


def primary_subcategory_by_year(m: SalesModel) -> DataFrame:
    """Per primary subcategory and year: products, mean line price, units, revenue,
    units per active month (exact to four places) and markup."""
    df = _primary_enriched(m).where(F.col("order_date").isNotNull())
    agg = (df.groupBy("subcategory_name", F.year("order_date").alias("year"))
           .agg(F.count_distinct("product_key").alias("products"),
                F.sum("product_price").alias("price_sum"),
                F.count("product_price").alias("price_n"),
                F.sum("order_quantity").cast("bigint").alias("units"),
                F.count_distinct(F.month("order_date")).alias("months"),
                *_revenue_cost()))
    return agg.select("subcategory_name", "year", "products",
                      double_ratio("price_sum", "price_n").alias("avg_price"), "units",
                      round_whole("revenue").alias("revenue"),
                      exact_ratio("units", "months").alias("units_per_month"),
                      markup_whole("revenue", "cost").alias("markup_pct"))


def primary_subcategory_summary(m: SalesModel) -> DataFrame:
    """All-time form of the yearly subcategory report, with units per active day."""
    agg = (_primary_enriched(m).groupBy("subcategory_name")
           .agg(F.count_distinct("product_key").alias("products"),
                F.sum("order_quantity").cast("bigint").alias("units"),
                F.count_distinct("order_date").alias("days"), *_revenue_cost()))
    return agg.select("subcategory_name", "products", "units",
                      round_whole("revenue").alias("revenue"),
                      exact_ratio("units", "days").alias("units_per_day"),
                      markup_whole("revenue", "cost").alias("markup_pct"))


def unsold_products(m: SalesModel, line: str = "primary", period: Period = None) -> DataFrame:
    """Catalogue products of a line with no sales line in the period.

    An anti join, so a NULL product key on a line never empties the result. Lines are
    first reduced to one row per product, so a product with many lines costs no more.
    """
    if line not in ("primary", "addon"):
        raise ValueError("line must be 'primary' or 'addon'")
    listed = m.catalogue.where(m.is_primary() if line == "primary" else m.is_addon())
    cond = in_period("order_date", period)
    lines = m.sales if cond is None else m.sales.where(cond)
    sold = lines.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return (listed.join(sold, "product_key", "left_anti")
            .select("product_key", "subcategory_key", "product_price"))


def primary_revenue_per_line_by_year(m: SalesModel) -> DataFrame:
    """Yearly primary revenue (rounded), lines, products, revenue per line and markup."""
    df = _primary_enriched(m).where(F.col("order_date").isNotNull())
    agg = (df.groupBy(F.year("order_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_distinct("product_key").alias("products"), *_revenue_cost()))
    return (agg.withColumn("revenue_rounded", round_whole("revenue"))
            .select("year", F.col("revenue_rounded").alias("revenue"), "lines", "products",
                    double_ratio("revenue_rounded", "lines").alias("revenue_per_line"),
                    markup_pct("revenue", "cost").alias("markup_pct")))


def yoy_velocity(m: SalesModel, price_filter) -> DataFrame:
    """Units per active month for primary products passing ``price_filter``, per
    subcategory and year, with the change on the nearest earlier year present.

    Both ratios are rounded to four places before they are subtracted.
    """
    df = (_primary_enriched(m)
          .where(price_filter(F.col("product_price")) & F.col("order_date").isNotNull()))
    agg = (df.groupBy("subcategory_name", F.year("order_date").alias("year"))
           .agg(F.sum("order_quantity").cast("bigint").alias("units"),
                F.count_distinct(F.month("order_date")).alias("months"))
           .withColumn("units_per_month", exact_ratio("units", "months")))
    w = Window.partitionBy("subcategory_name").orderBy("year")
    return (agg.withColumn("previous", F.lag("units_per_month").over(w))
            .withColumn("yoy_change",
                        (F.col("units_per_month") - F.col("previous")).cast("decimal(18,4)"))
            .select("subcategory_name", "year", "units", "units_per_month", "previous",
                    "yoy_change"))


def yoy_velocity_low_price(m: SalesModel, below: float = 1500) -> DataFrame:
    """Year-on-year velocity of primary products priced below ``below``."""
    return yoy_velocity(m, lambda p: p < F.lit(Decimal(str(below))))


def yoy_velocity_high_price(m: SalesModel, above: float = 2000) -> DataFrame:
    """Year-on-year velocity of primary products priced above ``above``."""
    return yoy_velocity(m, lambda p: p > F.lit(Decimal(str(above))))


def top_products_by_country(m: SalesModel, k: int = 3) -> DataFrame:
    """Top primary products by whole-currency revenue within each country, keeping ties."""
    terr = m.territories.select("territory_key", "country")
    per = (m.priced_sales().where(m.is_primary())
           .join(terr, "territory_key", "inner")
           .groupBy("product_key", "country")
           .agg(round_whole(money_sum(line_amount("order_quantity", "product_price")))
                .alias("revenue")))
    return rank_within(per, "country", "revenue", k).select(
        "product_key", "country", "revenue", F.col("rank").cast("int").alias("rank"))


def top_products_in_period(m: SalesModel, period: Period = ("2022-01-01", "2022-06-30"),
                           k: int = 10) -> DataFrame:
    """The ``k`` primary products with most units in the period; ties go to the smaller key."""
    cond = in_period("order_date", period)
    df = m.priced_sales().where(m.is_primary())
    if cond is not None:
        df = df.where(cond)
    return (df.groupBy("product_key", "subcategory_key", "product_price")
            .agg(F.sum("order_quantity").cast("bigint").alias("units"))
            .orderBy(F.col("units").desc_nulls_last(), F.col("product_key").asc())
            .limit(k))


def _primary_product_years(m: SalesModel) -> DataFrame:
    """Per primary catalogue product with dated lines: first and last sale year and units."""
    dated = m.priced_sales().where(m.is_primary() & F.col("order_date").isNotNull())
    return (dated.groupBy("product_key")
            .agg(F.min(F.year("order_date")).alias("first_year"),
                 F.max(F.year("order_date")).alias("last_year"),
                 F.sum("order_quantity").cast("bigint").alias("units")))


def lapsed_products(m: SalesModel, year: int = 2020) -> DataFrame:
    """Primary products sold in ``year`` and never after it, by that year's units."""
    dated = m.priced_sales().where(m.is_primary() & F.col("order_date").isNotNull())
    in_y = in_year("order_date", year)
    per = (dated.groupBy("product_key", "subcategory_key", "product_price")
           .agg(F.sum(F.when(in_y, F.col("order_quantity"))).cast("bigint").alias("units"),
                F.count_if(in_y).alias("lines_in_year"),
                F.count_if(F.col("order_date") > F.lit(f"{year}-12-31").cast("date"))
                .alias("later_lines")))
    return (per.where((F.col("lines_in_year") > 0) & (F.col("later_lines") == 0))
            .select("product_key", "subcategory_key", "product_price", "units"))


def old_vs_new_products(m: SalesModel, launch_year: int = 2020,
                        period: Period = ("2021-07-01", "2022-06-30")) -> DataFrame:
    """Compares primary products first sold in ``launch_year`` ('old') with later ones
    ('new') over the period; the label uses all history."""
    first = (m.priced_sales().where(m.is_primary() & F.col("order_date").isNotNull())
             .groupBy("product_key").agg(F.min("order_date").alias("first_date")))
    label = (first.select("product_key",
                          F.when(F.year("first_date") == launch_year, F.lit("old"))
                          .otherwise(F.lit("new")).alias("product_type")))
    label = m.small("product_lookup", label)
    cond = in_period("order_date", period)
    df = m.enriched_sales().where(m.is_primary())
    if cond is not None:
        df = df.where(cond)
    df = df.join(label, "product_key", "left").fillna({"product_type": "new"})
    return (df.groupBy("subcategory_key", "product_type")
            .agg(F.count_distinct("product_key").alias("products"),
                 F.sum("product_price").alias("price_sum"),
                 F.count("product_price").alias("price_n"),
                 F.sum("order_quantity").cast("bigint").alias("units"))
            .select("subcategory_key", "product_type", "products",
                    double_ratio("price_sum", "price_n").alias("avg_price"), "units"))


def evergreen_products(m: SalesModel, first_year: int = 2020, last_year: int = 2022,
                       every_year: bool = False) -> DataFrame:
    """Primary products first sold in ``first_year`` and last sold in ``last_year``.

    With ``every_year`` the product must also sell in each year between.
    """
    df = (_primary_enriched(m).where(F.col("order_date").isNotNull())
          .groupBy("product_key", "subcategory_key", "product_price")
          .agg(F.min(F.year("order_date")).alias("y0"), F.max(F.year("order_date")).alias("y1"),
               F.count_distinct(F.year("order_date")).alias("years"),
               F.sum("order_quantity").cast("bigint").alias("units")))
    cond = (F.col("y0") == first_year) & (F.col("y1") == last_year)
    if every_year:
        cond = cond & (F.col("years") == last_year - first_year + 1)
    return df.where(cond).select("product_key", "subcategory_key", "product_price", "units")


def product_lifecycle_report(m: SalesModel, launch_year: int = 2020, last_year: int = 2022
                             ) -> DataFrame:
    """Every primary catalogue product with its first and last sale year, units and flags.

    ``unsold``: no dated line; ``lapsed``: last sold in ``launch_year``;
    ``launched_later``: first sold after ``launch_year``; ``evergreen``: first
    sold in ``launch_year`` and last in ``last_year``. Flags are false, not
    NULL, for unsold products.
    """
    primary = m.catalogue.where(m.is_primary())
    years = m.small("product_lookup", _primary_product_years(m))
    df = primary.join(years, "product_key", "left")
    false = F.lit(False)
    return df.select(
        "product_key", "subcategory_key", "product_price",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"), "units",
        F.col("first_year").isNull().alias("unsold"),
        F.coalesce(F.col("last_year") == launch_year, false).alias("lapsed"),
        F.coalesce(F.col("first_year") > launch_year, false).alias("launched_later"),
        F.coalesce((F.col("first_year") == launch_year) & (F.col("last_year") == last_year),
                   false).alias("evergreen"))
