"""Country performance and return rates.

Returns are never linked to an order or a customer, so the two facts meet only
after each is aggregated to the reporting grain (subcategory, category,
country or year); the raw facts are never joined to each other. Inner joins of
the two aggregates drop groups that lack either side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    double_ratio, exact_ratio, line_amount, markup_pct, money_sum,
)
from pedalytics.sources.tables import SalesModel


def country_performance(m: SalesModel) -> DataFrame:
    """Unrounded lines, units, revenue, mean line price and markup per country."""
    terr = m.territories.select("territory_key", "country")
    agg = (m.priced_sales().join(terr, "territory_key", "inner")
           .groupBy("country")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("order_quantity").cast("bigint").alias("units"),
                money_sum(line_amount("order_quantity", "product_price")).alias("revenue"),
                money_sum(line_amount("order_quantity", "product_cost")).alias("cost"),
                F.sum("product_price").alias("price_sum"),
                F.count("product_price").alias("price_n")))
    return agg.select("country", "lines", "units", "revenue",
                      double_ratio("price_sum", "price_n").alias("avg_price"),
                      markup_pct("revenue", "cost").alias("markup_pct"))


def subcategory_return_rates(m: SalesModel, digits: int = 4) -> DataFrame:
    """Returned units x 100 / sold units per subcategory, rounded to ``digits`` places.

    Returned units cover returns of catalogue products; sold units cover lines
    whose product and subcategory are known. Only subcategories with both appear.
    """
    cat = m.catalogue.select("product_key", "subcategory_key")
    returned = (m.returns.join(cat, "product_key", "inner")
                .groupBy("subcategory_key")
                .agg(F.sum("return_quantity").alias("returned")))
    sold = (m.enriched_sales().groupBy("subcategory_key")
            .agg(F.sum("order_quantity").cast("bigint").alias("units")))
    return (sold.join(returned, "subcategory_key", "inner")
            .select("subcategory_key", "units",
                    exact_ratio("returned", "units", digits, percent=True).alias("return_rate")))


def return_rate_by_subcategory(m: SalesModel, k: int | None = 10, digits: int = 2
                               ) -> DataFrame:
    """Subcategories by return rate, highest first; ``k=None`` keeps all."""
    rates = subcategory_return_rates(m, digits)
    if k is None:
        return rates
    return rates.orderBy(F.col("return_rate").desc_nulls_last(),
                         F.col("subcategory_key").asc()).limit(k)


def return_rate_by_category(m: SalesModel) -> DataFrame:
    """Unweighted mean of the four-place subcategory rates per category."""
    sub = m.subcategories.select("subcategory_key", "category_key")
    return (subcategory_return_rates(m, 4).join(sub, "subcategory_key", "inner")
            .groupBy("category_key")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.avg(F.col("return_rate").cast("double")).alias("avg_return_rate")))


def return_rate_by_country(m: SalesModel) -> DataFrame:
    """Return records x 100 / sold units per country, via each row's own territory."""
    terr = m.territories.select("territory_key", "country")
    returns = (m.returns.join(terr, "territory_key", "inner")
               .groupBy("country").agg(F.count(F.lit(1)).alias("returns")))
    sold = (m.sales.join(terr, "territory_key", "inner")
            .groupBy("country").agg(F.sum("order_quantity").cast("bigint").alias("units")))
    return (sold.join(returns, "country", "inner")
            .select("country", "units",
                    exact_ratio("returns", "units", 4, percent=True).alias("return_rate")))


def return_rate_by_year(m: SalesModel) -> DataFrame:
    """Return records x 100 / sales lines, each counted in its own calendar year."""
    lines = (m.enriched_sales().where(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("lines")))
    returns = (m.returns.where(F.col("product_key").isNotNull() & F.col("return_date").isNotNull())
               .groupBy(F.year("return_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("returns")))
    return (lines.join(returns, "year", "inner")
            .select("year", "lines",
                    exact_ratio("returns", "lines", 4, percent=True).alias("return_rate")))


def high_return_subcategories(m: SalesModel, threshold: float = 3.5) -> DataFrame:
    """Subcategories whose two-place return rate is above ``threshold``."""
    return (subcategory_return_rates(m, 2)
            .where(F.col("return_rate") > F.lit(Decimal(str(threshold)))))


def country_scorecard(m: SalesModel) -> DataFrame:
    """One row per country with sales: performance over catalogue products, return
    records (0 if none) and return records x 100 / all sold units."""
    terr = m.territories.select("territory_key", "country")
    cat = m.catalogue.select("product_key", "product_price", "product_cost",
                             F.lit(True).alias("known"))
    known = F.col("known").isNotNull()
    sales = (m.sales.join(terr, "territory_key", "inner")
             .join(cat, "product_key", "left")
             .groupBy("country")
             .agg(F.count_if(known).alias("lines"),
                  F.sum(F.when(known, F.col("order_quantity"))).cast("bigint").alias("units"),
                  money_sum(line_amount("order_quantity", "product_price")).alias("revenue"),
                  money_sum(line_amount("order_quantity", "product_cost")).alias("cost"),
                  F.sum("order_quantity").cast("bigint").alias("all_units")))
    returns = (m.returns.join(terr, "territory_key", "inner")
               .groupBy("country").agg(F.count(F.lit(1)).alias("returns")))
    out = sales.join(returns, "country", "left").fillna({"returns": 0})
    return out.select("country", "lines", "units", "revenue",
                      markup_pct("revenue", "cost").alias("markup_pct"),
                      F.col("returns").cast("bigint").alias("returns"),
                      exact_ratio("returns", "all_units", 4, percent=True).alias("return_rate"))
