"""Sales and returns side by side, and products that come back unusually often."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.measures import MONEY, exact_ratio, line_amount
from pedalytics.sources.tables import SalesModel

MEASURES = {"lines": "bigint", "units": "bigint", "revenue": MONEY, "returned_units": "bigint", "returned_value": MONEY}


def sales_returns_cube(m: SalesModel) -> DataFrame:
    """Sales and returns per year, country and category with every subtotal; NULL means all.

    Both facts are summed to single years, countries and categories first. Only those few rows
    are multiplied for the subtotals, so each total is the sum of its parts."""
    products = m.catalogue.join(m.subcategories.select("subcategory_key", "category_key"), "subcategory_key").select(
        "product_key", "category_key", "product_price")
    countries = m.territories.select("territory_key", "country")

    def summed(rows: DataFrame, date: str, quantity: str, names: dict[str, str]) -> DataFrame:
        known = rows.where(F.col(date).isNotNull()).join(products, "product_key").join(countries, "territory_key")
        sums = known.groupBy(F.year(date).alias("year"), "country", "category_key").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(quantity).alias("units"),
            F.sum(line_amount(quantity, "product_price")).alias("value"))
        return sums.select("year", "country", "category_key", *(
            (F.coalesce(names[name], F.lit(0)) if name in names else F.lit(0)).cast(kind).alias(name)
            for name, kind in MEASURES.items()))

    parts = summed(m.sales, "order_date", "order_quantity",
                   {"lines": "lines", "units": "units", "revenue": "value"}).unionByName(
        summed(m.returns, "return_date", "return_quantity", {"returned_units": "units", "returned_value": "value"}))
    return parts.cube("year", "country", "category_key").agg(
        *(F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()))


def unusual_return_rates(m: SalesModel, weight: int = 5, limit: float = 1.5) -> DataFrame:
    """Products whose returns exceed what their category's rate lets expect.

    ``weight`` units are added to returned and expected units, so a product needs volume before
    its index leaves 1. It is unusual above ``limit``."""
    listed = m.catalogue.join(m.subcategories.select("subcategory_key", "category_key"), "subcategory_key").select(
        "product_key", "category_key")

    def units(rows: DataFrame, quantity: str, name: str) -> DataFrame:
        return rows.groupBy("product_key").agg(F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias(name))

    moved = (units(m.sales, "order_quantity", "sold_units")
             .join(units(m.returns, "return_quantity", "returned_units"), "product_key", "full")
             .na.fill(0, ["sold_units", "returned_units"]).join(listed, "product_key"))
    whole = moved.groupBy(F.col("category_key").alias("category")).agg(
        F.sum("sold_units").alias("sold"), F.sum("returned_units").alias("returned"))
    # (returned + weight) / (sold * category rate + weight), with the rate's division moved up.
    sold = F.when(F.col("sold") == 0, F.lit(1)).otherwise(F.col("sold"))
    expected = F.when(F.col("sold") == 0, F.lit(0)).otherwise(F.col("sold_units") * F.col("returned"))
    index = exact_ratio((F.col("returned_units") + weight) * sold, expected + sold * weight)
    return (moved.join(whole, F.col("category_key").eqNullSafe(F.col("category")))
            .select("product_key", "category_key", "sold_units", "returned_units", index.alias("return_index"))
            .withColumn("unusual", F.col("return_index") > F.lit(Decimal(str(limit)))))
