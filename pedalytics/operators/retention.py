"""What happens after a sale: customers who come back, and goods that do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import exact_ratio
from pedalytics.sources.tables import SalesModel


def customer_cohort_retention(m: SalesModel) -> DataFrame:
    """Per month of first purchase and each later month, the share of customers who bought again.

    Months in which nobody of a cohort bought have a row as well."""
    active = (m.sales.where("customer_key is not null and order_date is not null")
              .select("customer_key", F.trunc("order_date", "month").alias("order_month")).distinct())
    first = active.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("order_month")).scalar()
    following = F.expr("sequence(add_months(cohort_month, 1), last, interval 1 month)")
    grid = (sizes.withColumn("last", last).where("cohort_month < last")
            .select("cohort_month", "cohort_size", F.explode(following).alias("order_month")))
    returned = (active.join(first, "customer_key").where("order_month > cohort_month")
                .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("returned")))
    found = F.coalesce("returned", F.lit(0)).cast("bigint")
    return grid.join(returned, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        found.alias("returned"), exact_ratio(found, "cohort_size", percent=True).alias("retention_pct"))


def return_lag_by_subcategory(m: SalesModel) -> DataFrame:
    """Per subcategory, territory and month with returns: units returned so far against units sold
    in earlier months, so that later sales never change a month's rate."""
    known = m.catalogue.join(m.subcategories.select("subcategory_key"), "subcategory_key").select(
        "product_key", "subcategory_key")

    def monthly(rows: DataFrame, date: str, units: str, name: str) -> DataFrame:
        other = {"sold": "returned", "returned": "sold"}[name]
        return (rows.where(F.col(date).isNotNull() & F.col("territory_key").isNotNull())
                .join(known, "product_key")
                .groupBy("subcategory_key", "territory_key", F.trunc(date, "month").alias("return_month"))
                .agg(F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias(name),
                     F.lit(0).cast("bigint").alias(other), F.lit(name == "returned").alias("has_returns")))

    keys = ["subcategory_key", "territory_key", "return_month"]
    both = (monthly(m.sales, "order_date", "order_quantity", "sold")
            .unionByName(monthly(m.returns, "return_date", "return_quantity", "returned"))
            .groupBy(*keys).agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"),
                                F.max("has_returns").alias("has_returns")))
    months = Window.partitionBy("subcategory_key", "territory_key").orderBy("return_month")
    to_date = F.sum("returned").over(months.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("sold").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (both.select(*keys, "has_returns", F.col("returned").alias("returned_units"),
                        to_date.alias("returned_to_date"), before.alias("sold_before"))
            .where("has_returns")
            .select(*keys, "returned_units", "returned_to_date", "sold_before",
                    exact_ratio("returned_to_date", "sold_before", percent=True).alias("return_rate")))
