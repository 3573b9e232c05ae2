"""Period KPIs and monthly revenue trends.

Monthly series are aggregated first; windows over them (running totals, moving
means, year-on-year lags) then run over one row per month, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.measures import (
    MONEY, in_year, line_amount, markup_pct, markup_whole, money_sum, round_whole,
)
from pedalytics.sources.tables import SalesModel

LINES = ("all", "primary", "addon")


def _line_filter(m: SalesModel, df: DataFrame, line: str) -> DataFrame:
    if line not in LINES:
        raise ValueError(f"line must be one of {LINES}, not {line!r}")
    if line == "primary":
        return df.where(m.is_primary())
    if line == "addon":
        return df.where(m.is_addon())
    return df


def kpi_summary(m: SalesModel, year: int | None = None, month: int | None = None) -> DataFrame:
    """Lines, units, revenue, markup and buyers for all time, a year, a year and month,
    or one calendar month across all years. Always exactly one row, unrounded.

    Lines count only when their product is in the catalogue. With no year and no
    month every line counts, undated ones included; otherwise undated lines never
    match. A year is applied as a date range so that it can prune files.
    """
    df = m.priced_sales()
    if year is not None and month is not None:
        df = df.where(in_year("order_date", year) & (F.month("order_date") == month))
    elif year is not None:
        df = df.where(in_year("order_date", year))
    elif month is not None:
        df = df.where(F.month("order_date") == month)
    revenue = money_sum(line_amount("order_quantity", "product_price"))
    cost = money_sum(line_amount("order_quantity", "product_cost"))
    return (df.agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("order_quantity").cast("bigint").alias("units"),
                   revenue.alias("revenue"), cost.alias("cost"),
                   F.count_distinct("customer_key").alias("customers"))
            .select("lines", "units", "revenue",
                    markup_pct("revenue", "cost").alias("markup_pct"), "customers"))


def _monthly(m: SalesModel, line: str = "all") -> DataFrame:
    df = _line_filter(m, m.priced_sales(), line).where(F.col("order_date").isNotNull())
    return df.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})


def monthly_sales_trend(m: SalesModel, line: str = "all") -> DataFrame:
    """Monthly lines, units, rounded revenue and markup, buyers and products.

    ``line`` is 'all' (every catalogue product), 'primary' or 'addon'.
    """
    df = _monthly(m, line)
    agg = (df.groupBy("year", "month")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("order_quantity").cast("bigint").alias("units"),
                money_sum(line_amount("order_quantity", "product_price")).alias("revenue"),
                money_sum(line_amount("order_quantity", "product_cost")).alias("cost"),
                F.count_distinct("customer_key").alias("customers"),
                F.count_distinct("product_key").alias("products")))
    return agg.select("year", "month", "lines", "units",
                      round_whole("revenue").alias("revenue"),
                      markup_whole("revenue", "cost").alias("markup_pct"),
                      "customers", "products")


def monthly_revenue(m: SalesModel, line: str = "all") -> DataFrame:
    """Whole-currency revenue per calendar month that has lines."""
    return (_monthly(m, line).groupBy("year", "month")
            .agg(round_whole(money_sum(line_amount("order_quantity", "product_price")))
                 .alias("revenue")))


def _month_order() -> Window:
    return Window.orderBy("year", "month")


def cumulative_revenue(m: SalesModel) -> DataFrame:
    """Running total of monthly revenue over the whole period, not reset at year ends."""
    w = _month_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly_revenue(m)
            .withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("bigint"))
            .select("year", "month", "revenue", "cumulative_revenue"))


def moving_average(series: DataFrame, value: str = "revenue", months: int = 3) -> DataFrame:
    """Trailing mean of ``value`` over this row and up to ``months - 1`` earlier rows.

    Missing months are skipped, not zero, and the first rows use fewer values.
    The mean is rounded half up exactly, from the integer sum and count.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    w = _month_order().rowsBetween(1 - months, Window.currentRow)
    total = F.sum(F.col(value).cast("decimal(38,0)")).over(w)
    count = F.count(F.col(value)).over(w)
    mean = F.when(count == 0, F.lit(None)).otherwise(F.round(total / count, 0))
    return series.withColumn("moving_avg", mean.cast("bigint"))


def moving_average_revenue(m: SalesModel, months: int = 3) -> DataFrame:
    """Trailing ``months``-month mean of monthly revenue, rounded half up."""
    return moving_average(monthly_revenue(m), "revenue", months).select(
        "year", "month", "revenue", "moving_avg")


def monthly_revenue_exact(m: SalesModel) -> DataFrame:
    """Unrounded monthly revenue, for forecasting."""
    return (_monthly(m).groupBy("year", "month")
            .agg(money_sum(line_amount("order_quantity", "product_price")).cast(MONEY)
                 .alias("revenue")))
