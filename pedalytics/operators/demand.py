"""Next month's demand for each product in each territory.

Every product and territory has its units per month as one short list, so the forecasts need no
further shuffle after the sales are summed by month. Each list is smoothed exponentially at several
rates, and follows the season: what is expected moves as all sales did at that time a year earlier.
A month is forecast at the rate that was closest in the months before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.sources.tables import SalesModel

#: Share of a month's surprise that the expected units take over; 1 repeats the last month.
RATES = (0.05, 0.1, 0.2, 0.35, 0.6, 1.0)


def smoothed_forecasts(units: Column, season: Column) -> Column:
    """The expected value of each entry but the first, from those before it (the last one has no effect).
    ``season`` holds the usual growth from each entry's predecessor to it."""
    rates = F.array(*map(F.lit, RATES))

    def step(state: Column, month: Column) -> Column:
        actual, errors = month["units"], state["errors"]
        expected = F.transform(state["levels"], lambda level: level * month["season"])
        closest = F.element_at(expected, F.array_position(errors, F.array_min(errors)).cast("int"))
        return F.struct(
            F.zip_with(expected, rates, lambda x, rate: x + rate * (actual - x)).alias("levels"),
            F.zip_with(errors, expected, lambda error, x: error + (actual - x) * (actual - x)).alias("errors"),
            F.concat(state["forecasts"], F.array(closest)).alias("forecasts"))

    start = F.struct(F.array_repeat(units[0], len(RATES)).alias("levels"), F.array_repeat(F.lit(0.0), len(RATES)).alias("errors"),
                     F.array().cast("array<double>").alias("forecasts"))
    months = F.arrays_zip(units.alias("units"), season.alias("season"))
    return F.aggregate(F.slice(months, F.lit(2), F.size(units)), start, step, lambda state: state["forecasts"])


def demand_forecast_by_product(m: SalesModel, months: int = 6) -> DataFrame:
    """Expected units of the month after the last sale, and of the ``months`` before it beside what was sold.

    A product has rows for a territory from the month after its first sale there. ``units`` is NULL for
    the month to come. Sales in or after a month have no part in its forecast."""
    if months < 0:
        raise ValueError("months must not be negative")
    keys = ["product_key", "territory_key"]
    monthly = (m.sales.dropna(subset=["order_date", *keys])
               .groupBy(*keys, F.trunc("order_date", "month").alias("month")).agg(F.sum("order_quantity").alias("units")))
    coming = F.add_months(monthly.agg(F.max("month")).scalar(), 1)
    totals = monthly.groupBy("month").agg(F.sum("units").alias("units")).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units")))).scalar()

    def total(month: Column, ago: int) -> Column:
        return F.nullif(F.try_element_at("totals", F.add_months(month, -ago)), F.lit(0))

    series = (monthly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"),
                                         F.min("month").alias("first"))
              .withColumn("calendar", F.sequence("first", coming, F.expr("interval 1 month")))
              .withColumn("sold", F.transform("calendar", lambda d: F.coalesce(F.try_element_at("sold", d), F.lit(0))))
              .withColumn("totals", totals)
              .withColumn("season", F.transform("calendar", lambda d: F.coalesce(total(d, 12) / total(d, 13), F.lit(1.0))))
              .withColumn("expected", smoothed_forecasts(F.col("sold").cast("array<double>"), F.col("season"))))
    last = F.size("calendar") - 1
    shown = series.withColumn("k", F.explode(F.sequence(F.greatest(F.lit(1), last - months), last)))
    k = F.col("k")
    return shown.select(
        F.col("calendar")[k].alias("forecast_month"), *keys, F.col("sold")[k - 1].alias("previous_units"),
        F.when(k < last, F.col("sold")[k]).alias("units"), F.col("expected")[k - 1].alias("forecast_units"))
