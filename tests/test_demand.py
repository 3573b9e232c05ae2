"""Demand forecasts, against a plain loop over made-up months and on the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalytics.operators.demand import RATES, demand_forecast_by_product
from pedalytics.sources.tables import SCHEMAS, load_model
from tests.frames import data_dir


def month(k):
    return dt.date(2020 + k // 12, k % 12 + 1, 1)


@pytest.fixture
def model(spark, out_root):
    """Builds a model from sales, given as (month from January 2020, product, territory, units)."""
    def make(sales, name="tables"):
        lines = [(f"S{k}", m if m is None else month(m).replace(day=20), None, 1, p, 1, t, n, dt.datetime(2023, 1, 1))
                 for k, (m, p, t, n) in enumerate(sales)]
        spark.createDataFrame(lines, SCHEMAS["order_lines"]).write.parquet(f"{out_root}/{name}/order_lines.parquet")
        return load_model(spark, f"{out_root}/{name}")
    return make


def forecasts(m, months=6):
    return {(r.forecast_month, r.product_key, r.territory_key): tuple(r)[3:]
            for r in demand_forecast_by_product(m, months).collect()}


def slow_forecast(units, totals, first, target):
    levels, errors = [float(units.get(first, 0))] * len(RATES), [0.0] * len(RATES)
    for k in range(first + 1, target + 1):
        before, after = totals.get(k - 13, 0), totals.get(k - 12, 0)
        levels = [x * (after / before if before and after else 1) for x in levels]
        if k == target:
            return levels[errors.index(min(errors))]
        errors = [e + (units.get(k, 0) - x) ** 2 for e, x in zip(errors, levels, strict=True)]
        levels = [x + r * (units.get(k, 0) - x) for x, r in zip(levels, RATES, strict=True)]


def test_forecasts_equal_a_plain_loop(model):
    series = {(1, 1): {k: 10 + k % 12 * 3 + k for k in range(20)}, (1, 2): {3: 4, 9: 1}, (2, 1): {18: 5, 19: 7}, (3, 1): {19: 2}}
    odd = [(None, 1, 1, 50), (4, None, 1, 3), (30, 1, None, 9), (5, 1, 1, None)]
    found = forecasts(model([(k, *key, n) for key, units in series.items() for k, n in units.items()] + odd))
    totals = {k: sum(units.get(k, 0) for units in series.values()) for k in range(20)}
    wanted = {(month(k), *key): (units.get(k - 1, 0), None if k == 20 else units.get(k, 0),
                                 pytest.approx(slow_forecast(units, totals, min(units), k)))
              for key, units in series.items() for k in range(14, 21) if k > min(units)}
    assert found == wanted


def test_later_sales_change_no_forecast(model):
    sales = [(k, p, 1, 3 + k * p % 5) for k in range(16) for p in (1, 2)]
    before = forecasts(model(sales), 3)
    after = forecasts(model([*sales, (16, 1, 1, 900), (17, 2, 1, 70)], "later"), 5)
    assert len(before) == 8 and all(after[key][2] == row[2] for key, row in before.items())


def test_no_sales_give_no_forecast(model):
    assert forecasts(model([(None, 1, 1, 2)])) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_last_month(spark, folder):
    def error(column):
        return F.sum((F.col(column) - F.col("units")) ** 2)

    row = demand_forecast_by_product(load_model(spark, data_dir(folder))).agg(
        error("forecast_units").alias("own"), error("previous_units").alias("last"), F.min("forecast_units").alias("least")).first()
    assert row.own < row.last and row.least >= 0
