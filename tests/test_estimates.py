"""Reports without an exact SQL restatement, checked another way.

The sketches are compared with exact counts and ranks computed by brute force,
the forecast with a built series whose continuation is known, and the RFM
clusters with their features recomputed in SQL and with the k-means rule that
each buyer sits in the cluster of the nearest centre.
"""

import datetime as dt
import tempfile

import duckdb
import numpy as np
import pytest

from pedalytics.operators import approx, forecast
from pedalytics.operators.clean_sql import with_prelude
from pedalytics.sources.tables import load_model
from tests.edge_data import write_tables
from tests.frames import TABLES, data_dir


def sql_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def test_distinct_customers_within_five_percent(spark, tables_dir):
    exact = dict(((y, mo), (n, lines)) for y, mo, n, lines in sql_rows(tables_dir, with_prelude(
        """SELECT year(order_date), month(order_date), count(DISTINCT customer_key), count(*)
           FROM sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
           GROUP BY ALL""")))
    got = {(r["year"], r["month"]): r["customers_approx"]
           for r in approx.approx_monthly_distinct_customers(load_model(spark, tables_dir))
           .collect()}
    assert set(got) == set(exact) and len(got) >= 30
    for key, (n, lines) in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
        assert got[key] <= lines


def test_income_quantiles_within_rank_window(spark, tables_dir):
    incomes = sorted(v for (v,) in sql_rows(tables_dir, with_prelude(
        "SELECT annual_income FROM customers WHERE annual_income IS NOT NULL")))
    n = len(incomes)
    probs = (0.05, 0.2, 0.4, 0.5, 0.6, 0.8, 0.95)
    out = approx.approx_income_quantiles(load_model(spark, tables_dir), probs).collect()
    assert [r["probability"] for r in out] == list(probs)
    for r in out:
        lo = sum(1 for v in incomes if v < r["income"]) + 1
        hi = sum(1 for v in incomes if v <= r["income"])
        assert hi >= lo, f"{r['income']} is no customer's income"
        target = r["probability"] * n
        nearest = min(max(target, lo), hi)
        assert abs(nearest - target) <= 0.01 * n, (r, lo, hi, target)


def test_income_quantiles_reject_bad_probabilities(spark, tables_dir):
    with pytest.raises(ValueError):
        approx.approx_income_quantiles(load_model(spark, tables_dir), (0.5, 1.5))


def _monthly_lines(months, units_of):
    """One order line of product 10 (price 2500) on the 15th of each month."""
    lines = []
    for t in range(months):
        day = dt.date(2020 + t // 12, t % 12 + 1, 15).isoformat()
        lines.append((day, 10, 1, 1, 1, units_of(t)))
    return lines


def test_forecast_continues_a_straight_line(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="forecast-"),
                          sales_lines=_monthly_lines(30, lambda t: 40 + 3 * t))
    out = forecast.monthly_revenue_forecast(load_model(spark, folder), horizon=6).collect()
    future = [r for r in out if r["is_forecast"]]
    assert [(r["year"], r["month"]) for r in future] == [(2022, m) for m in range(7, 13)]
    for i, r in enumerate(future):
        assert r["revenue"] is None
        assert r["forecast"] == pytest.approx(2500 * (40 + 3 * (30 + i)), rel=1e-9)
    history = [r for r in out if not r["is_forecast"]]
    assert len(history) == 30
    for t, r in enumerate(history):
        assert float(r["revenue"]) == 2500 * (40 + 3 * t)


def test_forecast_holds_out_a_seasonal_half_year(spark):
    # Units follow a rising trend times a fixed month-of-year pattern; the model
    # sees 24 months and must predict the next six within 5%.
    pattern = [0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.2, 1.1, 1.0, 0.9, 0.8, 0.7]

    def units(t):
        return round((200 + 4 * t) * pattern[t % 12])

    folder = write_tables(spark, tempfile.mkdtemp(prefix="forecast-"),
                          sales_lines=_monthly_lines(24, units))
    out = forecast.monthly_revenue_forecast(load_model(spark, folder), horizon=6).collect()
    future = [r for r in out if r["is_forecast"]]
    assert len(future) == 6
    for i, r in enumerate(future):
        actual = 2500 * units(24 + i)
        assert abs(r["forecast"] - actual) <= 0.05 * actual, (i, r["forecast"], actual)


def test_forecast_rejects_empty_horizon(spark, tables_dir):
    with pytest.raises(ValueError):
        forecast.monthly_revenue_forecast(load_model(spark, tables_dir), horizon=0)


RFM_SQL = with_prelude("""
anchor AS (SELECT max(order_date) AS a FROM sales)
SELECT s.customer_key,
       CAST(date_diff('day', max(s.order_date), (SELECT a FROM anchor)) AS INTEGER),
       count(DISTINCT s.order_number),
       CAST(coalesce(sum(s.order_quantity * c.product_price), 0) AS DOUBLE)
FROM sales s LEFT JOIN catalogue c ON s.product_key = c.product_key
WHERE s.customer_key IS NOT NULL AND s.order_date IS NOT NULL
  AND s.customer_key IN (SELECT customer_key FROM customers)
GROUP BY s.customer_key
""")
