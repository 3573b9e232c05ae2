"""Exact ratios, rounding, bands and windows, checked against worked values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalytics.functions import measures
from pedalytics.operators.trends import moving_average


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("n,d,digits,percent,expected", [
    (373, 6, 4, False, Decimal("62.1667")),
    (518, 6, 4, False, Decimal("86.3333")),
    (732, 18148, 4, True, Decimal("4.0335")),
    (1, 3, 2, True, Decimal("33.33")),
    (2, 3, 4, False, Decimal("0.6667")),
    (1, 8, 2, False, Decimal("0.13")),
    (5, 0, 4, False, None),
    (-1, 8, 2, False, Decimal("-0.13")),
])
def test_exact_ratio(spark, n, d, digits, percent, expected):
    assert one(spark, measures.exact_ratio(F.lit(n), F.lit(d), digits, percent)) == expected


def test_published_yoy_change_subtracts_rounded_ratios(spark):
    a = measures.exact_ratio(F.lit(373), F.lit(6))
    b = measures.exact_ratio(F.lit(518), F.lit(6))
    assert one(spark, (b - a).cast("decimal(18,4)")) == Decimal("24.1666")


def test_published_moving_average(spark):
    series = spark.createDataFrame(
        [(2021, 1, 585313), (2021, 2, 532226), (2021, 3, 643436), (2021, 4, 653364)],
        "year int, month int, revenue bigint")
    out = moving_average(series, "revenue", 3).orderBy("month").collect()
    assert [r["moving_avg"] for r in out] == [585313, 558770, 586992, 609675]


def test_moving_average_skips_missing_months(spark):
    series = spark.createDataFrame([(2021, 1, 10), (2021, 5, 20)],
                                   "year int, month int, revenue bigint")
    out = moving_average(series, "revenue", 3).orderBy("month").collect()
    assert [r["moving_avg"] for r in out] == [10, 15]


def test_round_whole_is_half_up(spark):
    assert one(spark, measures.round_whole(F.lit(Decimal("1500.5")))) == 1501
    assert one(spark, measures.round_whole(F.lit(Decimal("-2.5")))) == -3
    assert one(spark, measures.round_whole(F.lit(2.5))) == 3


def test_markup_null_on_zero_or_null_cost(spark):
    assert one(spark, measures.markup_pct(F.lit(10), F.lit(0))) is None
    assert one(spark, measures.markup_pct(F.lit(10), F.lit(None).cast("int"))) is None
    assert one(spark, measures.markup_pct(F.lit(30), F.lit(20))) == pytest.approx(50.0)


def test_income_band_cut_goes_up(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in
                                ("29999.99", "30000", "60000", "89999", "120000")] + [(None,)],
                               "income decimal(12,2)")
    bands = [r["b"] for r in df.select(measures.income_band("income").alias("b")).collect()]
    assert bands == ["very low", "low", "mid", "mid", "very high", None]


def test_price_band_bounds_are_mid(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("19.99", "20", "50", "50.01")] + [(None,)],
                               "p decimal(12,4)")
    bands = [r["b"] for r in df.select(measures.price_band("p", 20, 50, "high").alias("b"))
             .collect()]
    assert bands == ["low", "mid", "mid", "high", "high"]


def test_period_predicate_is_inclusive_and_drops_null(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),), (dt.date(2022, 6, 30),),
                                (dt.date(2022, 7, 1),), (None,)], "d date")
    cond = measures.in_period("d", ("2022-01-01", "2022-06-30"))
    assert df.where(cond).count() == 2
    assert measures.in_period("d", None) is None


def test_window_lag_skips_missing_years(spark):
    df = spark.createDataFrame([("a", 2020, 1), ("a", 2022, 3)], "s string, y int, v int")
    out = df.withColumn("p", F.lag("v").over(Window.partitionBy("s").orderBy("y"))).collect()
    assert [r["p"] for r in sorted(out, key=lambda r: r["y"])] == [None, 1]
