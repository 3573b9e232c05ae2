"""Reports on the hand-made edge-case dataset, with values worked out by hand."""

import tempfile
from decimal import Decimal

import pytest

from pedalytics.operators import (
    customers, marts, markets, products, summary, trends,
)
from pedalytics.sources.tables import load_model
from tests.edge_data import write_tables


@pytest.fixture(scope="module")
def m(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="edge-"))
    return load_model(spark, folder)


def rows(df, key=None):
    out = [r.asDict() for r in df.collect()]
    return {r[key]: r for r in out} if key else out


def test_kpi_all_time(m):
    (r,) = rows(trends.kpi_summary(m))
    assert (r["lines"], r["units"], r["customers"]) == (11, 60, 6)
    assert r["revenue"] == Decimal("12695.5")
    assert r["markup_pct"] == pytest.approx((12695.5 - 6872) * 100 / 6872)


def test_kpi_empty_year_is_one_row(m):
    (r,) = rows(trends.kpi_summary(m, year=2019))
    assert (r["lines"], r["customers"]) == (0, 0)
    assert r["units"] is None and r["revenue"] is None and r["markup_pct"] is None


def test_kpi_month_across_years(m):
    (r,) = rows(trends.kpi_summary(m, month=3))
    assert (r["lines"], r["units"]) == (2, 2)
    (r,) = rows(trends.kpi_summary(m, year=2022, month=6))
    assert (r["lines"], r["units"]) == (2, 11)


def test_customer_value_rounds_half_up_and_keeps_null(m):
    v = rows(marts.customer_value(m), "customer_key")
    assert v[2]["primary_revenue"] == 1501
    assert all(v[k]["primary_revenue"] is None for k in (4, 5, 7))
    assert v[7]["lines"] == 0
    assert v[2]["income_band"] == "low" and v[1]["income_band"] == "very high"


def test_revenue_per_customer_divides_by_all_buyers(m):
    b = rows(customers.revenue_by_income_band(m), "income_band")
    assert b["low"]["customers"] == 2
    assert b["low"]["revenue_per_customer"] == pytest.approx(750.5)


def test_inactive_share(m):
    (r,) = rows(customers.inactive_customer_share(m))
    assert r["inactive_pct"] == Decimal("14.2857")


def test_primary_only(m):
    assert sorted(r["customer_key"] for r in rows(customers.primary_only_customers(m))) == [2, 6]


def test_bulk_and_churn_threshold(m):
    (r,) = rows(customers.bulk_addon_customer_count(m))
    assert r["customers"] == 2
    churn = rows(customers.churn_risk_customers(m))
    assert [(r["customer_key"], r["days_idle"]) for r in churn] == [(4, 61)]


def test_cross_sell_and_loyal(m):
    cross = rows(customers.cross_sell_customers(m))
    assert [(r["customer_key"], r["addon_units"]) for r in cross] == [(1, 10)]
    loyal = rows(customers.loyal_customers(m))
    assert [r["customer_key"] for r in loyal] == [1]


def test_category_summary_keeps_unsold_category(m):
    c = rows(products.category_summary(m), "category_name")
    assert c["Parts"]["lines"] == 0
    assert c["Parts"]["units"] is None and c["Parts"]["revenue"] is None
    assert c["Machines"]["lines"] == 7


def test_unsold_and_lapsed(m):
    assert [r["product_key"] for r in rows(products.unsold_products(m))] == [14]
    assert [r["product_key"] for r in rows(products.lapsed_products(m, 2020))] == [12]


def test_evergreen_ends_and_every_year(m):
    assert sorted(r["product_key"] for r in rows(products.evergreen_products(m))) == [10, 11]
    every = rows(products.evergreen_products(m, every_year=True))
    assert [r["product_key"] for r in every] == [10]


def test_subcategory_return_rates(m):
    r = rows(markets.return_rate_by_subcategory(m, k=None, digits=4), "subcategory_key")
    assert {k: v["return_rate"] for k, v in r.items()} == {
        2: Decimal("33.3333"), 5: Decimal("7.6923"), 6: Decimal("100.0000")}


def test_category_return_rate_is_unweighted(m):
    r = rows(markets.return_rate_by_category(m), "category_key")
    assert r[1]["units"] == 3 and r[1]["avg_return_rate"] == pytest.approx(33.3333)
    assert r[3]["units"] == 53 and r[3]["avg_return_rate"] == pytest.approx(53.84615)


def test_country_and_year_return_rates(m):
    c = rows(markets.return_rate_by_country(m), "country")
    assert c["North"]["return_rate"] == Decimal("3.6364")
    assert c["South"]["return_rate"] == Decimal("40.0000")
    y = rows(markets.return_rate_by_year(m))
    assert [(r["year"], r["lines"], r["return_rate"]) for r in y] == [
        (2022, 6, Decimal("66.6667"))]


def test_segment_sizes_equal_single_reports(m):
    s = rows(summary.customer_segment_sizes(m), "segment")
    assert {k: v["customers"] for k, v in s.items()} == {
        "primary_only": 2, "bulk_addon": 2, "churn_risk": 1, "cross_sell": 1, "loyal": 1}


def test_top_ranks_keep_ties(spark):
    # Two made-up lines give customers 8 and 9 the same revenue as customer 1 in North.
    extra = [("2022-06-01", 10, 8, 1, 1, 1), ("2022-06-01", 10, 9, 1, 1, 1)]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="edge-ties-"), extra)
    top = rows(customers.top_customers_by_country(load_model(spark, folder), k=1))
    north = sorted((r["customer_key"], r["rank"]) for r in top if r["country"] == "North")
    assert north == [(1, 1)]
    top2 = rows(customers.top_customers_by_country(load_model(spark, folder), k=2))
    north2 = sorted((r["customer_key"], r["rank"]) for r in top2 if r["country"] == "North")
    assert north2 == [(1, 1), (8, 2), (9, 2)]


def test_null_keys_never_empty_reports(spark):
    # A made-up line with no product and no customer must not hide unsold products.
    extra = [("2022-06-01", None, None, 1, 1, 2)]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="edge-null-"), extra)
    mm = load_model(spark, folder)
    assert [r["product_key"] for r in rows(products.unsold_products(mm))] == [14]
    (r,) = rows(customers.inactive_customer_share(mm))
    assert r["inactive_pct"] == Decimal("14.2857")


def test_same_day_sequence(m):
    seq = rows(customers.same_day_purchase_sequence(m))
    assert len(seq) == 7
    repeats = rows(customers.same_day_purchase_sequence(m, repeats_only=True))
    # Customer 2 bought two primary lines of equal quantity on one day; the order
    # number breaks the tie.
    assert sorted((r["customer_key"], r["order_number"], r["sequence"]) for r in repeats) == [
        (2, "SO101", 1), (2, "SO102", 2)]
