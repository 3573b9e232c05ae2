"""Bundles, offers, growth, returns and customer journeys, worked out by hand on made-up sales."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalytics.operators import approx, bundles, growth, journeys, returned_goods
from pedalytics.plans import jobs, reports
from pedalytics.sources.tables import SCHEMAS, load_model
from tests.frames import data_dir, plan_text

DAY = dt.date.fromisoformat
# Cycles 1 and 2, a bell 5, gloves 6 and a frame 7 that lists two subcategories at one price.
PRODUCTS = [(1, 1, 1000), (2, 2, 500), (5, 5, 10), (6, 6, 20), (7, 6, 30), (7, 5, 30)]


@pytest.fixture
def model(spark, out_root):
    """Builds a model from sales (order, day, product, customer[, quantity]), returns (product, units)
    and customer versions (key, income, day)."""
    def make(sales, returns=(), customers=(), name="tables"):
        kinds = {5: 2, 6: 2, 1: 1, 2: 1}
        data = {
            "order_lines": [(n, DAY(d), DAY(d), k, p, c, 1, q[0] if q else 1, dt.datetime(2023, 1, 1))
                            for k, (n, d, p, c, *q) in enumerate(sales)],
            "return_lines": [(DAY("2021-02-10"), 1, p, n) for p, n in returns],
            "product_lookup": [(k, s, "s", "p", "m", "d", "c", "z", "y", Decimal(1), Decimal(price)) for k, s, price in PRODUCTS],
            "subcategory_lookup": [(s, f"kind {s}", c) for s, c in kinds.items()], "category_lookup": [(1, "Cycles"), (2, "Gear")],
            "territory_lookup": [(1, "r", "Here", "k")],
            "customer_lookup": [(k, *[None] * 7, Decimal(income), *[None] * 4, dt.datetime.fromisoformat(day)) for k, income, day in customers]}
        for table, rows in data.items():
            spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{out_root}/{name}/{table}.parquet")
        return load_model(spark, f"{out_root}/{name}")
    return make


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_pairs_count_orders_not_lines(model):
    m = model([("A", "2021-01-01", 1, 1), ("A", "2021-01-01", 5, 1), ("A", "2021-01-01", 5, 1), ("B", "2021-01-01", 1, 2),
               ("C", "2021-01-01", 5, None), ("C", "2021-01-01", 1, None), ("D", "2021-01-01", 6, 1), ("D", "2021-01-01", 99, 1)])
    # Four orders: three with a cycle, two with a bell, both of these together. 2 * 4 / (3 * 2).
    assert rows(bundles.product_bundle_pairs(m)) == [(1, 5, 2, 3, 2, Decimal("1.3333"))]


def test_one_order_of_the_whole_catalogue_repeated(model):
    m = model([(f"S{k}", "2021-01-01", p, k) for k in range(300) for p in (1, 2, 5, 6, 7)])
    found = rows(bundles.product_bundle_pairs(m))
    assert len(found) == 10 and {r[2:] for r in found} == {(300, 300, 300, Decimal("1.0000"))}


def test_offers_add_up_over_a_customers_cycles(model):
    sales = [("A", "2021-01-01", p, c) for c, ps in
             {1: [1, 5], 2: [1, 5, 6], 3: [2, 6], 4: [1], 5: [1, 2], 6: [1], 7: [2, 7]}.items() for p in ps]
    m = model(sales, customers=[(k, 1, "2020-01-01") for k in (1, 4, 5)])
    # Cycle 1 was bought with the bell twice and gloves once; cycle 2 with gloves and the frame once.
    assert rows(bundles.cross_sell_offers(m, k=2)) == [(4, 1, 5, 2), (4, 2, 6, 1), (5, 1, 5, 2), (5, 2, 6, 2)]


def test_growth_keeps_groups_that_vanished_or_are_new(model):
    m = model([("A", "2020-06-30", 1, 1), ("B", "2021-06-01", 2, 1), ("C", "2020-06-01", 5, 1), ("D", "2021-06-30", 5, 1, 3),
               ("E", "2020-07-01", 6, 1), ("F", "2021-05-31", 6, 1)])
    found = {r[1]: (float(r[2]), float(r[3]), r[4]) for r in growth.like_for_like_growth(m, months=1).collect()}
    assert found == {1: (0, 1000, -100), 2: (500, 0, None), 5: (30, 10, 200)}


def test_a_customer_counts_in_each_income_band_they_bought_in(model):
    versions = [(1, 20000, "2020-01-01"), (1, 70000, "2021-01-01T18:00"), (2, 70000, "2022-01-01")]
    m = model([("A", "2020-12-31", 1, 1), ("B", "2021-01-01", 2, 1), ("C", "2020-01-01", 5, 2), ("D", "2021-01-01", 1, 9)], customers=versions)
    report = growth.revenue_by_income_at_purchase(m)
    assert rows(report) == [("mid", 2, Decimal(500), 250.0), ("very low", 1, Decimal(1000), 1000.0)]
    assert "NestedLoop" not in plan_text(report) and "Cartesian" not in plan_text(report)


def test_few_sales_raise_no_alarm(model):
    sales = [(f"S{k}", "2021-01-01", 5, 1) for k in range(200)] + [("T", "2021-01-01", 6, 1, 2), ("U", "2021-01-01", 7, 1, 100)]
    found = {r.product_key: r for r in returned_goods.unusual_return_rates(model(sales, [(6, 1), (5, 4), (7, 40), (1, None)])).collect()}
    assert not found[6].unusual and not found[5].unusual and found[7].unusual
    # Of 302 units 45 came back, so 100 sold units let expect 14.9 returns.
    assert found[7].return_index == Decimal("2.2612") and found[1].return_index == Decimal("1.0000")


def test_every_subtotal_is_the_sum_of_its_parts(spark, out_root):
    cube = jobs.sales_returns_cube(spark, data_dir("odd"), out_root).toPandas()
    measures = ["lines", "units", "revenue", "returned_units", "returned_value"]
    dims = ["year", "country", "category_key"]
    parts = cube[cube[dims].notna().all(axis=1)]
    for row in cube.to_dict("records"):
        own = parts
        for d in dims:
            if row[d] == row[d] and row[d] is not None:
                own = own[own[d] == row[d]]
        assert [own[x].sum() for x in measures] == [row[x] for x in measures]


def test_later_sales_change_no_probability(spark, model):
    sales = [(f"S{c}-{k}", str(DAY("2021-01-01") + dt.timedelta(days=k * (7 + c))), 5, c) for c in range(40) for k in range(12)]
    last = max(s[1] for s in sales)
    first = {r.customer_key: r for r in journeys.repurchase_prediction(model(sales)).collect()}
    more = [(f"L{c}", last, 5, c) for c in range(0, 40, 2)]
    second = {r.customer_key: r for r in journeys.repurchase_prediction(model(sales + more, name="more")).collect()}
    assert {k: r.probability for k, r in first.items()} == {k: r.probability for k, r in second.items()}
    assert all(second[c].bought_again for c in range(0, 40, 2)) and not all(r.bought_again for r in first.values())
    assert all(0 <= r.probability <= 1 for r in first.values())


def test_probabilities_are_higher_for_those_who_come_back(spark):
    for folder in ("odd", "sf0.01"):
        means = dict(reports.repurchase_prediction(spark, data_dir(folder)).groupBy("bought_again").agg(F.avg("probability")).collect())
        assert means[True] > means[False] + 0.1


def test_paths_need_later_days_and_end_as_early_as_possible(model):
    def customer(c, *steps):
        return [(f"S{c}-{k}", f"2021-01-{day:02}", p, c) for k, (day, p) in enumerate(steps)]

    m = model(customer(1, (1, 1), (1, 5), (3, 5), (4, 6), (9, 6)) + customer(2, (1, 2), (5, 5), (5, 6), (8, 6)) + customer(3, (2, 1), (1, 5)))
    # Customer 3 bought the bell before the cycle; 2 bought gloves on the bell's day and again later.
    assert rows(journeys.paths_after_first_cycle(m, max_steps=2, min_pct=60)) == [
        ("5", 2, 3.0), ("5>6", 2, 5.0), ("6", 2, 3.5), ("6>6", 2, 7.5)]


def test_buyers_of_any_period_are_near_the_exact_count(spark, out_root):
    stored = jobs.store_buyer_sketches(spark, data_dir("sf0.01"), out_root)
    exact = (load_model(spark, data_dir("sf0.01")).enriched_sales().where("customer_key is not null and order_date is not null")
             .select("customer_key", "category_key", F.trunc("order_date", "month").cast("string").alias("month")).distinct().toPandas())
    found = approx.buyers_in_periods(stored)
    assert "order_lines" not in plan_text(found)
    for r in found.where("day(first_month) = 1 and month(first_month) in (1, 8)").collect():
        own = exact[(exact.month >= str(r.first_month)) & (exact.month <= str(r.last_month))]
        n = (own if r.category_key is None else own[own.category_key == r.category_key]).customer_key.nunique()
        assert abs(r.customers_approx - n) <= 0.05 * n
    one = approx.buyers_in_periods(stored, "2021-03-01", "2021-04-01").where("category_key is null").count()
    assert one == 3


def test_equal_prices_take_the_smaller_subcategory(model):
    m = model([("A", "2021-01-01", 7, 1)])
    assert m.catalogue.where("product_key = 7").first().subcategory_key == 5


def test_reports_read_a_named_database(spark, model, out_root):
    m = model([("A", "2021-01-01", 1, 1), ("B", "2021-01-02", 5, 1)])
    for _ in range(2):
        source = jobs.store_database(spark, m.tables_dir, "shop", out_root)
    assert rows(reports.category_summary(spark, source)) == rows(reports.category_summary(spark, m.tables_dir))
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_sales_database(spark, m.tables_dir, "shop", out_root).collect()}
    assert profile["order_lines", "customer_key"] == (2, 0, 1, 2) and profile["return_lines", "product_key"] == (0, 0, 0, 0)
    assert profile["product_lookup", "product_key"] == (6, 0, 5, 2) and profile["customer_lookup", "gender"] == (0, 0, 0, 0)
