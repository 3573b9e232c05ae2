"""Work per task stays bounded as tables grow. All rows are made up for the tests."""

import datetime as dt
import re

import pytest

from pedalytics.operators import bundles, journeys, quality
from pedalytics.plans import mart
from pedalytics.sources import tables
from pedalytics.sources.sinks import materialize_table
from pedalytics.sources.tables import SCHEMAS, load_model
from tests.frames import plan_text

DAY, LOADED = dt.date(2021, 3, 1), dt.datetime(2021, 3, 2)


@pytest.fixture
def model(spark, out_root, monkeypatch):
    """Thirty customers who order a cycle and, three days later, a bell; a task is meant to hold a single row."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1)
    bought = [(f"SO{i}-{p}", DAY + dt.timedelta(d), DAY, 1, p, i, 1, 1, LOADED) for i in range(30) for p, d in ((7, 0), (8, 3))]
    rows = {"order_lines": bought, "customer_lookup": [(i, *[None] * 12, LOADED) for i in range(60)],
            "product_lookup": [(p, s, *[None] * 9) for p, s in ((7, 1), (8, 30))]}
    for name, r in rows.items():
        spark.createDataFrame(r, SCHEMAS[name]).write.parquet(f"{out_root}/{name}.parquet")
    return load_model(spark, out_root)


def plan(df) -> str:
    """The plan without the numbers that tell equal column names apart."""
    return re.sub(r"#\d+L?", "", plan_text(df))


def test_sales_are_cleaned_in_as_many_tasks_as_the_rows_need(model):
    clean = mart._clean(model, "sales")
    assert "hashpartitioning(order_number, order_line_item, 68)" in plan(clean)
    assert clean.count() == 60


def test_sales_are_stored_without_a_second_shuffle(model, out_root):
    clean = mart._clean(model, "sales")
    stored = materialize_table(clean, f"{out_root}/sales", ["order_year"], ["order_date"], gather=False)
    assert stored.count() == 60 and len(stored.inputFiles()) > 10  # each task's own


def test_customers_are_shuffled_once_to_as_many_tasks_as_the_rows_need(model):
    latest = mart._clean(model, "customers")
    assert "hashpartitioning(customer_key, 68)" in plan(latest)
    assert latest.count() == 60


def test_baskets_are_gathered_in_as_many_tasks_as_the_rows_need(model):
    assert "hashpartitioning(order_number, 68)" in plan(bundles.product_bundle_pairs(model))


def test_paths_bring_a_customers_lines_together_once(model):
    found = journeys.paths_after_first_cycle(model)
    assert "hashpartitioning(customer_key, 68)" in plan(found)
    assert [tuple(r) for r in found.collect()] == [("30", 30, 3.0)]


def test_columns_of_many_values_are_counted_in_as_many_tasks_as_they_need(model, monkeypatch):
    monkeypatch.setattr(quality, "MANY_VALUES", 40)
    found = quality.column_profile(model.raw("order_lines"), "order_lines")
    assert "hashpartitioning(column_name, value, 68)" in plan(found)  # order_number alone has so many
    profile = {r.column_name: tuple(r)[2:] for r in found.collect()}
    assert profile["order_number"] == (60, 0, 60, 1) and profile["customer_key"] == (60, 0, 30, 2)
    assert profile["order_quantity"] == (60, 0, 1, 60) and len(profile) == 9
