"""Physical plans: no Python evaluation, no pair-producing joins, pruned and pushed scans."""

import inspect
import re

import pytest

from pedalytics.operators import trends
from pedalytics.plans import reports
from pedalytics.sources.tables import load_model
from tests.frames import data_dir, plan_text

REPORTS = [n for n, f in inspect.getmembers(reports, inspect.isfunction)
           if f.__module__ == reports.__name__ and n != "customer_rfm_clusters"]


@pytest.fixture(scope="module")
def plans(spark):
    return {n: plan_text(getattr(reports, n)(spark, data_dir("sf0.01"))) for n in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only_and_pair_free(plans, name):
    plan = plans[name]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize("name", REPORTS)
def test_fact_scan_reads_only_needed_columns(plans, name):
    for schema in re.findall(r"order_lines\.parquet.*?ReadSchema: (struct<[^>]*>)", plans[name],
                             flags=re.S):
        if name in ("order_line_duplicate_audit", "stock_to_order_days"):
            continue
        assert "stock_date" not in schema, f"{name} reads stock_date: {schema}"


def test_clean_lines_push_quantity_filter(spark):
    plan = plan_text(trends.kpi_summary(load_model(spark, data_dir("sf0.01"))))
    assert "PushedFilters: [IsNotNull(order_quantity)]" in plan


def test_period_reports_filter_the_stored_sales(plans):
    plan = plans["top_products_in_period"]
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in plan
    assert "hashpartitioning(order_number" not in plan


def test_reports_find_the_latest_date_without_a_shuffle_by_line(plans):
    for name in ("churn_risk_customers", "loyal_customers", "cross_sell_customers"):
        assert "hashpartitioning(order_number" not in plans[name]


def test_sold_products_are_reduced_before_the_anti_join(plans):
    plan = plans["unsold_products"]
    assert re.search(r"LeftAnti.*HashAggregate.*keys=\[product_key", plan, flags=re.S) or \
        plan.count("HashAggregate") >= 4


def test_ranking_limits_groups_before_shuffle(plans):
    assert "WindowGroupLimit" in plans["top_customers_by_country"]


def test_lookups_are_broadcast(plans):
    assert "BroadcastHashJoin" in plans["country_performance"]
    assert "SortMergeJoin" not in plans["country_performance"]
