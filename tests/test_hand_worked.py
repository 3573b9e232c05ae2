"""Results worked out by hand on a few made-up sales."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalytics.functions.measures import exact_ratio, markup_whole
from pedalytics.operators import retention
from pedalytics.plans import mart, reports
from pedalytics.sources import lookup_files
from pedalytics.sources.tables import SCHEMAS, load_model

DAY = dt.date.fromisoformat


@pytest.fixture
def tables(spark, out_root):
    """Three customers, one product of subcategory 5, and two returns."""
    noon = dt.datetime(2021, 5, 1, 12)
    sales = [("SO1", "2021-01-05", 1, 10, 2), ("SO2", "2021-01-20", 1, 11, 1), ("SO3", "2021-03-02", 1, 10, 4),
             ("SO4", "2021-02-03", 1, 12, 1), ("SO4", "2021-02-03", 1, 12, 1), ("SO5", "2021-03-09", 1, 12, None)]
    data = {
        "order_lines": [(n, DAY(d), DAY(d), i, 7, c, 1, q, noon) for n, d, i, c, q in sales],
        "return_lines": [(DAY("2021-02-10"), 1, 7, 1), (DAY("2021-03-10"), 1, 7, 1)],
        "product_lookup": [(7, 5, "s", "p", "m", "d", "c", "z", "y", Decimal(1), Decimal(2))],
        "subcategory_lookup": [(5, "Bells", 2)], "category_lookup": [(2, "Gear")],
        "territory_lookup": [(1, "r", "c", "k")], "customer_lookup": []}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{out_root}/{name}.parquet")
    return out_root


def test_cohort_retention(spark, tables):
    found = [tuple(r) for r in retention.customer_cohort_retention(load_model(spark, tables)).collect()]
    jan, feb, mar = (DAY(f"2021-0{m}-01") for m in (1, 2, 3))
    assert sorted(found) == [(jan, feb, 1, 2, 0, Decimal("0.0000")), (jan, mar, 2, 2, 1, Decimal("50.0000")),
                             (feb, mar, 1, 1, 0, Decimal("0.0000"))]


def test_return_lag(spark, tables):
    found = [tuple(r) for r in retention.return_lag_by_subcategory(load_model(spark, tables)).collect()]
    assert sorted(found) == [(5, 1, DAY("2021-02-01"), 1, 1, 3, Decimal("33.3333")),
                             (5, 1, DAY("2021-03-01"), 1, 2, 4, Decimal("50.0000"))]


def test_mart_counts_and_follows_its_source(spark, tables, out_root):
    summary = {r.table_name: tuple(r)[1:] for r in mart.refresh_sales_mart(spark, tables, f"{out_root}/mart").collect()}
    assert summary["sales"] == (6, 1, 1, 4) and summary["returns"] == (2, 0, 0, 2) and len(summary) == 7
    before = mart.feed_state(spark, tables)
    load_model(spark, tables).raw("return_lines").limit(1).write.mode("append").parquet(f"{tables}/return_lines.parquet")
    assert mart.feed_state(spark, tables) != before
    again = {r.table_name: r.rows_stored for r in mart.refresh_sales_mart(spark, tables, f"{out_root}/mart").collect()}
    assert again["returns"] == 3


def test_a_failed_build_leaves_the_last_mart_in_use(spark, tables):
    assert reports.customer_cohort_retention(spark, tables).count() == 3
    broken = f"{tables}/order_lines.parquet/part-broken.parquet"
    with open(broken, "wb") as file:
        file.write(b"not parquet")
    with pytest.raises(Exception):
        mart.refresh_sales_mart(spark, tables)
    assert reports.customer_cohort_retention(spark, tables).count() == 3


def test_builds_at_once_keep_apart_and_a_new_folder_time_changes_nothing(spark, tables, out_root):
    with ThreadPoolExecutor(2) as pool:
        found = list(pool.map(lambda _: mart.refresh_sales_mart(spark, tables, f"{out_root}/mart").collect(), range(2)))
    assert sorted(found[0]) == sorted(found[1]) and len(found[0]) == 7
    before = mart.feed_state(spark, tables)
    os.utime(f"{tables}/order_lines.parquet", (1, 1))
    assert mart.feed_state(spark, tables) == before


def test_exact_rounding(spark):
    row = spark.range(1).select(
        markup_whole(F.lit(Decimal("3426.24")), F.lit(Decimal("2752.00"))).alias("half"),
        exact_ratio(F.lit(100), F.lit(2_000_001)).alias("small")).first()
    assert row.half == 25 and row.small == Decimal("0.0000")


def test_long_lookups_and_line_breaks_survive_the_exchange(spark, out_root):
    names = spark.range(100_001).select(F.col("id").cast("int").alias("category_key"), F.when(
        F.col("id") == 5, "two\nlines").otherwise(F.concat(F.lit("c"), "id")).alias("category_name"))
    lookup_files.write_csv_table(names, f"{out_root}/csv")
    back = lookup_files.read_csv_table(spark, f"{out_root}/csv", lookup_files.CATEGORY_FILE_SCHEMA)
    assert back.count() == 100_001 and back.exceptAll(names).isEmpty()
