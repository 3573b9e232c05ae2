"""Batch jobs: file format round trips, reruns, merges in any order, bucketing."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from pedalytics.operators import dimensions
from pedalytics.plans import jobs
from pedalytics.sources import lookup_files
from pedalytics.sources.tables import CUSTOMER_LOOKUP, load_model
from pedalytics.sources.workspace import table_path
from tests.frames import data_dir, normalise, plan_text


def test_lookup_files_in_exchange_format(spark, out_root):
    out = jobs.load_lookup_files(spark, data_dir("odd"), out_root)
    assert out.count() == 37
    folder = table_path(spark, "category_lookup_csv", out_root, data_dir("odd"))
    (path,) = glob.glob(os.path.join(folder, "*.csv"))
    raw = open(path, "rb").read()
    assert raw.startswith(b"category_key,category_name\r\n")
    assert not raw.startswith(b"\xef\xbb\xbf")
    assert raw.count(b"\r\n") == 5 and raw.count(b"\n") == 5
    assert spark.table("category_lookup_file").count() == 4


def test_csv_round_trip_keeps_spaces_commas_and_quotes(spark):
    # Made-up names with outer spaces, a comma, a quote and an accent.
    names = ["  Cycles ", "Parts, small", 'Gear "pro"', "Vêtements", ""]
    df = spark.createDataFrame(list(enumerate(names, 1)), lookup_files.CATEGORY_FILE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cats")
    lookup_files.write_csv_table(df, path)
    back = lookup_files.read_csv_table(spark, path, lookup_files.CATEGORY_FILE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    text = open(glob.glob(os.path.join(path, "*.csv"))[0], "rb").read().decode()
    assert '"Parts, small"' in text and '"Gear ""pro"""' in text and "2,\"Parts" in text
    assert "\n  Cycles \r" not in text and "1,  Cycles \r\n" in text


def test_ingest_report_and_rerun_replaces(spark, out_root):
    tables = data_dir("odd")
    first = jobs.run_order_lines_ingest(spark, tables, out_root)
    n = first.clean.count()
    again = jobs.run_order_lines_ingest(spark, tables, out_root)
    assert again.clean.count() == n
    (r,) = again.report.collect()
    assert r["rows_read"] == r["rows_kept"] + r["rows_quarantined"] + r["rows_dropped_as_copies"]
    assert r["rows_kept"] == n and r["rows_quarantined"] == again.quarantine.count() > 0
    parts = glob.glob(os.path.join(table_path(spark, "sales_clean", out_root, tables),
                                   "order_year=*", "order_month=*"))
    assert len(parts) >= 30


def test_returns_rerun_is_not_doubled(spark, out_root):
    tables = data_dir("odd")
    n = load_model(spark, tables).raw("return_lines").count()
    jobs.ingest_return_lines(spark, tables, out_root)
    assert jobs.ingest_return_lines(spark, tables, out_root).count() == n


def _versions(spark):
    rows = []
    t = dt.datetime(2021, 1, 1)
    for key, day, income in [(1, 0, "10"), (1, 5, "20"), (1, 9, "30"), (2, 1, "40"),
                             (2, 1, "40"), (3, 2, "50"), (3, 7, "60")]:
        rows.append(tuple({"customer_key": key, "first_name": "A", "last_name": "B",
                           "annual_income": Decimal(income), "occupation": f"o{day}",
                           "updated_at": t + dt.timedelta(days=day)}.get(f.name)
                          for f in CUSTOMER_LOOKUP.fields))
    return spark.createDataFrame(rows, CUSTOMER_LOOKUP)


def test_upsert_any_order_and_replay(spark):
    versions = _versions(spark)
    parts = [versions.where(F.dayofmonth("updated_at") % 3 == r) for r in range(3)]
    expected = normalise(dimensions.latest_versions(versions).collect())
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0, 1]):
        root = tempfile.mkdtemp(prefix="dim-")
        out = jobs.upsert_customer_batches(spark, [parts[i] for i in order], root)
        assert normalise(out.select(*versions.columns).collect()) == expected
    latest = {r["customer_key"]: r["annual_income"] for r in out.collect()}
    assert latest == {1: Decimal("30.00"), 2: Decimal("40.00"), 3: Decimal("60.00")}


def test_history_intervals_any_order(spark):
    versions = _versions(spark)
    parts = [versions.where(F.col("customer_key") != 1), versions.where(F.col("customer_key") == 1)]
    one_go = normalise(dimensions.version_history(versions).collect())
    root = tempfile.mkdtemp(prefix="hist-")
    merged = jobs.merge_customer_history_batches(spark, parts[::-1] + parts[:1], root)
    assert normalise(merged.collect()) == one_go
    hist = sorted((r["customer_key"], r["valid_from"], r["valid_to"], r["is_current"])
                  for r in merged.collect())
    assert [h[3] for h in hist if h[0] == 1] == [False, False, True]
    assert hist[0][2] == hist[1][1]
    assert len([h for h in hist if h[0] == 2]) == 1


def test_bucketed_layout_avoids_shuffle(spark, out_root):
    df = jobs.bucketed_sales_layout(spark, data_dir("odd"), buckets=8, out_root=out_root,
                                    table_name="sales_by_product_test")
    plan = plan_text(df.groupBy("product_key").count())
    assert "Exchange hashpartitioning" not in plan
    assert df.count() == load_model(spark, data_dir("odd")).sales.count()


def test_feeds_keep_separate_tables(spark, out_root):
    # A merge job run on one feed and then another must not mix their versions.
    small, odd = data_dir("sf0.001"), data_dir("odd")
    n_small = jobs.customer_dimension_history(spark, small, out_root).count()
    n_odd = jobs.customer_dimension_history(spark, odd, out_root).count()
    assert jobs.customer_dimension_history(spark, small, out_root).count() == n_small
    assert jobs.customer_dimension_history(spark, odd, out_root).count() == n_odd
    assert table_path(spark, "customer_history", out_root, small) != \
        table_path(spark, "customer_history", out_root, odd)
