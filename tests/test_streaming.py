"""Streaming jobs over files landing in loaded_at order, with a restart per landing."""

import os
import tempfile

from pyspark.sql import functions as F

from pedalytics.plans.jobs import clean_order_lines
from pedalytics.sources.tables import load_model
from pedalytics.streaming.order_lines import run_monthly_kpis, run_sales_ingest
from tests.frames import data_dir, normalise


def _land(lines, root, bounds):
    """Write the rows of each [lo, hi) loaded_at slice as one landing; yield after each."""
    for i, (lo, hi) in enumerate(bounds):
        cond = F.col("loaded_at") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        lines.where(cond).coalesce(1).write.parquet(os.path.join(root, "landing", f"c{i}"))
        yield


def _bounds(lines, n):
    r = lines.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
    step = (r["b"] - r["a"]) / n
    return [(r["a"] + step * i, r["a"] + step * (i + 1) if i < n - 1 else None)
            for i in range(n)]


def test_stream_ingest_equals_batch_after_restarts(spark):
    m = load_model(spark, data_dir("odd"))
    lines = m.raw("order_lines")
    root = tempfile.mkdtemp(prefix="stream-")
    args = [os.path.join(root, p) for p in ("landing", "sales", "quarantine", "ck")]
    out = None
    for _ in _land(lines, root, _bounds(lines, 3)):
        out = run_sales_ingest(spark, *args)
    again = run_sales_ingest(spark, *args)  # nothing new: a restart changes nothing
    expected, quarantine = clean_order_lines(lines)
    assert normalise(out.collect()) == normalise(expected.collect())
    assert again.count() == out.count()
    assert spark.read.parquet(args[2]).count() == quarantine.count()


def test_stream_kpis_equal_batch_totals(spark):
    m = load_model(spark, data_dir("odd"))
    lines = m.raw("order_lines")
    root = tempfile.mkdtemp(prefix="stream-kpi-")
    out = None
    for _ in _land(lines, root, _bounds(lines, 3)):
        out = run_monthly_kpis(spark, os.path.join(root, "landing"), m,
                               os.path.join(root, "kpis"), os.path.join(root, "ck"))
    priced = m.sales.join(m.catalogue.select("product_key", "product_price"), "product_key",
                          "left").where(F.col("order_date").isNotNull())
    expected = (priced.groupBy(F.year("order_date").alias("year"),
                               F.month("order_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("order_quantity").cast("bigint").alias("units"),
                     F.sum(F.col("order_quantity") * F.col("product_price"))
                     .cast("decimal(38,4)").alias("revenue")))
    assert normalise(out.collect()) == normalise(expected.collect())


def test_seen_lines_are_kept_on_disk_and_the_session_stays_as_it_was(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    m, before = load_model(spark, data_dir("odd")), spark.conf.get(provider, None)
    root = tempfile.mkdtemp(prefix="stream-state-")
    for _ in _land(m.raw("order_lines"), root, _bounds(m.raw("order_lines"), 1)):
        run_monthly_kpis(spark, os.path.join(root, "landing"), m, os.path.join(root, "kpis"), os.path.join(root, "ck"))
    with open(os.path.join(root, "ck", "monthly_kpis", "offsets", "0")) as progress:
        assert "RocksDBStateStoreProvider" in progress.read()
    assert spark.conf.get(provider, None) == before
