"""The sales mart: clean tables stored once, which the reports read.

Every build writes a fresh folder. When all its tables are complete, a small file
is switched to name that folder and the state of the raw files it was made from.
Builds at the same time never touch each other's files, and one that fails leaves
the last complete mart in use. A report reads all its tables from one mart.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.sources.sinks import materialize_table
from pedalytics.sources.tables import DATABASE, SCHEMAS, SalesModel, brought_together, load_model, read_table
from pedalytics.sources.workspace import table_path

LOG = logging.getLogger(__name__)

SOURCES = {"sales": "order_lines", "returns": "return_lines", "customers": "customer_lookup",
           "products": "product_lookup", "subcategories": "subcategory_lookup",
           "categories": "category_lookup", "territories": "territory_lookup"}


def feed_state(spark: SparkSession, tables_dir: str) -> str:
    """A short name for the present state of the raw tables, told by each file's path, size and time."""
    files = []
    for name in SCHEMAS:
        if tables_dir.startswith(DATABASE):
            # A stored table's files have new names each time it is written.
            files += read_table(spark, tables_dir, name).inputFiles()
            continue
        path = _path(spark, os.path.join(tables_dir, f"{name}.parquet"))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found = store.listFiles(path, True) if store.exists(path) else None
        while found is not None and found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:16]


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _published(spark: SparkSession, root: str) -> dict[str, str] | None:
    """The folder of the last complete mart under ``root`` and the state it was made from."""
    path = _path(spark, f"{root}/current.json")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return None
    file = store.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
    finally:
        file.close()


def _publish(spark: SparkSession, root: str, folder: str, state: str) -> None:
    path = _path(spark, f"{root}/current.json")
    file = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        file.write(bytearray(json.dumps({"folder": folder, "state": state}).encode()))
    finally:
        file.close()


def _best(df: DataFrame, key: str, *order) -> DataFrame:
    """Per key, the whole row that comes last by ``order`` (and then by its other columns)."""
    row = F.max(F.struct(*order, F.struct(*df.columns).alias("row"))).alias("best")
    return brought_together(df, key).groupBy(key).agg(row).select("best.row.*")


def _clean(m: SalesModel, table: str) -> DataFrame:
    raw = m.raw(SOURCES[table])
    if table == "sales":
        others = [c for c in raw.columns if c not in ("order_number", "order_line_item", "loaded_at")]
        first = F.min(F.struct("loaded_at", *others)).alias("first")
        return (brought_together(raw, "order_number", "order_line_item").where("order_quantity is not null")
                .groupBy("order_number", "order_line_item").agg(first)
                .select("order_number", "order_line_item", "first.*")
                .select(*raw.columns, F.year("order_date").alias("order_year")))
    if table == "customers":
        return _best(raw, "customer_key", "updated_at")
    if table == "products":
        return _best(raw, "product_key", "product_price", (-F.col("subcategory_key")).alias("smaller"))
    return raw


def _build(spark: SparkSession, tables_dir: str, out_root: str | None) -> str:
    """The folder of a mart of the present raw tables, built if there is none."""
    marts, state = table_path(spark, "mart", out_root, tables_dir), feed_state(spark, tables_dir)
    current = _published(spark, marts)
    if current and current["state"] == state:
        return current["folder"]
    root = f"{marts}/{uuid.uuid4().hex}"
    m, summary = load_model(spark, tables_dir), None
    for table, source in SOURCES.items():
        sales = table == "sales"
        stored = materialize_table(_clean(m, table), f"{root}/{table}", ["order_year"] if sales else [],
                                   ["order_date"] if sales else [], gather=False)
        rejected = F.count_if(F.col("order_quantity").isNull()) if sales else F.lit(0).cast("bigint")
        if sales:
            materialize_table(m.raw(source).where("order_quantity is null"), f"{root}/sales_rejected")
        counts = m.raw(source).agg(F.count(F.lit(1)).alias("rows_read"), rejected.alias("rows_rejected"))
        kept = stored.agg(F.count(F.lit(1))).scalar()
        row = counts.select(F.lit(table).alias("table_name"), "rows_read", "rows_rejected",
                            (F.col("rows_read") - F.col("rows_rejected") - kept).alias("rows_repeated"),
                            kept.alias("rows_stored"))
        summary = row if summary is None else summary.unionByName(row)
    materialize_table(summary.coalesce(1), f"{root}/summary")
    _publish(spark, marts, root, state)
    return root


def refresh_sales_mart(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the seven clean tables unless the mart of the present raw tables is there; returns,
    per table, how many rows were read, rejected, left out as repeats and stored."""
    return spark.read.parquet(f"{_build(spark, tables_dir, out_root)}/summary")


def stored_model(spark: SparkSession, tables_dir: str) -> SalesModel:
    """A model whose clean tables come from the mart, which the first use builds.

    If changed raw tables cannot be read, the last complete mart stays in use."""
    found: list[str] = []

    def stored(table: str) -> DataFrame:
        if not found:
            try:
                found.append(_build(spark, tables_dir, None))
            except (PySparkException, Py4JJavaError) as error:
                current = _published(spark, table_path(spark, "mart", None, tables_dir))
                if current is None:
                    raise
                LOG.warning("reports read the last complete mart, since a new one failed: %s", error)
                found.append(current["folder"])
        return spark.read.parquet(f"{found[0]}/{table}")

    return load_model(spark, tables_dir, stored=stored)
