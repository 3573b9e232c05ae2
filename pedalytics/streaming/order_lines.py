"""Structured Streaming over order-line files as they land.

Two restartable jobs read a folder of order-line files with a declared schema:

- :func:`run_sales_ingest` appends clean sales lines, one per
  (order_number, order_line_item), keeping the copy that arrived first (the
  feed lands in ``loaded_at`` order) and dropping copies however late they
  come; rows with NULL order_quantity go to a quarantine table.
- :func:`run_monthly_kpis` keeps monthly lines, units and revenue current,
  revising a past month when a late line for it arrives.

Progress lives in checkpoint folders, so a stop and restart resumes where the
last committed micro-batch ended. Every micro-batch writes into a folder named
by its batch id with mode "overwrite", so a batch replayed after a failure
replaces its own output instead of repeating it. Deduplication state is kept
in the state store, keyed by the line. It holds every line ever seen, so it is
kept in RocksDB, on disk; ``state_store=None`` takes the session's own provider.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions.measures import MONEY, line_amount
from pedalytics.sources.tables import ORDER_LINES, SalesModel

LINE_KEY = ["order_number", "order_line_item"]
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One bound for all partitions of an executor, instead of buffers for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look up each line once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def order_line_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files under ``source_dir`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(ORDER_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


@contextmanager
def _use_state_store(spark: SparkSession, state_store: str | None) -> Iterator[None]:
    """Streams started within use this state store; the session's own settings then come back."""
    if state_store not in (None, "rocksdb"):
        raise ValueError("state_store must be None or 'rocksdb'")
    settings = ROCKSDB if state_store else {}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per line, its earliest copy and when it was first and last seen.

    In update mode a micro-batch emits every line it touched; a line is new in
    that batch exactly when it was first seen in it.
    """
    others = [c for c in lines.columns if c not in LINE_KEY + ["loaded_at"]]
    return (lines.withColumn("_seen", F.current_timestamp())
            .groupBy(*LINE_KEY)
            .agg(F.min(F.struct("loaded_at", *others)).alias("r"),
                 F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen")))


def run_sales_ingest(spark: SparkSession, source_dir: str, sales_path: str,
                     quarantine_path: str, checkpoint_root: str,
                     max_files_per_trigger: int | None = None,
                     state_store: str | None = "rocksdb") -> DataFrame:
    """Process every file now in ``source_dir`` and return the clean sales table.

    Runs with an available-now trigger: it consumes what has landed since the
    last run, commits, and stops. Call it again when more files land.
    """
    stream = order_line_stream(spark, source_dir, max_files_per_trigger)
    columns = [f.name for f in ORDER_LINES.fields]

    def write_new_lines(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("first_seen") == F.col("last_seen"))
               .select(*LINE_KEY, "r.*").select(*columns))
        new.write.mode("overwrite").parquet(f"{sales_path}/batch_id={batch_id}")

    with _use_state_store(spark, state_store):
        clean = (first_arrivals(stream.where(F.col("order_quantity").isNotNull()))
                 .writeStream.outputMode("update")
                 .option("checkpointLocation", f"{checkpoint_root}/sales")
                 .foreachBatch(write_new_lines)
                 .trigger(availableNow=True).start())
    quarantine = (stream.where(F.col("order_quantity").isNull())
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine")
                  .trigger(availableNow=True).start(quarantine_path))
    clean.awaitTermination()
    quarantine.awaitTermination()
    stored = _read_batches(spark, sales_path)
    if stored is None:
        return spark.createDataFrame([], ORDER_LINES)
    return stored.select(*columns)


def monthly_delta(new_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Monthly lines, units and revenue of lines first seen in one micro-batch."""
    priced = new_lines.join(catalogue.select("product_key", "product_price"), "product_key",
                            "left")
    return (priced.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("order_quantity").cast("bigint").alias("units"),
                 F.sum(line_amount("order_quantity", "product_price")).cast(MONEY)
                 .alias("revenue")))


def add_totals(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Monthly totals plus a delta; revenue stays NULL while no priced line exists."""
    if current is None:
        return delta
    keys = ["year", "month"]
    both = current.alias("c").join(delta.alias("d"), keys, "full")

    def plus(name: str, cast: str):
        c, d = F.col(f"c.{name}"), F.col(f"d.{name}")
        return (F.when(c.isNull(), d).when(d.isNull(), c).otherwise(c + d)).cast(cast).alias(name)

    return both.select(*keys, plus("lines", "bigint"), plus("units", "bigint"),
                       plus("revenue", MONEY))


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    stored = _read_batches(spark, path)
    if stored is None:
        return None
    earlier = stored.where(F.col("version") < batch_id)
    latest = earlier.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return earlier.where(F.col("version") == latest).drop("version")


def run_monthly_kpis(spark: SparkSession, source_dir: str, model: SalesModel, kpi_path: str,
                     checkpoint_root: str, max_files_per_trigger: int | None = None,
                     state_store: str | None = "rocksdb") -> DataFrame:
    """Process every file now in ``source_dir`` and return the current monthly totals.

    Lines are de-duplicated as in :func:`run_sales_ingest`; each micro-batch adds
    the totals of its new lines to the months they belong to, however old, and
    stores the whole (small) monthly table as a new version named by the batch
    id. A replayed batch starts again from the version before it.
    """
    stream = order_line_stream(spark, source_dir, max_files_per_trigger)

    catalogue = model.catalogue
    counted = (stream.where(F.col("order_quantity").isNotNull())
               .select(*LINE_KEY, "loaded_at", "order_date", "product_key", "order_quantity"))

    def merge_months(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("r.*")
        current = _latest_before(spark, kpi_path, batch_id)
        merged = add_totals(current, monthly_delta(new, catalogue))
        merged.coalesce(1).write.mode("overwrite").parquet(f"{kpi_path}/version={batch_id}")

    with _use_state_store(spark, state_store):
        query = (first_arrivals(counted)
                 .writeStream.outputMode("update")
                 .option("checkpointLocation", f"{checkpoint_root}/monthly_kpis")
                 .foreachBatch(merge_months)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = _read_batches(spark, kpi_path)
    if stored is None:
        return spark.createDataFrame([], "year int, month int, lines bigint, units bigint, "
                                         "revenue decimal(38,4)")
    latest = stored.agg(F.max("version")).first()[0]
    return (stored.where(F.col("version") == latest)
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "lines", "units",
                    "revenue"))
