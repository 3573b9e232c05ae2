"""Table sinks: stored results, named views and bucketed layouts.

Plain Parquet tables support neither DELETE nor DROP COLUMN, so cleaning steps
return new DataFrames and write new tables; a path that is being read is never
overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      sort_within: Sequence[str] = (), gather: bool = True) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back.

    With ``partition_by``, rows of one partition are first brought together, and large
    partitions split, so the number of files follows the amount of data. For a few partitions
    of rows that were just shuffled, ``gather=False`` saves that second shuffle: each task
    writes its own file of each partition. A rerun replaces the table rather than appending to it.
    """
    writer_df = df
    order = list(partition_by) + [c for c in sort_within if c not in partition_by]
    if partition_by and gather:
        writer_df = writer_df.hint("rebalance", *map(F.col, partition_by))
    if order:
        writer_df = writer_df.sortWithinPartitions(*order)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so SQL can read it, without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as catalog table ``name`` in ``buckets`` buckets by ``key``, each
    bucket sorted by ``key``, so later joins and aggregates on ``key`` need no shuffle."""
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)
