"""Customer dimension maintenance: latest-version upserts and versioned history.

Both merges touch only the keys present in the incoming batch: rows of other
keys pass through unchanged, and each merge writes the whole table again as a new version. The
result does not depend on the order in which batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("customer_key", "annual_income", "occupation", "email_address")


def latest_versions(versions: DataFrame, key: str = "customer_key",
                    version: str = "updated_at") -> DataFrame:
    """One row per key: the version with the latest ``version`` value, columns unchanged.

    Versions with an equal key and version value are identical copies, so the
    choice among them does not matter. Keys are nearly unique, so rows are
    partitioned by key before the aggregate instead of pre-aggregated map-side.
    """
    cols = [c for c in versions.columns if c != key]
    best = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in cols])).alias("_b")
    return (versions.where(F.col(key).isNotNull()).repartition(key).groupBy(key).agg(best)
            .select(key, *[F.col(f"_b.{c}").alias(c) for c in cols]))


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str = "customer_key",
                  version: str = "updated_at") -> DataFrame:
    """Merge ``batch`` into ``current``: a version replaces the stored row only if later.

    Replaying a batch or merging batches in another order gives the same table.
    """
    batch = batch.select(*(current.columns if current is not None else batch.columns))
    if current is None:
        return latest_versions(batch, key, version)
    touched = batch.select(key).where(F.col(key).isNotNull()).distinct()
    untouched = current.join(touched, key, "left_anti")
    affected = current.join(touched, key, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_versions(affected, key, version))


def version_history(versions: DataFrame, key: str = "customer_key",
                    version: str = "updated_at",
                    columns: tuple[str, ...] = HISTORY_COLUMNS) -> DataFrame:
    """One row per distinct (key, version) with its validity interval.

    ``valid_to`` is the next later version of the same key, NULL for the latest;
    ``is_current`` marks the open version. The window is partitioned by key, and
    a key has only a handful of versions.
    """
    distinct = (versions.where(F.col(key).isNotNull())
                .select(*columns, F.col(version).alias("valid_from"))
                .dropDuplicates([key, "valid_from"]))
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return (distinct.withColumn("valid_to", nxt)
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*columns, "valid_from", "valid_to", "is_current"))


def merge_history(history: DataFrame | None, batch: DataFrame, key: str = "customer_key",
                  version: str = "updated_at",
                  columns: tuple[str, ...] = HISTORY_COLUMNS) -> DataFrame:
    """Add ``batch`` versions to a history table, closing superseded versions.

    Only keys present in the batch are re-computed.
    """
    incoming = version_history(batch, key, version, columns)
    if history is None:
        return incoming
    touched = incoming.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    affected = (history.join(touched, key, "left_semi").drop("valid_to", "is_current")
                .unionByName(incoming.drop("valid_to", "is_current"))
                .withColumnRenamed("valid_from", version))
    return untouched.unionByName(version_history(affected, key, version, columns))
