"""Exact copies of texts, found by a stream that remembers every text it has seen.

The stream's state has one entry for each different text: a digest, the row that
stays with its stable identifier, where that row's content lies (file and row),
and how many rows had the text. The entries are kept on disk by the state store
and never expire. A later run over the same folder reads only new files and goes
on from there.

Equal digests are a reason to look closer: the full bytes of all texts that share
a digest are compared, and texts that differ are told apart.

Texts are equal if they are identical after each run of ASCII white space became
one space. Results for odd rows: a null text counts as empty, and empty texts are
copies of each other. A row without a key stays only if no copy has one. Of rows
that repeat key and text one stays. An empty folder gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored
from pedalytics.sources.tables import fits_broadcast

#: Where the stream keeps its state: on disk, without space set aside ahead of its use.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: White space that is not a single space already.
LOOSE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Digests sent to every task at most; above it they are joined by a shuffle.
MOST_SENT = 1_000_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _digested(rows: DataFrame, key: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """(content, digest, at): each row's text with white space evened out, and which row it is; rows
    without a key order last."""
    content = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), LOOSE, " ")
    at = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).cast("long").alias("key"),
                  F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select(content.alias("content"), at.alias("at")).withColumn("digest", digest(F.col("content")))


def remember(spark: SparkSession, path: str, state: str, key: str = "doc_id", text: str = "text",
             digest: Callable[[Column], Column] = sha256) -> None:
    """Add the files at ``path`` that the state in folder ``state`` has not seen yet."""
    schema = spark.read.parquet(path).schema
    folder, name = path.rstrip("/").rsplit("/", 1)
    before = {setting: spark.conf.get(setting, None) for setting in STATE_SETTINGS}
    for setting, value in STATE_SETTINGS.items():
        spark.conf.set(setting, value)
    try:
        # As a pattern, the name may be that of a single file as well.
        rows = spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}")
        entries = (_digested(rows, key, text, digest).groupBy("digest")
                   .agg(F.min("at").alias("kept"), F.count("*").alias("n")))
        (entries.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for setting, value in before.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)


def remembered(spark: SparkSession, state: str) -> DataFrame:
    """(digest, kept, n) of every text in the state: the row that stays and how many rows have the text."""
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.min").alias("kept"), F.col("value.count").alias("n"))


def exact_copies(spark: SparkSession, path: str, state: str, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of the Parquet table at ``path``: key, kept (the row that stays: its key, file and row), n (rows
    with this text), stays, and the text's sha256."""
    remember(spark, path, state, key, text, digest)
    entries = stored(remembered(spark, state), "texts-seen")
    rows = _digested(spark.read.parquet(path), key, text, digest)
    repeated = entries.where("n > 1").select("digest")
    if fits_broadcast(repeated, MOST_SENT):
        repeated = F.broadcast(repeated)
    same_bytes = (rows.join(repeated, "digest", "left_semi").groupBy("digest", "content")
                  .agg(F.min("at").alias("kept"), F.count("*").alias("n")))
    clashes = stored(same_bytes.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), "clashes")
    sha = F.sha2("content", 256).alias("sha256")
    found = rows.select("digest", "at", sha).join(entries, "digest")
    if not clashes.isEmpty():
        apart = rows.join(same_bytes.join(clashes, "digest", "left_semi"), ["digest", "content"])
        found = found.join(clashes, "digest", "left_anti").unionByName(apart.select("digest", "at", sha, "kept", "n"))
    return found.select(F.col("at.key").alias("key"), F.struct("kept.key", "kept.file", "kept.row").alias("kept"), "n",
                        (F.col("at") == F.col("kept")).alias("stays"), "sha256")
