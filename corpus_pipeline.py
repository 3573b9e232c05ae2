"""Documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; its result is stored as Parquet before the next begins. All stages but the
last return the columns of ``documents``.

Results for odd rows: rows without an id pass the stages that look for partners;
rows that share an id share its fate there, and of equal rows one stays. Null texts
count as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import decontamination, jaccard_join, prefix_bpe, quality_rules, site_lines
from pedalytics.llm.texts import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the plain counts and look like a language of the corpus."""
    judged, rules = quality_rules.apply_rules(docs)
    return judged.where(rules["kept"]).select(*docs.columns)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that more than a hundredth of a source's different texts share."""
    return site_lines.without_boilerplate(docs)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in the only column of ``ids``."""
    gone = "gone"
    while gone in docs.columns:
        gone += "_"
    return docs.join(ids.toDF(gone), F.col("doc_id") == F.col(gone), "left_anti")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates, and one of equal rows."""
    groups = jaccard_join.near_groups(docs, width=5, percent=80)
    found = stored(groups.where("key is not null").groupBy("key").agg(
        F.max(F.col("key") == F.col("component")).alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "repeated")
    again = found.where("kept").select(F.col("key").alias("doc_id"))
    return _without(docs, found.select("key")).unionByName(docs.join(again, "doc_id", "left_semi").distinct())


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item or more."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(docs, benchmark).select("key").distinct())


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit integers) of each document."""
    ranks = prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", prefix_bpe.encode_column(ranks)("text").alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [("quality rules", quality), ("line dedup", boilerplate_lines), ("n-gram Jaccard join", near_duplicates),
          ("benchmark decontamination", benchmark_passages), ("byte-pair encoding", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"corpus-stage-{k}")
    return docs
