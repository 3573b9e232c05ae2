"""The text operators applied to a folder of tables.

Each function takes a session and the folder, whose tables ``documents``,
``labels``, ``pages`` and ``benchmark`` are Parquet, and returns its whole result.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import (
    alignment, decontamination, exact_copies, jaccard_join, prefix_bpe, quality_model, quality_rules, site_lines,
    token_frames, toxicity, url_filter,
)
from pedalytics.llm.texts import stored
from pedalytics.sources.workspace import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """A third of all documents, chosen by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def labelled_documents(spark: SparkSession, folder: str, label: str, most: dict[int, int]) -> DataFrame:
    """doc_id, text and ``label`` of documents that models may learn from: at most ``most[k]`` with label k.

    They are drawn from the labels alone. That short list goes to the documents, so no text is shuffled
    to find them."""
    labels = table(spark, folder, "labels").select("doc_id", label).where(~held_out())
    drawn = [labels.where(F.col(label) == k).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in most.items()]
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, drawn)), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with the spans that make it toxic."""
    field = toxicity.learn_field(labelled_documents(spark, folder, "toxic", {1: 500, 0: 1000}))
    found = table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity.toxic_spans(field)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                        "found.spans")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the plain counts and by its distance from its language."""
    judged, rules = quality_rules.apply_rules(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    verdict = [*quality_rules.COUNTS, "base_failed", "kept", "class_distance", "word_distance"]
    return judged.select("doc_id", rules.alias("rules")).select("doc_id", *(f"rules.{c}" for c in verdict))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with the additive model."""
    model = quality_model.learn_quality(labelled_documents(spark, folder, "quality", {1: 9_000, 0: 3_000}))
    scored = table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), quality_model.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document to token files and read the files back."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    out = table_path(spark, f"llm/tokens-{uuid.uuid4().hex}")
    files = token_frames.write_tokens(table(spark, folder, "documents"), out, spec, end_id=1)
    return token_frames.read_tokens(spark, files).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to byte-pair ids and decode the ids, as digests of both."""
    ranks = prefix_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = table(spark, folder, "documents").select("doc_id", prefix_bpe.round_trip_column(ranks)("text").alias("x"))
    return both.select("doc_id", (F.length("x.ids") / 4).cast("long").alias("n_tokens"), F.sha2("x.ids", 256).alias("ids_sha256"),
                       F.sha2("x.decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 per cent alike."""
    return jaccard_join.near_groups(table(spark, folder, "documents"), width=3, percent=90).select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that more than a hundredth of its source's different texts share."""
    return site_lines.without_boilerplate(table(spark, folder, "documents"))


#: Rules for the pages' URLs, as host and beginning of the path.
ALLOWED, BLOCKED = ("org/", "com/fr/"), ("example.org/es/", "example.org/en/1", "com/de/")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), ALLOWED, BLOCKED).withColumnRenamed("key", "page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, with the items they contain."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        F.col("key").alias("doc_id"), F.col("item").cast("long").alias("item_id"), "coverage", "tiles")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many have it."""
    state = table_path(spark, f"llm/texts-{uuid.uuid4().hex}")
    return exact_copies.exact_copies(spark, f"{folder.rstrip('/')}/documents.parquet", state).select(
        F.col("key").alias("doc_id"), F.col("kept.key").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("stays").alias("kept"), F.col("sha256").alias("text_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align two tokenizers' tokens in every document, and weigh the links by their counts in all documents."""
    names = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(names, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(os.path.join(names, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.align_tokens(table(spark, folder, "documents"), spec, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "key", "n_a", "n_b", "links",
                                 digest.alias("groups_sha256")), "alignment")
    n, strength = F.size("links").cast("long"), alignment.link_strength(kept, "row")
    none = F.lit(0).cast("long")
    return kept.select("row", "key", "n_a", "n_b", n.alias("n_links"), "groups_sha256").join(strength, "row", "left").select(
        F.col("key").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
