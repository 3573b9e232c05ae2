"""Boilerplate lines: those on too large a share of one site's pages.

For each host, the different texts that contain a line are divided by all of the
host's different texts. Lines above the ratio are dropped from every page of that
host. With a ratio r, a host has at most (its mean lines a page) / r such lines, so
the list that pages are compared with stays short however many pages there are.

The lines of an article that a site carries in many slightly different versions are
no boilerplate. Nearly all of such a text is shared, while a page with content of its
own has something besides the lines that it shares. A line counts only if more than a
quarter of the texts that hold it are pages of the second kind.

Results for odd rows: a null text stays null, and a page that holds only boilerplate
stays as it is. Pages without a host belong to no site and stay as they are. Copies
of a text count once. Lines without a word are never dropped. Texts and lines are
compared by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored

WORD_CHAR = r"[^\x20\x09-\x0D]"


#: Texts of one site that are shared beyond this are versions of each other: two of them are 80 per cent alike.
SHARED_IN_VERSIONS = 8 / 9


def _texts(pages: DataFrame, host: str, text: str) -> DataFrame:
    """(site, digest, lines): the different texts of each host, with their lines' hashes and lengths."""
    known = pages.select(F.col(host).alias("site"), F.col(text).alias("text")).where("site is not null and text is not null")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHAR))
    described = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("length")))
    return known.select("site", F.xxhash64("text").alias("digest"), F.array_distinct(described).alias("lines")).distinct()


def boilerplate(pages: DataFrame, host: str, text: str, ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """Per host, the hashes of the lines in more than ``ratio`` of its different texts and in ``least_pages``."""
    texts = stored(_texts(pages, host, text), "site-texts")
    total = texts.groupBy("site").agg(F.count("*").alias("total"))
    holding = (texts.select("site", F.explode("lines.line").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_pages))
    shared = stored(holding.join(total, "site").where(F.col("n") > ratio * F.col("total"))
                    .groupBy("site").agg(F.collect_list("line").alias("shared")), "shared-lines")

    def length(lines: Column | str) -> Column:
        return F.aggregate(lines, F.lit(0), lambda sum_, x: sum_ + x["length"])

    among = F.filter("lines", lambda x: F.array_contains("shared", x["line"]))
    has_own = length("among") <= SHARED_IN_VERSIONS * length("lines")
    return (texts.join(shared, "site").select("site", "lines", among.alias("among"))
            .select("site", has_own.alias("has_own"), F.explode("among.line").alias("line"))
            .groupBy("site", "line").agg(F.count("*").alias("n"), F.count_if("has_own").alias("own"))
            .where(4 * F.col("own") > F.col("n")).groupBy("site").agg(F.collect_list("line").alias("dropped")))


def without_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.01,
                        least_pages: int = 5) -> DataFrame:
    """``pages`` with the same columns, less the boilerplate lines in ``text``."""
    found = stored(boilerplate(pages, host, text, ratio, least_pages), "boilerplate")
    site, dropped = _free("site", pages), _free("dropped", pages)
    found = found.toDF(site, dropped)
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains(dropped, F.xxhash64(line)))
    less = _free("less", pages)
    joined = pages.join(found, F.col(host) == F.col(site), "left").withColumn(
        less, F.when(F.col(dropped).isNotNull(), F.array_join(lines, "\n")))
    kept: Column = F.when(F.col(less).rlike(WORD_CHAR), F.col(less)).otherwise(F.col(text))
    return joined.select(*(kept.alias(text) if c == text else F.col(c) for c in pages.columns))


def _free(name: str, frame: DataFrame) -> str:
    while name in frame.columns:
        name += "_"
    return name
