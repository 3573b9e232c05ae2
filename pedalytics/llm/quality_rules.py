"""Quality rules: does a text's distribution of characters and words look like its language?

Every language with enough words for stable shares gets a reference made from all its
documents: how its characters split into classes (:data:`CLASSES`) and how often its
common words occur. A
text is compared with the references by Jensen-Shannon distance, and kept when
it is close to at least one language in both respects. Short texts say little
about a distribution, so texts under a least length are not compared, and the
distance allowed falls with the square root of the number of words. Plain counts (:data:`COUNTS`) catch texts that repeat themselves.

Results for odd rows: a null or empty text has zero counts, fails the least
number of words and is not kept. Only the plain counts decide for documents of a
language without a reference. A document without a language is compared with all.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalytics.llm.texts import WORD, Cache, stored, text_function, window_hashes, word_hash

CLASSES = ("lower-case ASCII", "upper-case ASCII", "digit", "space", "line end", "stop or comma",
           "other mark", "symbol", "lower-case letter beyond ASCII", "upper-case letter beyond ASCII",
           "anything else")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
#: Word counts that :func:`distances` holds at once, so that its memory does not grow with the languages.
COUNTS_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class Limits:
    """When a text fails. Distances run from 0 (equal) to 1 (nothing in common); a text of n
    words may lie ``distance + noise / sqrt(n)`` away from its language."""

    min_words: int = 20
    max_repeated_percent: int = 30
    min_words_to_compare: int = 20
    class_distance: float = 0.17
    class_noise: float = 1.0
    word_distance: float = 0.22
    word_noise: float = 1.8


@dataclass(frozen=True)
class References:
    """Per language: the share of each character class, and its common words with their shares.
    The last share of ``words`` is that of all other words."""

    classes: dict[str, np.ndarray] = field(default_factory=dict)
    words: dict[str, tuple[list[str], np.ndarray]] = field(default_factory=dict)


def _class_of(char: str) -> int:
    if char in " \t":
        return 3
    if char in "\n\r\v\f":
        return 4
    if char in ".,":
        return 5
    if char in SYMBOLS:
        return 7
    kind = unicodedata.category(char)
    if kind == "Nd":
        return 2
    if kind[0] == "P" or kind[0] == "S":
        return 6
    if kind in ("Lu", "Lt"):
        return 1 if char < "\x80" else 9
    if kind[0] == "L":
        return 0 if char < "\x80" else 8
    return 10


#: The class of each character of the first plane; the rest is "anything else".
CLASS_TABLE = np.array([_class_of(chr(c)) for c in range(0x10000)], np.uint8)


def class_counts(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(CLASS_TABLE.take(points, mode="clip") if len(points) else [],
                       minlength=len(CLASSES))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between the rows of ``p`` and the distribution ``q``."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def plain_counts(texts: list[str], words: list[list[str]], hashes: Cache) -> np.ndarray:
    """:data:`COUNTS` of each text. A repeated word lies in an eight-word window that
    occurs at least twice in its text."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    out[:, 0] = sizes
    for i, text in enumerate(texts):
        out[i, 1] = len(text) - sum(map(text.count, SPACES))
        out[i, 2] = sum(map(text.count, SYMBOLS))
        lines = [x for x in text.split("\n") if WORD.search(x)] if "\n" in text else ()
        out[i, 3] = len(lines) - len(set(lines))
    total = int(sizes.sum())
    if total < WINDOW:
        return out
    codes = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, total)
    row = np.repeat(np.arange(len(texts)), sizes)
    windows = window_hashes(codes, WINDOW)
    inside = row[:len(windows)] == row[WINDOW - 1:]
    start = np.flatnonzero(inside)
    keys = windows[start] ^ (row[start].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = start[order[np.r_[same, False] | np.r_[False, same]]]
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    out[:, 4] = np.bincount(row[np.cumsum(edges[:-1]) > 0], minlength=len(texts))
    return out


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang",
                        common: int = 60, least_words: int = 1000) -> References:
    """References from every word of every document, with ``common`` words each, for the languages
    that have ``least_words``, however small their share of the corpus."""
    known = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def tally() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array([[len(WORD.findall(t)), *class_counts(t)] for t in texts], pa.list_(pa.int64()))

    counts = known.select("lang", text_function(tally, "array<long>")("text").alias("n"))
    sums = stored(counts.groupBy("lang").agg(F.sum(F.col("n")[0]).alias("total"), F.array(
        *(F.sum(F.col("n")[k + 1]) for k in range(len(CLASSES)))).alias("classes")), "languages")
    large = sums.where(F.col("total") >= least_words).orderBy("lang").collect()
    refs = References()
    if not large:
        return refs
    words = (known.where(F.col("lang").isin([r.lang for r in large]))
             .select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = words.withColumn("place", place).where(F.col("place") <= common).orderBy("lang", "place").toPandas()
    for r in large:
        own = top[top.lang == r.lang]
        shares = own.n.to_numpy() / r.total
        refs.classes[r.lang] = np.array(r.classes) / sum(r.classes)
        refs.words[r.lang] = (own.word.tolist(), np.r_[shares, max(0.0, 1 - shares.sum())])
    return refs


def distances(texts: list[str], words: list[list[str]], refs: References) -> tuple[np.ndarray, np.ndarray]:
    """Per text and language: the distances of its character classes and of its common words."""
    if len(texts) > 1 and len(texts) * sum(len(ws) for ws, _ in refs.words.values()) > COUNTS_AT_ONCE:
        half = len(texts) // 2
        parts = distances(texts[:half], words[:half], refs), distances(texts[half:], words[half:], refs)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    classes = np.array([class_counts(t) for t in texts], float).reshape(-1, len(CLASSES))
    classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1)
    by_class = np.empty((len(texts), len(refs.classes)))
    by_word = np.empty_like(by_class)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    places = {w: k for k, w in enumerate(dict.fromkeys(w for ws, _ in refs.words.values() for w in ws))}
    row = np.repeat(np.arange(len(texts)), sizes)
    code = np.fromiter((places.get(w, len(places)) for ws in words for w in ws), np.int64, len(row))
    width = len(places) + 1
    counts = np.bincount(row * width + code, minlength=len(texts) * width).reshape(len(texts), width)
    for k, name in enumerate(refs.classes):
        by_class[:, k] = divergence(classes, refs.classes[name])
        own, shares = refs.words[name]
        seen = counts[:, [places[w] for w in own]]
        seen = np.c_[seen, sizes - seen.sum(axis=1)] / np.maximum(sizes, 1)[:, None]
        by_word[:, k] = divergence(seen, shares)
    return by_class, by_word


RULES_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [
    T.StructField("class_distance", T.DoubleType()), T.StructField("word_distance", T.DoubleType()),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def judged(refs: References, limits: Limits = Limits()):
    """A column function: text to a struct of counts, distances and the verdict."""

    def judge(texts: list[str], hashes: Cache) -> pd.DataFrame:
        words = [WORD.findall(t) for t in texts]
        counts = plain_counts(texts, words, hashes)
        out = pd.DataFrame(counts, columns=list(COUNTS))
        out["class_distance"] = out["word_distance"] = 0.0
        close = np.ones(len(texts), bool)
        if refs.classes:
            by_class, by_word = distances(texts, words, refs)
            noise = 1 / np.sqrt(np.maximum(counts[:, :1], 1))
            fits = ((by_class <= limits.class_distance + limits.class_noise * noise)
                    & (by_word <= limits.word_distance + limits.word_noise * noise))
            close = fits.any(axis=1) | (counts[:, 0] < limits.min_words_to_compare)
            nearest = (by_class + by_word).argmin(axis=1)[:, None]
            out["class_distance"] = np.take_along_axis(by_class, nearest, 1)[:, 0]
            out["word_distance"] = np.take_along_axis(by_word, nearest, 1)[:, 0]
        out["base_failed"] = (out.n_words < limits.min_words) | (
            100 * out.n_repeat_words > limits.max_repeated_percent * out.n_words)
        out["kept"] = ~out.base_failed & close
        return out

    def start():
        hashes = Cache(word_hash)
        return lambda texts: pa.RecordBatch.from_pandas(judge(texts, hashes), preserve_index=False).to_struct_array()

    return text_function(start, RULES_TYPE)


def apply_rules(documents: DataFrame, text: str = "text", lang: str = "lang",
                limits: Limits = Limits()) -> tuple[DataFrame, Column]:
    """``documents`` with one more column, and that column: a struct as in :data:`RULES_TYPE`.

    Its name is free in ``documents``, whatever columns those have."""
    refs = language_references(documents, text, lang)
    name = "rules"
    while name in documents.columns:
        name += "_"
    rules = F.col(name)
    unknown = F.col(lang).isNotNull() & ~F.col(lang).isin(list(refs.classes))
    out = documents.withColumn(name, judged(refs, limits)(F.col(text).cast("string")))
    return out.withColumn(name, rules.withField("kept", rules["kept"] | (unknown & ~rules["base_failed"]))), rules
