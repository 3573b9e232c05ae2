"""A learned quality score: a generalised additive model with pairwise interactions.

A text is described by the few shares and counts in :data:`FEATURES`. Boosting
visits the features in turn; each time a shallow tree on that feature alone adds
its leaves to the feature's table, one entry per bin. The strongest pairs of
features then get tables of their own in the same way. A score is the sum of one
entry from each table, so it can be read off feature by feature.

Results for odd rows: a null text counts as empty, and an empty text is scored
like any other, from zero counts. If only one label is known, all texts get the
same score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.quality_rules import class_counts, plain_counts
from pedalytics.llm.texts import WORD, Cache, text_function, word_hash

FEATURES = ("words (log)", "repeated words", "repeated lines", "distinct words", "letters a word",
            "symbols a word", "other marks a word", "stops and commas a word", "digits",
            "upper-case letters", "line ends a word")


def describe(texts: list[str], hashes: Cache) -> np.ndarray:
    """:data:`FEATURES` of each text."""
    words = [WORD.findall(t) for t in texts]
    n, chars, symbols, lines, repeated = plain_counts(texts, words, hashes).T.astype(float)
    classes = np.array([class_counts(t) for t in texts], float).reshape(len(texts), -1)
    distinct = np.fromiter((len(set(w)) for w in words), float, len(words))
    each, letters = np.maximum(n, 1), np.maximum(classes[:, [0, 1, 8, 9]].sum(axis=1), 1)
    return np.column_stack([np.log1p(n), repeated / each, lines / each, distinct / np.sqrt(each), chars / each,
                            symbols / each, classes[:, 6] / each, classes[:, 5] / each,
                            classes[:, 2] / np.maximum(chars, 1), classes[:, [1, 9]].sum(axis=1) / letters,
                            classes[:, 4] / each])


@dataclass(frozen=True)
class AdditiveModel:
    """``edges[f]`` cuts feature f into the bins of ``tables[f]``; ``pairs`` maps (f, g) to a table."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of features."""
        at = self.bins(x)
        total = self.start + sum(t[at[:, f]] for f, t in enumerate(self.tables))
        total = total + sum(t[at[:, f], at[:, g]] for (f, g), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def tree_on_feature(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step for each bin: the values of a tree with ``leaves`` leaves grown best split first."""
    a, b = np.r_[0, np.cumsum(slope)], np.r_[0, np.cumsum(weight)]
    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-12, None)
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi - lo < 2:
                continue
            k = np.arange(lo + 1, hi)
            gain = (_gain(a[k] - a[lo], b[k] - b[lo]) + _gain(a[hi] - a[k], b[hi] - b[k])
                    - _gain(a[hi] - a[lo], b[hi] - b[lo]))
            best = max(best, (float(gain.max()), int(k[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.diff(a[cuts]) / (np.diff(b[cuts]) + 1.0)
    return np.repeat(step, np.diff(cuts))


def tree_on_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross cut of a table into four leaves: what it gains, and its step for each cell."""
    a, b = (np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for t in (slope, weight))

    def four(t: np.ndarray) -> list[np.ndarray]:
        inner, row, col, whole = t[1:-1, 1:-1], t[1:-1, -1:], t[-1:, 1:-1], t[-1, -1]
        return [inner, row - inner, col - inner, whole - row - col + inner]

    if min(slope.shape) < 2:
        return 0.0, np.zeros_like(slope)
    left, right = four(a), four(b)
    gain = sum(_gain(x, y) for x, y in zip(left, right, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    v = [float(x[i, j] / (y[i, j] + 1.0)) for x, y in zip(left, right, strict=True)]
    step = np.empty_like(slope)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = v
    return float(gain[i, j] - _gain(a[-1, -1], b[-1, -1])), step


def fit_additive(x: np.ndarray, y: np.ndarray, max_bins: int = 48, rounds: int = 150, pair_rounds: int = 60,
                 n_pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Cyclic boosting on the log-loss, first of single features and then of the strongest pairs."""
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, f], cuts)) if len(x) else np.empty(0) for f in range(x.shape[1])]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not 0 < y.sum() < len(y):
        return model
    at, total = model.bins(x), np.full(len(y), model.start)

    def push() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            slope, weight = push()
            step = rate * tree_on_feature(np.bincount(at[:, f], slope, len(table)),
                                          np.bincount(at[:, f], weight, len(table)))
            table += step
            total += step[at[:, f]]

    def on_pair(f: int, g: int) -> tuple[float, np.ndarray]:
        shape, (slope, weight) = (len(model.tables[f]), len(model.tables[g])), push()
        cell = at[:, f] * shape[1] + at[:, g]
        return tree_on_pair(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (slope, weight)))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda fg: -on_pair(*fg)[0])
    for f, g in ranked[:n_pairs]:
        model.pairs[f, g] = np.zeros((len(model.tables[f]), len(model.tables[g])))
    for _ in range(pair_rounds):
        for (f, g), table in model.pairs.items():
            step = rate * on_pair(f, g)[1]
            table += step
            total += step[at[:, f], at[:, g]]
    return model


def _by_text(make, kind: str, arrow: pa.DataType):
    """A column function that applies ``make(texts, hashes)`` to slices of a text column."""
    def start():
        hashes = Cache(word_hash)
        return lambda texts: pa.array(list(make(texts, hashes)), arrow)

    return text_function(start, kind)


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                  sample: int = 12_000) -> AdditiveModel:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their key. Spark describes
    the texts; only :data:`FEATURES` come back."""
    rows = (labelled.where(F.col(label).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("double").alias("y"),
                    F.xxhash64(key).alias("order"), F.col(key).alias("key")).orderBy("order", "key").limit(sample)
            .select(_by_text(describe, "array<double>", pa.list_(pa.float64()))("text").alias("x"), "y").toPandas())
    x = np.array(rows.x.tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows.y.to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The probability that ``text`` is of good quality."""
    return _by_text(lambda texts, hashes: model.score(describe(texts, hashes)), "double", pa.float64())(text)
