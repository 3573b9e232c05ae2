"""Toxic spans: a linear-chain conditional random field over the words of a text.

The field has two states, clean and toxic. It learns from labelled words, which
:func:`label_words` derives from labelled texts: toxic words are the few words
and word beginnings that explain why texts are marked toxic and that clean
texts lack. Scoring runs the forward-backward algorithm over every word of a
text. The strongest word marginals make the text's score, and runs of words
over one half are its spans, given as offsets of characters.

Results for odd rows: a null or empty text has no words, score 0 and no spans.
Without any toxic text to learn from, every score is near 0.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.texts import WORD, Cache, text_function

MARKS = string.punctuation + "¡¿«»“”„‘’…"
#: Marginals that make up a text's score: more would add up noise over long texts.
STRONGEST = 3
BLOCK = 64


def features(word: str) -> tuple[str, ...]:
    """What the field sees of a word: itself, its first letters and its last letters."""
    bare = word.lower().strip(MARKS)
    return f"={bare}", f"^{bare[:3]}", f"^{bare[:4]}", f"^{bare[:5]}", f"{bare[-3:]}$"


@dataclass(frozen=True)
class Field:
    """Weights of the toxic state against the clean one, and of the steps between states."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray

    def evidence(self, word: str) -> float:
        return self.bias + sum([self.weights.get(f, 0.0) for f in features(word)])


def label_words(texts: Sequence[str], toxic: Sequence[bool], least: int = 2) -> set[str]:
    """The features that mark toxic words: those that explain most toxic texts not yet explained.

    A feature qualifies if it is a hundred times as frequent in toxic texts as in clean ones."""
    names = Cache(lambda w: [f for f in features(w) if f[0] == "=" or f[0] == "^" and len(f) > 4])
    sets = [{f for w in set(WORD.findall(t)) for f in names[w]} for t in texts]
    clean = Counter(f for s, x in zip(sets, toxic, strict=True) if not x for f in s)
    n_toxic, n_clean = max(1, sum(map(bool, toxic))), max(1, len(sets) - sum(map(bool, toxic)))
    found = Counter(f for s, x in zip(sets, toxic, strict=True) if x for f in s)
    able = {f for f, n in found.items() if n >= least and n / n_toxic > 100 * clean[f] / n_clean}
    left = [s & able for s, x in zip(sets, toxic, strict=True) if x]
    chosen: set[str] = set()
    while left:
        gain = Counter(f for s in left for f in s)
        if not gain:
            break
        best = max(gain, key=lambda f: (gain[f], len(f), f))
        if gain[best] < least:
            break
        chosen.add(best)
        left = [s for s in left if best not in s]
    # Words that nearly always stand in explained texts and look alike are toxic as well.
    return chosen | {f for f in able if f[0] == "^" and found[f] >= 0.02 * n_toxic}


def forward_backward(evidence: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The probability of the toxic state at each word of many texts laid end to end.

    ``starts`` marks each text's first word; nothing passes over it."""
    n = len(evidence)
    if not n:
        return np.empty(0)
    gain = np.exp(np.clip(evidence, -50, 50))
    (cc, ct), (tc, tt) = np.exp(steps)
    # Weights of clean to clean, clean to toxic, toxic to clean and toxic to toxic, into each word.
    into = np.array([np.where(starts, 1.0, cc), ct * gain,
                     np.where(starts, 1.0, tc), np.where(starts, ct, tt) * gain])
    out_of = np.ones_like(into)
    out_of[:, :-1] = into[[0, 2, 1, 3], 1:]
    out_of[:, np.flatnonzero(starts[1:])] = 1
    before, after = sweep(into), sweep(out_of[:, ::-1])[:, ::-1]
    toxic = before[1] * after[1]
    return toxic / (toxic + before[0] * after[0])


def sweep(steps: np.ndarray) -> np.ndarray:
    """Clean and toxic weight after each step of a chain of 2 x 2 matrices (4 x n).

    The chain is cut into equal blocks. All blocks' products grow in step, a short walk joins the
    blocks, and a second pass fills them in, so a long text costs as much a word as a short one."""
    n = steps.shape[1]
    blocks = -(-n // BLOCK)
    grid = np.ones((4, blocks * BLOCK))
    grid[:, :n] = steps
    grid = np.ascontiguousarray(grid.reshape(4, blocks, BLOCK).transpose(2, 0, 1))
    a, b, c, d = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for p, q, r, s in grid:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    clean, toxic, x = np.empty(blocks), np.empty(blocks), 0.5
    for k, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True)):
        clean[k], toxic[k] = 1 - x, x
        u, v = (1 - x) * p + x * r, (1 - x) * q + x * s
        x = v / (u + v)
    out = np.empty((2, BLOCK, blocks))
    for k, (p, q, r, s) in enumerate(grid):
        clean, toxic = clean * p + toxic * r, clean * q + toxic * s
        scale = 1 / (clean + toxic)
        clean, toxic = clean * scale, toxic * scale
        out[0, k], out[1, k] = clean, toxic
    return out.transpose(0, 2, 1).reshape(2, -1)[:, :n]


def fit_field(texts: Sequence[str], toxic: Sequence[bool], rounds: int = 20, rate: float = 0.3, decay: float = 1e-5,
              drop: float = 0.02, weight: float = 3) -> Field:
    """Fit by gradient ascent on every word of the texts, and drop weights under ``drop``.

    Toxic words are rare, so each counts as ``weight`` words."""
    marks = label_words(texts, toxic)
    is_marked = Cache(lambda w: any(f in marks for f in features(w)))
    words_in, states = [], []
    for text, is_toxic in zip(texts, toxic, strict=True):
        words = WORD.findall(text)
        hit = np.array([is_marked[w] for w in words], bool) & bool(is_toxic)
        # A toxic text without a marked word would teach that its toxic words are clean.
        if words and (hit.any() or not is_toxic):
            words_in.append(words)
            states.append(hit)
    bias, steps = -2.0, np.zeros((2, 2))
    if not words_in:
        return Field({}, -12.0, steps)
    starts = np.concatenate([np.arange(len(w)) == 0 for w in words_in])
    truth = np.concatenate(states).astype(float)
    kinds = Cache(lambda w: len(kinds), 1 << 30)
    kind = np.fromiter((kinds[w] for ws in words_in for w in ws), np.int64, len(truth))
    names = Cache(lambda f: len(names), 1 << 30)
    flat = np.array([[names[f] for f in features(w)] for w in kinds])
    weights = np.zeros(len(names))
    pair = np.flatnonzero(~starts)
    wanted = np.array([[((1 - truth[pair - 1]) * (1 - truth[pair])).sum(), ((1 - truth[pair - 1]) * truth[pair]).sum()],
                       [(truth[pair - 1] * (1 - truth[pair])).sum(), (truth[pair - 1] * truth[pair]).sum()]])
    power, bias_power, step_power = np.full(len(weights), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(rounds):
        p = forward_backward((weights[flat].sum(axis=1) + bias)[kind], starts, steps)
        miss = np.bincount(kind, (truth - p) * np.where(truth > 0, weight, 1), minlength=len(flat))
        slope = np.bincount(flat.ravel(), miss.repeat(flat.shape[1]), minlength=len(weights)) - decay * len(truth) * weights
        a, b = p[pair - 1], p[pair]
        expected = np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
        step_slope = wanted - expected
        power += slope ** 2
        bias_power += miss.sum() ** 2
        step_power += step_slope ** 2
        weights = weights + rate * slope / np.sqrt(power)
        bias += rate * miss.sum() / np.sqrt(bias_power)
        steps = steps + 0.2 * rate * step_slope / np.sqrt(step_power)
    return Field({f: w for f, w in zip(names, weights.tolist(), strict=True) if abs(w) >= drop}, bias, steps)


def mark(texts: list[str], field: Field, evidence: Cache) -> tuple[np.ndarray, list[list[dict]]]:
    """Per text its score and its spans (start, end, probability)."""
    words = [WORD.findall(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    total = int(sizes.sum())
    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    if not total:
        return scores, spans
    ends = np.cumsum(sizes)
    starts = np.zeros(total, bool)
    starts[(ends - sizes)[sizes > 0]] = True
    p = forward_backward(np.fromiter(map(evidence.__getitem__, chain.from_iterable(words)), float, total), starts, field.steps)
    for i in np.flatnonzero(sizes):
        own = p[ends[i] - sizes[i]:ends[i]]
        top = np.partition(own, -min(STRONGEST, len(own)))[-STRONGEST:]
        scores[i] = 1 - np.prod(1 - top)
        if (own > 0.5).any():
            run = None
            for m, x in zip(WORD.finditer(texts[i]), own, strict=True):
                if x <= 0.5:
                    run = None
                elif run is None:
                    run = {"start": m.start(), "end": m.end(), "probability": float(x)}
                    spans[i].append(run)
                else:
                    run["end"], run["probability"] = m.end(), max(run["probability"], float(x))
    return scores, spans


SPANS = "score double, spans array<struct<start: int, end: int, probability: double>>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])


def toxic_spans(field: Field):
    """A column function: text to a struct of its score and toxic spans."""
    def start():
        evidence = Cache(field.evidence)

        def tag(texts: list[str]) -> pa.Array:
            scores, spans = mark(texts, field, evidence)
            return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.list_(SPAN))], ["score", "spans"])

        return tag

    return text_function(start, SPANS)


def learn_field(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
                sample: int = 500) -> Field:
    """Fit on at most ``sample`` toxic and twice as many clean texts, chosen by a hash of their key."""
    rows = [labelled.where(F.col(toxic).cast("int") == k).select(F.col(text).alias("text"), F.lit(bool(k)).alias("toxic"))
            .where("text is not null").orderBy(F.xxhash64(key), key).limit(n)
            for k, n in ((1, sample), (0, 2 * sample))]
    found = rows[0].unionByName(rows[1]).toPandas()
    return fit_field(found.text.tolist(), found.toxic.tolist())
