"""Words that differ by a single edit, grouped under the spelling used most.

Two words are near if one inserted, deleted or replaced character turns one into
the other: what they share at the beginning and at the end then adds up to the
longer word's length less one. To find all such pairs, the positions of a word
are cut into narrow windows, and words that agree everywhere outside a window are
brought together. Their characters are laid out as padded matrices, in blocks of
:data:`BLOCK` words, and whole blocks are compared at once. The first difference
of a pair lies in one window only, so each pair is found once.

Groups stay small by themselves: with windows of two characters, a group has no
more words than there are pairs of letters, however large the vocabulary. Words
over 32 characters have wider windows, 16 at most.

Results for odd rows: null words are left out, repeated rows of a word count
together, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored

#: Words in a block. A block is compared with itself and with the next ones that share its last key.
BLOCK = 32
#: Characters, and pairs of words, that a task compares at once.
CHARACTERS, PAIRS = 2_000_000, 2_000_000


def window_width(length: Column) -> Column:
    return F.greatest(F.lit(2), F.ceil(length / 16)).cast("int")


def windows(words: DataFrame) -> DataFrame:
    """(size, begin, end, rest, word, n): each word once for every window of its own length and of one
    more, with a hash of what stands outside the window."""
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    step = window_width(F.col("size"))
    placed = sized.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1, step)).alias("begin"))
    end = F.least(F.col("begin") + step, F.col("size"))
    tail = F.col("size") - end
    rest = F.xxhash64("size", "begin", F.substring("word", F.lit(1), F.col("begin")),
                      F.substring("word", F.length("word") - tail + 1, tail))
    return placed.select("size", "begin", end.alias("end"), rest.alias("rest"), "word", "n")


def letters(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points as a matrix padded with zeros, and their lengths."""
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int32, len(texts))
    return np.array(texts, f"<U{width}").view(np.int32).reshape(len(texts), width), sizes


def turned(matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same words read from their ends."""
    place = sizes[:, None] - 1 - np.arange(matrix.shape[1])
    return np.where(place >= 0, np.take_along_axis(matrix, np.maximum(place, 0), 1), 0)


def shared_beginnings(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For block pairs (blocks x words x characters): how far each left word agrees with each right one."""
    alike = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    length = np.zeros(alike.shape, np.int32)
    for k in range(left.shape[2]):
        alike &= left[:, :, None, k] == right[:, None, :, k]
        length += alike
    return length


def single_edits(size: int, begin: np.ndarray, end: np.ndarray, rest: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of words that differ by one edit within their window, whose longer
    word has ``size`` characters. Rows are sorted by ``rest``."""
    n = len(words)
    blocks = -(-n // BLOCK)
    matrix, sizes = letters(words, size)
    pad = ((0, blocks * BLOCK - n), (0, 0))
    forward = np.pad(matrix, pad).reshape(blocks, BLOCK, size)
    backward = np.pad(turned(matrix, sizes), pad).reshape(blocks, BLOCK, size)
    row = np.arange(blocks * BLOCK).reshape(blocks, BLOCK)
    at = np.minimum(row, n - 1)
    first, last = rest[at[:, 0]], rest[at[:, -1]]
    found, some, later = [], np.arange(blocks), 0
    at_once = max(1, PAIRS // BLOCK ** 2)
    while len(some):
        for k in range(0, len(some), at_once):
            i = some[k:k + at_once]
            j = i + later
            a, b = at[i][:, :, None], at[j][:, None, :]
            lengths = np.minimum(sizes[a], sizes[b])
            start = np.minimum(shared_beginnings(forward[i], forward[j]), lengths)
            finish = np.minimum(shared_beginnings(backward[i], backward[j]), lengths)
            near = ((row[i][:, :, None] < row[j][:, None, :]) & (row[j][:, None, :] < n) & (rest[a] == rest[b])
                    & (begin[a] == begin[b]) & (np.maximum(sizes[a], sizes[b]) == size) & (lengths >= size - 1)
                    & (start + finish >= size - 1) & (start >= begin[a]) & (start < end[a]))
            block, x, y = np.nonzero(near)
            found.append((row[i[block], x], row[j[block], y]))
        later += 1
        some = some[some + later < blocks]
        some = some[last[some] == first[some + later]]
    left, right = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    return left, right


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, both ways round, from rows of :func:`windows` sorted by size and rest."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = rows.column("size").to_numpy()
        for lo, hi in zip(*_runs(sizes), strict=True):
            part = rows.slice(lo, hi - lo).combine_chunks()
            x, y = single_edits(int(sizes[lo]), *(part.column(c).to_numpy() for c in ("begin", "end", "rest")),
                                part.column("word").combine_chunks())
            word, n = (part.column(c) for c in ("word", "n"))
            for a, b in ((x, y), (y, x)):
                yield from pa.table([word.take(a), word.take(b), n.take(b)], ["word", "other", "other_n"]).to_batches()

    waiting, cells = [], 0
    for batch in batches:
        waiting.append(batch)
        cells += pc.sum(batch.column("size")).as_py() or 0
        if cells >= CHARACTERS:
            rows = pa.Table.from_batches(waiting)
            size, rest = rows.column("size").to_numpy(), rows.column("rest").to_numpy()
            # The last group may go on in the next batch.
            other = np.flatnonzero((size != size[-1]) | (rest != rest[-1]))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut:
                yield from compare(rows.slice(0, cut))
                waiting, cells = rows.slice(cut).to_batches(), int(size[cut:].sum())
    if waiting:
        yield from compare(pa.Table.from_batches(waiting))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends."""
    begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return begins, np.r_[begins[1:], len(values)][:len(begins)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n): all pairs of near words, both ways round, of distinct words with their counts n."""
    return (windows(words).repartition("size", "rest").sortWithinPartitions("size", "rest")
            .mapInArrow(_pairs, "word string, other string, other_n long"))


def spelling_groups(occurrences: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """Group the words of ``occurrences`` (a row each time that a word is used) by spelling.

    Per word of ``least_letters`` characters and ``least_count`` rows: word, form (the near word used
    most, if at least ``ratio`` times as often; of equals the smallest), root (the last form reached
    from it), n, n_near and form_n. ``ratio`` must be over 1, so that forms never lead back."""
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    counted = (occurrences.select(F.col(word).alias("word")).where(F.length("word") >= least_letters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    words = stored(counted, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    root = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is used ``ratio`` times as often as the word before, which bounds the steps to the last one.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):
        further = root.select(F.col("word").alias("root"), F.col("root").alias("further"))
        root = stored(root.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(root, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
