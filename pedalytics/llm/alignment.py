"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer gives a sparse incidence matrix with a row for every token and a
column for every byte. The product A * B' of both matrices has an entry for each
pair of tokens that overlap, and its value is the number of bytes they share.
Where two overlapping tokens end together, the text falls apart into groups that
both tokenizers cut out alike. A product of token-group incidence matrices links
all tokens of a group. The matrices are held in compressed rows and multiplied
row by row, as Gustavson does, for many texts laid end to end.

Two tokens can only end together if one's bytes end with the other's. So the
vocabularies bound the number of such id pairs (:func:`most_pairs`), however
large the corpus: their counts are safe to send to every task.

Results for odd rows: a text that is null, empty or not given back byte for byte
by both tokenizers has no tokens, groups or links. Rows that repeat a key are
aligned each on its own, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.texts import slices

#: Text aligned at once inside a task; a longer text still goes through whole.
ALIGNED_BYTES = 1 << 19

#: Splits a text into the pieces that a byte-level vocabulary encodes separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


NOTHING = np.empty(0, np.int64)


@dataclass(frozen=True)
class Rows:
    """A sparse matrix in compressed rows: row k has ``values`` in ``columns``, both from
    ``starts[k]`` to ``starts[k + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))]
        return Rows(starts, self.row_numbers()[order], self.values[order], len(self.starts) - 1)


def product(a: Rows, b: Rows) -> Rows:
    """a * b, row by row: each entry of a row of ``a`` adds that multiple of a row of ``b``."""
    sizes = np.diff(b.starts)[a.columns]
    entry = np.repeat(np.arange(len(a.columns)), sizes)
    place = np.arange(len(entry)) + np.repeat(b.starts[a.columns] - np.r_[0, np.cumsum(sizes)[:-1]][:len(sizes)], sizes)
    cells = a.row_numbers()[entry] * b.width + b.columns[place]
    values = a.values[entry] * b.values[place]
    if (cells[1:] < cells[:-1]).any():
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][:len(cells)])
    sums = np.add.reduceat(values, first) if len(first) else values
    row, column = np.divmod(cells[first], b.width) if b.width else (cells, cells)
    starts = np.r_[0, np.cumsum(np.bincount(row, minlength=len(a.starts) - 1))]
    return Rows(starts, column, sums, b.width)


def incidence(sizes: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of so many bytes that follow each other."""
    starts = np.r_[0, np.cumsum(sizes)]
    return Rows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int32), int(starts[-1]))


def overlaps(a: np.ndarray, b: np.ndarray) -> Rows:
    """Tokens of the first kind by those of the second, with the bytes they share; ``a`` and ``b``
    are the tokens' sizes and add up to the same length."""
    return product(incidence(a), incidence(b).transposed())


def group_incidence(ends: np.ndarray, borders: np.ndarray) -> Rows:
    """Tokens by groups, for tokens that end at ``ends`` and groups that end at ``borders``."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(borders, ends), np.ones(len(ends), np.int32), len(borders))


def same_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The overlapping tokens, by number, that end together."""
    found = overlaps(a, b)
    left, right = found.row_numbers(), found.columns
    together = np.cumsum(a)[left] == np.cumsum(b)[right]
    return left[together], right[together]


def same_group(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, by number, that lie in one group."""
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    borders = ends_a[same_ends(a, b)[0]]
    shared = product(group_incidence(ends_a, borders), group_incidence(ends_b, borders).transposed())
    return shared.row_numbers(), shared.columns


class ByteLevel:
    """The byte-level vocabulary in a tokenizer's JSON. Special tokens' strings are plain text."""

    def __init__(self, spec: str):
        content = json.loads(spec)
        # Printable characters stand for their own byte, those from U+0100 on for the others in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [c for c in range(0x100) if c not in plain]
        byte = {chr(c): c for c in plain} | {chr(0x100 + k): c for k, c in enumerate(others)}
        special = {t["content"] for t in content["added_tokens"]}
        ids = {bytes(map(byte.__getitem__, t)): k for t, k in content["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            self.tokens[k] = token
        self.encoding = tiktoken.Encoding("byte level", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a space and the text."""
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class Pieces:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.model.is_byte(k) else name.replace("▁", " ").encode()
                       for k, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def most_pairs(a: list[bytes], b: list[bytes]) -> int:
    """How many id pairs can end together at most: one's bytes end with the other's."""
    def suffixes(tokens: list[bytes], others: list[bytes], own: int) -> int:
        known: dict[bytes, int] = {}
        for t in others:
            known[t] = known.get(t, 0) + 1
        return sum(known.get(t[k:], 0) for t in tokens for k in range(own, len(t)))

    return suffixes(a, b, 0) + suffixes(b, a, 1)


class Aligner:
    """Both tokenizers with what :meth:`align` looks up for each id."""

    def __init__(self, spec: str, model: bytes):
        self.kinds = ByteLevel(spec), Pieces(model)
        self.sizes = [np.fromiter(map(len, k.tokens), np.int64, len(k.tokens)) for k in self.kinds]
        # An id as text, followed by what stands between it and the next one.
        a, b = (range(len(k.tokens)) for k in self.kinds)
        self.names = [f"{k}{mark}" for ids, marks in ((a, ",|"), (b, ",;")) for mark in marks for k in ids]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text: both token counts, the groups as text, and how many links there are; and, for
        all texts together, the ids that each link joins."""
        left_kind, right_kind = self.kinds
        pieces = right_kind.encode(texts)
        for i, text in enumerate(texts):
            # The byte-level tokens always give the text back.
            if not text or b"".join(map(right_kind.tokens.__getitem__, pieces[i])) != (" " + text).encode():
                pieces[i] = []
        own = [left_kind.encode(text) if found else NOTHING for text, found in zip(texts, pieces, strict=True)]
        counts = [np.fromiter(map(len, found), np.int64, len(texts)) for found in (own, pieces)]
        a = np.concatenate([NOTHING, *own])
        b = np.fromiter(chain.from_iterable(pieces), np.int64, int(counts[1].sum()))
        left, right = same_ends(self.sizes[0][a], self.sizes[1][b])
        # Every text ends a group, so the groups of texts laid end to end are those of each text.
        groups = np.diff(np.r_[0, np.searchsorted(left, np.cumsum(counts[0]) - 1, "right")])
        names = self._in_groups(a, b, left, right)
        ends = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        text = ["".join(map(self.names.__getitem__, names[lo:hi]))[:-1] for lo, hi in pairwise(ends)]
        return {"n_a": counts[0], "n_b": counts[1], "n_links": groups, "groups": text, "a": a[left], "b": b[right]}

    def _in_groups(self, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Places in ``names`` of all ids, group by group, each with the tokens of ``a`` first."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[left] = last_b[right] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.r_[0, right + 1][group_a]] = a + last_a * len(self.sizes[0])
        out[np.arange(len(b)) + left[group_b] + 1] = 2 * len(self.sizes[0]) + b + last_b * len(self.sizes[1])
        return out.tolist()


@lru_cache(1)
def aligner(spec: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies; a Python worker keeps it for its later tasks."""
    return Aligner(spec, model)


def align_tokens(documents: DataFrame, spec: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text's tokens by a tokenizer's JSON (a) with those by a sentencepiece model (b).

    Per document: key, n_a, n_b, groups (as ``a1,a2|b1;a3|b2``, ids in order) and links, one number
    a * 2^32 + b for the ids of each pair of tokens that end together."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(spec, model)
        for batch in batches:
            for part in slices(batch, "text", ALIGNED_BYTES):
                found = own.align([t or "" for t in part.column("text").to_pylist()])
                pairs = pa.array((found["a"] << 32) | found["b"])
                starts = pa.array(np.r_[0, np.cumsum(found["n_links"])], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(found["n_a"]), pa.array(found["n_b"]), pa.array(found["groups"], pa.string()),
                     pa.ListArray.from_arrays(starts, pairs)], ["key", "n_a", "n_b", "groups", "links"])

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        align, "key long, n_a long, n_b long, groups string, links array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, is_best): how many links join each pair of ids over all documents, and whether no other
    pair with the same b has more. The table has at most :func:`most_pairs` rows."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    same_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(same_b)).alias("is_best"))


def link_strength(aligned: DataFrame, row: str) -> DataFrame:
    """Per ``row`` of stored alignments: n_best, its links that are their b's best, and count_sum, the sum
    of its links' counts. Rows without links are left out."""
    return (aligned.select(row, F.explode("links").alias("link")).join(F.broadcast(pair_counts(aligned)), "link")
            .groupBy(row).agg(F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")))
