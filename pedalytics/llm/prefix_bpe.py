"""Byte-level BPE by prefix dynamic programming.

Every prefix of a piece of text has exactly one encoding, so it has exactly one
last token. :class:`PieceEncoding` stores that token for each prefix: the token
that ends there and may follow the last token of what is before it. Two tokens
may stand side by side if merging their joined bytes gives the same two tokens
again, which the tokens at their border tell. The stored tokens make appending exact and cheap, and after an edit only
the bytes near it are encoded again. The result equals merging the lowest ranks
first, in time linear in the length of a piece.

Results for odd rows: a null text counts as empty, and an empty text has no ids.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pedalytics.llm.texts import Cache, joined, text_function

#: Splits a text into pieces that are encoded separately.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class Vocabulary:
    """Tokens by rank, and which of them may follow each other."""

    def __init__(self, tokens: Iterable[bytes]):
        self.tokens = list(tokens)
        self.ranks = {t: k for k, t in enumerate(self.tokens)}
        self.sizes = list(map(len, self.tokens))
        self.longest = max(self.sizes, default=1)
        #: Finds the tokens that end at each byte of a text, whose bytes stand as characters 0 to 255.
        self.finder = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        #: Whether a token (the key's remainder) may come right after another (the key's quotient).
        self.follows: dict[int, bool] = Cache(self._follows, 300_000)
        self.whole: dict[int, bool] = Cache(lambda t: self.merge(self.tokens[t]) == [t])
        self.edges: dict[int, tuple[list[int], list[int]]] = Cache(self._edges)

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """Encode by joining the neighbours of lowest rank until none join (or ``until`` are left):
        the definition."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > until:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.tokens):
                break
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def _edges(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens at the left and at the right edge while ``token`` is being merged, in order."""
        if len(self.tokens[token]) == 1:
            return [token], [token]
        left, right = self.merge(self.tokens[token], until=2)
        return [*self.edges[left][0], token], [*self.edges[right][1], token]

    def _follows(self, pair: int) -> bool:
        """Whether merging both tokens' bytes never joins anything across their border.

        Merges happen in order of rank, so an edge token gives way when the next one's rank is due.
        Until then it could join its neighbour over the border. Of equal ranks the left goes first."""
        never = len(self.tokens)
        left, right = self.edges[pair // never][1], self.edges[pair % never][0]
        i = j = 0
        while True:
            left_due = left[i + 1] if i + 1 < len(left) else never
            right_due = right[j + 1] if j + 1 < len(right) else never
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], never)
            if across < left_due and across <= right_due and across < never:
                return False
            if left_due == right_due == never:
                return True
            if left_due <= right_due:
                i += 1
            else:
                j += 1

    def encode_piece(self, data: bytes) -> list[int]:
        token = self.ranks.get(data)
        return [token] if token is not None else PieceEncoding(self, data).ids()


class PieceEncoding:
    """A piece of text that can grow and change, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _grow(self) -> Iterator[None]:
        """Store the last token of one more prefix at each step: of the tokens that end where it ends,
        the one that may follow the last token of what is before it."""
        v, last = self.vocabulary, self.last
        sizes, follows, whole, n = v.sizes, v.follows, v.whole, len(v.tokens)
        if len(last) == len(self.data):
            return
        for end, token in v.finder.iter(self.data.decode("latin-1"), max(0, len(last) + 1 - v.longest)):
            if end == len(last):
                before = end - sizes[token]
                if follows[last[before] * n + token] if before >= 0 else whole[token]:
                    last.append(token)
                    yield
        if len(last) < len(self.data):
            raise ValueError(f"the vocabulary lacks the byte {self.data[len(last)]}")

    def append(self, more: bytes) -> None:
        self.data += more
        for _ in self._grow():
            pass

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; returns how many were encoded.

        Once as many prefixes in a row as the longest token has bytes end as they did before,
        so do all later ones."""
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last, same, k = old[:start], 0, start
        for _ in self._grow():
            same = same + 1 if k >= start + len(new) and self.last[k] == old[k - shift] else 0
            k += 1
            if same == self.vocabulary.longest:
                break
        self.last += old[k - shift:]
        return k - start

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes and decodes whole texts as little-endian 32-bit ids, remembering words seen before."""

    def __init__(self, tokens: Iterable[bytes], pieces: str = PIECES):
        self.vocabulary, self.pieces = Vocabulary(tokens), regex.compile(pieces)
        self.known = Cache(self._piece, 80_000)
        self.after_space = Cache(self._spaced, 200_000)
        self.contents = pa.array(self.vocabulary.tokens, pa.binary())

    def _piece(self, piece: str) -> bytes:
        ids = self.vocabulary.encode_piece(piece.encode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spaced(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        first, *rest = self.pieces.findall(" " + word)
        start = self.after_space[first[1:]] if first[1:].isalpha() else self.known[first]
        return start + b"".join(map(self.known.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of many texts, which look up each of their different words once.

        A space between two other characters always begins a piece, so words after such spaces are
        independent. Texts in which a space touches other white space or the text's edge go through whole."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        starts, words = split.offsets.to_numpy(), split.values.dictionary_encode()
        different, places = words.dictionary.to_pylist(), words.indices.to_numpy().copy()
        loose = np.array([not w or w[0].isspace() or w[-1].isspace() for w in different])
        ids = [b"" if x else self.after_space[w] for w, x in zip(different, loose.tolist(), strict=True)]
        whole = np.add.reduceat(loose[places], starts[:-1]) > 0
        firsts = [b"" if x else self.encode(different[k]) for k, x in zip(places[starts[:-1]].tolist(), whole.tolist(), strict=True)]
        places[starts[:-1]] = len(ids) + np.arange(len(texts))
        out = joined(pa.array(ids + firsts, pa.binary()), places, starts).to_pylist()
        for k in np.flatnonzero(whole).tolist():
            out[k] = self.encode(texts[k])
        return out

    def decode_all(self, ids: list[bytes]) -> pa.Array:
        return joined(self.contents, np.frombuffer(b"".join(ids), "<u4"), np.cumsum([0, *(len(x) // 4 for x in ids)]))

    def decode(self, ids: bytes) -> bytes:
        return self.decode_all([ids])[0].as_py()


def read_ranks(path: str) -> bytes:
    """The lines of a rank file, each a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def encoder(ranks: bytes, pieces: str = PIECES) -> Encoder:
    """The encoder of a rank file's lines; a Python worker keeps it for its later tasks."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return Encoder((token for _, token in pairs), pieces)


def encode_column(ranks: bytes, pieces: str = PIECES):
    """A column function: text to its ids as little-endian 32-bit integers."""
    def start():
        own = encoder(ranks, pieces)
        return lambda texts: pa.array(own.encode_all(texts), pa.binary())

    return text_function(start, "binary")


def round_trip_column(ranks: bytes, pieces: str = PIECES):
    """A column function: text to its ids, as :func:`encode_column` makes them, and the bytes they decode to."""
    def start():
        own = encoder(ranks, pieces)

        def both(texts: list[str]) -> pa.Array:
            ids = own.encode_all(texts)
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), own.decode_all(ids)], ["ids", "decoded"])

        return both

    return text_function(start, "ids binary, decoded binary")
