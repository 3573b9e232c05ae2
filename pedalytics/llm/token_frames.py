"""Token files whose documents can be read one by one.

A file holds one zstandard frame per document, with the document's token ids as
little-endian 32-bit integers. Two skippable frames follow, which plain
zstandard readers ignore: the documents' keys, and a seek table with each
frame's sizes and checksum, in the layout that seekable zstandard files use. A
reader fetches the end of the file first and then only the frames it wants.

Files are numbered in key order. A null text has no tokens but the end id. Rows
with a null key come first; rows that repeat a key are all kept, in text order.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalytics.llm.texts import Cache, joined, slices

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80

#: Bytes of text encoded together; more of them share more words.
ENCODED_AT_ONCE = 4 << 20


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as seen from any machine, and the path in it."""
    scheme, slashes, rest = path.partition(":/")
    if slashes:
        path = f"{ {'s3a': 's3'}.get(scheme, scheme)}://{'/' * (scheme == 'file')}{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(path)


#: Letters and ASCII marks after them are encoded apart (an apostrophe may begin a contraction). The
#: letter İ becomes two characters in lower case, and the second joins the marks after it.
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]*[^\W\d_İ])([!-&(-/:-@\[-`{-~]+)")


class FrameWriter:
    """Writes one frame per document to an open binary file."""

    def __init__(self, file, level: int = 1):
        self.file, self.table, self.keys = file, [], []
        self.pack = zstandard.ZstdCompressor(level=level, write_content_size=True)

    def add(self, key: int | None, content: bytes) -> None:
        frame = self.pack.compress(content)
        self.file.write(frame)
        self.table.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.keys.append(key)

    def finish(self) -> None:
        keys = np.array([0 if k is None else k for k in self.keys], "<i8").tobytes()
        keys += np.array([k is not None for k in self.keys], "u1").tobytes()
        table = np.array(self.table, "<u4").tobytes() + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE)
        for magic, payload in ((SKIPPABLE, keys), (SEEK_TABLE, table)):
            self.file.write(struct.pack("<II", magic, len(payload)) + payload)


class FrameReader:
    """Reads chosen documents of a file made by :class:`FrameWriter`."""

    def __init__(self, file):
        self.file, size = file, file.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        self.table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.r_[0, np.cumsum(self.table[:, 0])]
        keys = self._at(int(self.starts[-1]) + 8, 9 * n)
        known = np.frombuffer(keys[8 * n:], "u1")
        self.keys = [k if x else None for k, x in zip(np.frombuffer(keys[:8 * n], "<i8").tolist(), known, strict=True)]
        self.unpack = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def read(self, frame: int) -> bytes:
        """The content of one frame; raises if it does not match its checksum."""
        size, length, checksum = self.table[frame].tolist()
        content = self.unpack.decompress(self._at(int(self.starts[frame]), size), max_output_size=length)
        if len(content) != length or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return content


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across ASCII white space.

    Each word is encoded once and then looked up. New words that consist of letters go to the
    tokenizer many at a time; their tokens come apart again at the tokens that end a word."""

    def __init__(self, spec: str, end_of_word: str = "</w>"):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith(end_of_word)]] = True
        self.known = Cache(self._one, 400_000)

    def _one(self, key: bytes) -> bytes:
        word = key.decode()
        if parts := LETTERS_THEN_MARKS.fullmatch(word):
            return self.known[parts[1].encode()] + self.known[parts[2].encode()]
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str], at_once: int = 400) -> None:
        groups = [words[k:k + at_once] for k in range(0, len(words), at_once)]
        found = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            last = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(last) == len(group):
                content, start = ids.tobytes(), 0
                for word, end in zip(group, last.tolist(), strict=True):
                    self.known[word.encode()] = content[start:end]
                    start = end

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a slice's different words are looked up once."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_pylist()
        known, older = self.known, self.known.older
        new = [w.decode() for w in different if w not in known and w not in older]
        stems = {parts[1] if (parts := LETTERS_THEN_MARKS.fullmatch(w)) else w for w in new}
        self._learn([w for w in stems if w.isalpha() and w.encode() not in known])
        ids = pa.array(map(known.__getitem__, different), pa.binary())
        starts = np.cumsum(np.r_[0, pc.list_value_length(split).to_numpy(zero_copy_only=False)])
        return joined(ids, words.indices.to_numpy(), starts)


@lru_cache(2)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON; a Python worker keeps it for its later tasks."""
    return WordEncoder(spec)


def write_tokens(documents: DataFrame, folder: str, spec: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> list[tuple[int, str, int]]:
    """Encode every text, end it with ``end_id`` and write token files in key order to ``folder``.

    Returns number, path and token count of each file. A task writes under a name of its own and
    renames the file when it is whole, so a task that runs again leaves no part of a file."""
    end = struct.pack("<I", end_id)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens, out = TaskContext.get(), 0, None
        number, (store, base) = task.partitionId(), storage(folder)
        final, own = f"{base}/tokens-{number:06d}.zst", f"{base}/_{number:06d}-{task.taskAttemptId()}"
        encode = word_encoder(spec).encode
        for batch in batches:
            for part in slices(batch, "text", ENCODED_AT_ONCE):
                if out is None:
                    store.create_dir(base)
                    file = store.open_output_stream(own, compression=None)
                    out = FrameWriter(file)
                for k, ids in zip(part.column("key").to_pylist(), encode(part.column("text")).to_pylist(), strict=True):
                    out.add(k, ids + end)
                    tokens += len(ids) // 4 + 1
        if out is not None:
            out.finish()
            file.close()
            store.move(own, final)
            yield pa.RecordBatch.from_pydict({"number": [number], "name": [final.rsplit("/", 1)[1]], "tokens": [tokens]})

    rows = (documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key", "text")
            .mapInArrow(write, "number long, name string, tokens long").collect())
    return [(r.number, f"{folder.rstrip('/')}/{r.name}", r.tokens) for r in sorted(rows)]


def read_tokens(spark: SparkSession, files: list[tuple[int, str, int]], keys: set[int] | None = None) -> DataFrame:
    """key, start, ids (binary) of the documents in token files: all, or only those in ``keys``.

    ``start`` counts the tokens of all documents before this one, over all files."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, name = storage(path)
                with store.open_input_file(name) as file:
                    frames = FrameReader(file)
                    starts = start + np.r_[0, np.cumsum(frames.table[:, 1] // 4)]
                    wanted = [k for k, x in enumerate(frames.keys) if keys is None or x in keys]
                    for lo in range(0, len(wanted), 500):
                        some = wanted[lo:lo + 500]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([frames.keys[k] for k in some], pa.int64()), pa.array(starts[some], pa.int64()),
                             pa.array([frames.read(k) for k in some], pa.binary())], ["key", "start", "ids"])

    before = np.r_[0, np.cumsum([n for _, _, n in files])].tolist()
    rows = [(path, start) for (_, path, _), start in zip(files, before, strict=False)]
    return (spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
            .mapInArrow(read, "key long, start long, ids binary"))
