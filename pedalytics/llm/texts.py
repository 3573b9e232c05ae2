"""Helpers that the text operators share: words, batches and stored tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pedalytics.sources.workspace import table_path

#: A word is a run of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Lower-cases A to Z and leaves every other letter alone.
LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Text handled at once inside a task; a longer text still goes through whole.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about ``limit`` bytes of ``column`` each,
    so that a task's memory does not depend on how long the texts of a batch are. Arrow then gives
    back what the batch took, since Python workers live on between tasks."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // limit
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    for lo, hi in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(lo, hi - lo)
    pa.default_memory_pool().release_unused()


LONG_KEY = 100


class Cache(dict):
    """Remembers ``make(key)`` for the last ``limit`` to ``2 * limit`` keys that were asked for.

    Texts over :data:`LONG_KEY` characters are rare and made anew each time, so a cache has bounded size."""

    def __init__(self, make, limit: int = 100_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if isinstance(key, (str, bytes)) and len(key) > LONG_KEY:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def word_hash(word: str) -> int:
    """The same 64 bits for a word on every machine."""
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` word hashes, by the run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def joined(values: pa.Array, places: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary array whose row k joins the binary ``values`` at ``places[starts[k]:starts[k + 1]]``."""
    taken = values.take(pa.array(places))
    ends = np.cumsum(np.r_[0, pc.binary_length(taken).to_numpy(zero_copy_only=False)])
    if ends[-1] >= 1 << 31:
        raise ValueError("the joined values exceed 2 GB; use smaller slices")
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer(ends[starts].astype("<i4").tobytes()), taken.buffers()[2] or pa.py_buffer(b"")])


def text_function(start: Callable[[], Callable[[list[str]], pa.Array]], kind):
    """A column function on texts. Each task calls ``start`` once and then what it returns on
    slices of its texts, null texts as empty ones; the values are of the Spark type ``kind``."""

    @F.arrow_udf(kind)
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make = start()
        for array in arrays:
            parts = [make([t or "" for t in part.column(0).to_pylist()])
                     for part in slices(pa.RecordBatch.from_arrays([array], ["text"]), "text")]
            yield pa.concat_arrays(parts) if parts else pa.nulls(0, to_arrow_type(apply.returnType))

    return apply


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the cluster's shared storage and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them runs twice."""
    path = table_path(df.sparkSession, f"llm/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
