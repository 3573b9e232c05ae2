"""Benchmark decontamination by greedy string tiling.

A text that shares a run of :data:`SEED` words with a benchmark item is compared
with it: the longest run that both have is marked as a tile, then the longest
run among unmarked words, and so on down to runs of a seed's length. Runs are
found by Karp-Rabin hashes of the seeds and grown from there. The share of the
item that tiles cover does not depend on their order, so a passage whose parts
were moved about is found as well.

Benchmarks go to the tasks in blocks of :data:`BLOCK_CHARS`, one pass over the
texts for each, so memory is bounded for a benchmark of any size.

An item of fewer than :data:`LEAST_WORDS` words is found only where all its words
stand in a row, since ordinary text contains parts of it by chance. Scripts without
spaces are compared by characters, two of which count as a word.

Results for odd rows: null and empty texts and items share nothing. Repeated rows
are reported once each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.texts import Cache, slices, window_hashes, word_hash

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: Letters and digits; case and marks do not hide a passage.
TOKEN = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
CHARACTER = re.compile(f"[{UNSPACED}]")
SEED, LEAST_WORDS, BLOCK_CHARS = 5, 8, 16_000_000


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """(place in item, place in text, length) of the tiles, in the order they are marked."""
    places = defaultdict(list)
    for k, h in enumerate(window_hashes(item, least).tolist()):
        places[h].append(k)
    starts = window_hashes(text, least)
    near = np.flatnonzero(np.isin(starts, np.fromiter(places, np.uint64, len(places)))).tolist()
    pairs = [(i, j) for j in near for i in places[int(starts[j])]]
    free_item, free_text, found = np.ones(len(item), bool), np.ones(len(text), bool), []
    while pairs:
        runs, grown = defaultdict(list), {}
        for i, j in sorted(pairs):
            # A seed one word further on belongs to the run that began before it.
            if free_item[i:i + least].all() and free_text[j:j + least].all():
                begin = grown.pop((i, j), (i, j))
                grown[i + 1, j + 1] = begin
        for (i, j), begin in grown.items():
            runs[i - begin[0] + least - 1].append(begin)
        if not runs:
            break
        length = max(runs)
        for i, j in runs[length]:
            if free_item[i:i + length].all() and free_text[j:j + length].all():
                free_item[i:i + length] = free_text[j:j + length] = False
                found.append((i, j, length))
        pairs = [(i, j) for i, j in pairs if free_item[i] and free_text[j]]
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", coverage: float = 0.5) -> DataFrame:
    """Documents and benchmark items (key, item, coverage, tiles) with at least ``coverage`` of the
    item's words in the document."""
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text is not null")

    def compare(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().toPandas()
        words = [np.array([word_hash(w) for w in TOKEN.findall(t.lower())], np.uint64) for t in chosen.text]
        sizes = [len(w) - len(CHARACTER.findall(t)) / 2 for w, t in zip(words, chosen.text, strict=True)]
        kept = [(i, w) for i, w, n in zip(chosen.item, words, sizes, strict=True) if n >= LEAST_WORDS]
        short = defaultdict(lambda: defaultdict(list))
        for i, w, n in zip(chosen.item, words, sizes, strict=True):
            if 0 < n < LEAST_WORDS:
                short[len(w)][int(window_hashes(w, len(w))[0])].append(i)
        whole = [(n, dict(found), np.fromiter(found, np.uint64, len(found))) for n, found in short.items()]
        seeds = defaultdict(list)
        for n, (_, w) in enumerate(kept):
            for h in set(window_hashes(w, SEED).tolist()):
                seeds[h].append(n)
        marked = np.zeros(1 << 20, bool)
        marked[np.fromiter(seeds, np.uint64, len(seeds)) & np.uint64(0xFFFFF)] = True

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = Cache(word_hash)
            for batch in batches:
                rows = []
                for part in slices(batch, "text"):
                    for k, t in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
                        own = TOKEN.findall(t.lower())
                        own = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
                        for n, by_hash, known in whole:
                            runs = window_hashes(own, n)
                            rows += [(k, item, 1.0, 1) for h in np.unique(runs[np.isin(runs, known)]).tolist() for item in by_hash[h]]
                        starts = window_hashes(own, SEED)
                        maybe = starts[marked[starts & np.uint64(0xFFFFF)]].tolist()
                        for n in sorted({n for h in set(maybe) for n in seeds.get(h, ())}):
                            item, w = kept[n]
                            found = tiles(w, own)
                            share = sum(x[2] for x in found) / len(w)
                            if share >= coverage:
                                rows.append((k, item, share, len(found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], kind) for c, kind in
                     enumerate((pa.int64(), pa.string(), pa.float64(), pa.int32()))], ["key", "item", "coverage", "tiles"])

        return source.mapInArrow(scan, "key long, item string, coverage double, tiles int")

    return reduce(DataFrame.union, map(compare, range(blocks)))
