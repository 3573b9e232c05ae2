"""Documents whose sets of word n-grams overlap: an exact join by T-occurrence search.

Two documents link when their sets' intersection is at least ``percent`` per cent
of their union. A set of n shingles then shares at least T = ``percent`` * n / 100
of them with any partner, so it lacks at most n - T. This drives all steps:

1. Every document posts its first shingles in hash order: one more than it and its
   largest possible partner may lack together. Of these, one more than it may lack
   itself must occur elsewhere. Most documents fail this and need no search.
2. Among the rest, the rarest n - T + 1 shingles of a document (the shortest
   inverted lists) must include one that a partner has as well. Documents that
   share such a shingle form candidate groups.
3. Within a group, :func:`search` finds partners as DivideSkip does: it merges a
   document's short lists and probes the long ones by binary search.

Equal sets count as one throughout. Results are components of the links, found
without writing out the links between all members of a group.

Results for odd rows: a document without words or text has an empty set and is a
component of its own; one with fewer words than ``width`` has its whole word
sequence as its only shingle. Rows with a null key have their own null component
unless an equal set has a key. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.components import components
from pedalytics.llm.texts import LOWER_ASCII, WORD, Cache, slices, stored, window_hashes, word_hash

#: Shingles that one task searches at once; larger candidate groups are split.
GROUP_SHINGLES = 3_000_000


def shingles(text: str, width: int, hashes: Cache) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``width`` words."""
    words = WORD.findall(text.translate(LOWER_ASCII))
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return np.unique(window_hashes(codes, min(width, len(words)) or 1)).view(np.int64)


def required(n, percent: int):
    """The least overlap of a set of ``n`` shingles with any partner."""
    return -(-n * percent // 100)


def posted(n: int, percent: int) -> int:
    """How many first shingles a set of ``n`` posts, so that larger partners find enough of theirs."""
    largest = 100 * n // percent
    return n - required(n, percent) + largest - required(largest, percent) + 1


def _sketches(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and digest. The first document of each distinct set in a
    slice also tells how many of its first shingles occur elsewhere in the slice (less the
    number it needs), which ones do not, and which shared ones it is the first to have."""
    hashes = Cache(word_hash)
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            sets = [shingles(t, width, hashes) for t in part.column("text").to_pylist()]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            first = {d: k for k, d in reversed(list(enumerate(digests)))}
            rows = [(len(s), d, None, None, None) for s, d in zip(sets, digests, strict=True)]
            chosen = [k for k in first.values() if len(sets[k])]
            lacks = [len(sets[k]) - required(len(sets[k]), percent) for k in chosen]
            heads = [sets[k][:posted(len(sets[k]), percent)] for k in chosen]
            values, place, count = np.unique(np.concatenate([*heads, np.empty(0, np.int64)]), return_inverse=True,
                                             return_counts=True)
            new, at = np.ones(len(values), bool), 0
            for k, n, head in zip(chosen, lacks, heads, strict=True):
                own = place[at:at + len(head)]
                at += len(head)
                alone = count[own] == 1
                fresh = own[~alone & new[own]]
                new[fresh] = False
                missing = min(n + 1, required(len(sets[k]), percent)) - int((~alone).sum())
                rows[k] = (len(sets[k]), digests[k], missing, values[own[alone]], values[fresh])
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                ["key", "n", "digest", "missing", "alone", "shared"])


def search(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked documents of a group, at most one less than its documents.

    Documents are taken by size; each looks for partners among those before it. Its shingles'
    inverted lists are merged from the shortest on, leaving out as many long ones as a partner
    may be missing from the merged ones; those are probed for the candidates alone."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    entries = np.sort(code.astype(np.int64) * len(sets) + owner)
    begins = np.r_[0, np.cumsum(count)]
    parent = np.arange(len(sets))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    links, end = [], 0
    for x, n in enumerate(sizes.tolist()):
        own = code[end:end + n]
        end += n
        own = own[np.argsort(count[own], kind="stable")]
        need = required(n, percent)
        short, long = own[:n - need + 1], own[n - need + 1:]
        short = short[count[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([entries[begins[s]:begins[s + 1]] for s in short.tolist()]) % len(sets)
        merged = merged[(merged < x) & (sizes[merged] >= need)]
        partners, seen = np.unique(merged, return_counts=True)
        best = np.argsort(-seen, kind="stable")
        partners, seen = partners[best], seen[best]
        step = 4
        while len(partners):
            some, hits = partners[:step], seen[:step]
            partners, seen, step = partners[step:], seen[step:], min(4 * step, 512)
            wanted = long[:, None] * len(sets) + some
            found = entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted
            overlap = hits + found.sum(axis=0)
            linked = False
            for y in some[100 * overlap >= percent * (n + sizes[some] - overlap)].tolist():
                if root(x) != root(y):
                    parent[root(x)] = root(y)
                    links.append((int(ids[x]), int(ids[y])))
                    linked = True
            if linked and len(partners):
                other = np.array([root(y) for y in partners.tolist()]) != root(x)
                partners, seen = partners[other], seen[other]
    return links


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(group, left, right, id): documents that must be searched together."""
    each = sets.select("id", "n", F.explode("shingles").alias("s"))
    common = each.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    rare_first = (each.join(common, "s").groupBy("id", "n")
                  .agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("lists")))
    # Shingles that no other document has come first and leave less room for shared ones.
    room = F.expr(f"cast(n - ceil(n * {percent} / 100) + 1 - (n - size(lists)) as int)")
    near = stored(rare_first.where(room > 0).select("id", "n", F.explode(F.slice("lists", 1, room)).alias("x"))
                  .select("id", "n", "x.s"), "postings")
    heads = near.groupBy("s").agg(F.min("id").alias("head"), F.count("*").alias("df")).where("df > 1")
    clusters = components(near.join(heads, "s").select(F.col("id").alias("a"), F.col("head").alias("b")))
    sized = clusters.join(sets.select("id", "n"), "id")
    total = sized.groupBy("component").agg(F.sum("n").alias("total"))
    placed = sized.join(total, "component")
    whole = placed.where(F.col("total") <= GROUP_SHINGLES).select(
        F.col("component").alias("group"), F.lit(0).alias("left"), F.lit(0).alias("right"), "id")
    # A cluster too large for one task is searched list by list, and a list too large block by block.
    split = near.join(placed.where(F.col("total") > GROUP_SHINGLES).select("id"), "id")
    blocks = split.groupBy("s").agg(F.ceil(2 * F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"),
                                    F.count("*").alias("df")).where("df > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    parts = (split.join(blocks, "s").select("s", "id", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select(F.col("s").alias("group"), F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "id"))
    return whole.union(parts)


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """Per document: key, n (distinct shingles) and component (the smallest key reachable by links)."""
    source = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketches = stored(source.mapInArrow(
        lambda batches: _sketches(batches, width, percent),
        "key long, n long, digest binary, missing long, alone array<long>, shared array<long>"), "sketches")
    copies = sketches.where("n > 0").groupBy("digest").agg(F.min("key").alias("id"))

    # How many of its first shingles each set finds elsewhere, by the first half of its digest.
    node = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long").alias("node")
    first = sketches.where("missing is not null")
    offered = first.select(node, F.explode("alone").alias("s")).union(
        first.select(F.lit(None).cast("long"), F.explode("shared")))
    found = offered.groupBy("s").agg(F.collect_list("node").alias("nodes"), F.count("*").alias("n")).where("n > 1")
    able = (found.select(F.explode("nodes").alias("node"), F.lit(-1).alias("missing"))
            .union(first.select(node, "missing")).groupBy("node").agg(F.sum("missing").alias("missing")).where("missing <= 0"))
    wanted = stored(copies.where("id is not null").select("id", node).join(able, "node", "left_semi").select("id"), "wanted")

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Cache(word_hash)
        for batch in batches:
            for part in slices(batch, "text"):
                own = [shingles(t, width, hashes) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(map(len, own), pa.int64()), pa.array(own, pa.list_(pa.int64()))],
                    ["id", "n", "shingles"])

    sets = stored(source.join(wanted, F.col("key") == F.col("id"), "left_semi")
                  .mapInArrow(full, "id long, n long, shingles array<long>"), "sets")

    def partners(group: pa.Table) -> pa.Table:
        links = search(group.column("id").to_numpy(), [np.array(s.values) for s in group.column("shingles")], percent)
        return pa.table([pa.array([k for k, _ in links], pa.int64()), pa.array([k for _, k in links], pa.int64())], ["a", "b"])

    groups = _candidate_groups(sets, percent)
    links = (groups.join(sets.select("id", "shingles"), "id").groupBy("group", "left", "right")
             .applyInArrow(partners, "a long, b long"))
    merged = components(links).withColumnRenamed("id", "member")
    classes = copies.join(merged, F.col("id") == F.col("member"), "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (sketches.select("key", "n", "digest").join(classes, "digest", "left")
            .select("key", "n", F.coalesce("component", "key").alias("component")))
