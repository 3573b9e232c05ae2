"""Exact copies, spelling groups and token alignment, against slow versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import alignment, exact_copies, queries, spelling

FOLDER = os.environ["TOKENIZER_DIR"]


def slow_copies(docs):
    """doc_id, keep_id, group size, stays and sha256, one tuple a row; None comes after every id."""
    groups = {}
    for k, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    out = []
    for text, ids in groups.items():
        first = min(ids, key=lambda k: (k is None, k))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(k, first, len(ids), k == first and i == ids.index(first), sha) for i, k in enumerate(ids)]
    return sorted(map(repr, out))


@pytest.fixture
def documents(rows, out_root):
    """Writes (doc_id, text) pairs as a table of several files and returns the table's folder."""
    def write(pairs, mode="append"):
        rows(pairs).coalesce(2).write.mode(mode).parquet(f"{out_root}/documents.parquet")
        return out_root
    return write


COPIES = [(5, "a b"), (3, "a \t\nb"), (9, "a b "), (None, "a b"), (4, "A b"), (7, None), (6, ""), (8, " "), (2, " a b"),
          (11, "x" * 300_000), (10, "x" * 300_000), (12, "x" * 300_000 + "y"), (20, "twice"), (20, "twice"), (None, "alone")]


def found_copies(frame):
    return sorted(repr(tuple(r)) for r in frame.select("key", "kept.key", "n", "stays", "sha256").collect())


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 1) > F.unhex(F.lit("7F"))])
def test_copies_match_a_dictionary_even_if_digests_clash(spark, documents, out_root, digest):
    path = documents(COPIES) + "/documents.parquet"
    assert found_copies(exact_copies.exact_copies(spark, path, f"{out_root}/state", digest=digest)) == slow_copies(COPIES)


def test_the_stream_goes_on_with_new_files(spark, documents, out_root):
    path, state = documents(COPIES) + "/documents.parquet", f"{out_root}/state"
    exact_copies.remember(spark, path, state)
    more = [(1, "a b"), (30, "new")]
    documents(more)
    assert found_copies(exact_copies.exact_copies(spark, path, state)) == slow_copies(COPIES + more)


def test_copies_in_an_empty_table_and_the_columns_of_the_query(spark, documents):
    found = queries.exact_copy_groups(spark, documents([]))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and found.count() == 0


def slow_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def slow_groups(uses, least_letters, least_count, ratio):
    n = {w: k for w, k in Counter(uses).items() if w is not None and len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if slow_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= ratio * n[w] else None for w, v in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("characters", [spelling.CHARACTERS, 50])
def test_spelling_groups_match_all_pairs(spark, monkeypatch, characters):
    monkeypatch.setattr(spelling, "CHARACTERS", characters)
    rng, uses = random.Random(3), [None, "", "short", *["q" * 3000] * 40, *["q" * 2999] * 4, *["q" * 1500 + "é" + "q" * 1499] * 3]
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa"} | {"".join(rng.choice("abé🙂") for _ in range(rng.randint(6, 9))) for _ in range(250)}
    for w in sorted(words):
        uses += [w] * rng.choice([1, 2, 3, 7, 30, 90, 300])
    frame = spark.createDataFrame([(w, 1) for w in uses], "word string, n int")
    found = spelling.spelling_groups(frame, least_letters=6, ratio=3).collect()
    assert {tuple(r) for r in found} == slow_groups(uses, 6, 2, 3) and len(found) == len({r.word for r in found})


def test_a_group_of_many_words_spans_blocks(spark):
    words = [f"common{chr(97 + i)}{chr(97 + k)}" for i in range(20) for k in range(20)]
    found = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    # Each word is near the 19 with another last letter and the 19 with another letter before it.
    assert {r["count"] for r in found.distinct().groupBy("word").count().collect()} == {38} and found.count() == 400 * 38


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as spec, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as model:
        return spec.read(), model.read()


ALIGNED = ["hello there, world", "", None, "  two  spaces\n", "中文字 🙂é", "▁ is no space", "<s> <|endoftext|>", "don't", "a\u0000b",
           "don't", "antidisestablishmentarianism " * 50, "x" * 700_000]


def slow_alignment(own, text):
    """Ids of both kinds, the groups as text and the linked ids."""
    ids = [own.kinds[0].encode(text or "").tolist(), own.kinds[1].encode([text or ""])[0]]
    ends = [np.cumsum([len(kind.tokens[k]) for k in one]).tolist() for kind, one in zip(own.kinds, ids, strict=True)]
    if not text or any(b"".join(kind.tokens[k] for k in one) != f" {text}".encode() for kind, one in zip(own.kinds, ids, strict=True)):
        return 0, 0, "", []
    borders, groups, at = sorted(set(ends[0]) & set(ends[1])), [], [0, 0]
    for border in borders:
        parts = []
        for side in (0, 1):
            to = ends[side].index(border, at[side]) + 1
            parts.append(",".join(map(str, ids[side][at[side]:to])))
            at[side] = to
        groups.append("|".join(parts))
    links = [(int(g.split("|")[0].split(",")[-1]), int(g.split(",")[-1].split("|")[-1])) for g in groups]
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_matches_byte_offsets(spark, documents, vocabularies):
    own, folder = alignment.aligner(*vocabularies), documents(list(enumerate(ALIGNED)))
    expected = {k: slow_alignment(own, t) for k, t in enumerate(ALIGNED)}
    assert expected[0][0] and not expected[5][0] and expected[6][0]
    counts = Counter(pair for *_, links in expected.values() for pair in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    found = queries.aligned_tokens(spark, folder).collect()
    assert {tuple(r) for r in found} == {
        (k, a, b, len(links), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "") for k, (a, b, groups, links) in expected.items()}
    assert len(counts) <= alignment.most_pairs(*(kind.tokens for kind in own.kinds))


def test_alignment_of_an_empty_table(spark, documents):
    assert queries.aligned_tokens(spark, documents([])).count() == 0


def test_products_match_dense_matrices():
    rng = np.random.default_rng(5)
    dense = [rng.integers(0, 3, shape) for shape in ((6, 8), (8, 5))]
    sparse = [alignment.Rows(np.r_[0, np.cumsum((m > 0).sum(axis=1))], np.nonzero(m)[1], m[m > 0], m.shape[1]) for m in dense]
    found = alignment.product(*sparse)
    out = np.zeros((6, 5), int)
    out[found.row_numbers(), found.columns] = found.values
    assert (out == dense[0] @ dense[1]).all()


def test_tokens_of_one_group_are_linked():
    # Bytes 0-2 form a group of two tokens on either side, bytes 3-5 one of a single token and two.
    left, right = alignment.same_group(np.array([1, 2, 3]), np.array([2, 1, 1, 2]))
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (2, 3)]
    shared = alignment.overlaps(np.array([1, 2, 3]), np.array([2, 1, 1, 2]))
    assert shared.values.tolist() == [1, 1, 1, 1, 2]
