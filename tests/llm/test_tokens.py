"""Byte-pair encoding and token files, against the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pedalytics.llm import prefix_bpe, token_frames

PIECES = [" ", "  ", "\n", "\t", "\u00a0", "a", "the", "ing", "é", "ß", "中文", "🙂", "12", "'s", "'", "...", "\u0301", "Z", "\r\n", "x" * 70]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def odd_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_encoding_equals_the_library(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=pairs, special_tokens={})
    own = prefix_bpe.encoder(ranks)
    texts = [*odd_texts(3000, 1), "", " ", " a", "a ", "a b", "a  b", "a, b\n c"]
    together = own.encode_all(texts)
    for text, ids in zip(texts, together, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.encode(text) == ids and own.decode(ids) == text.encode()
    assert own.decode_all(together).to_pylist() == [t.encode() for t in texts]
    assert own.encode_all([]) == [] and len(own.decode_all([])) == 0


def test_a_missing_byte_is_reported():
    with pytest.raises(ValueError, match="lacks the byte 99"):
        prefix_bpe.PieceEncoding(prefix_bpe.Vocabulary([b"a", b"b", b"ab"]), b"abcab")


def test_appends_and_edits_equal_a_new_encoding(ranks):
    v, rng = prefix_bpe.encoder(ranks).vocabulary, random.Random(4)
    piece = prefix_bpe.PieceEncoding(v)
    for _ in range(300):
        new = "".join(rng.choice("theinganor") for _ in range(rng.randint(0, 6))).encode()
        if rng.random() < 0.5:
            piece.append(new)
        else:
            a, b = sorted(rng.randint(0, len(piece.data)) for _ in range(2))
            piece.replace(a, b, new)
        assert piece.ids() == v.merge(piece.data)
    piece.append(b"theinganor" * 60)
    assert piece.replace(0, 1, b"q") < len(piece.data) / 2 and piece.ids() == v.merge(piece.data)


def test_token_files_round_trip(spark, rows, prose, out_root):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_str(spec)
    texts = {k: t for k, t in enumerate([prose(300, 5), "", None, *odd_texts(60, 2), "ab,", "Don't; a--b", "GİBİ. İ! İK, iİ"], 10)}
    docs = rows([(k, t) for k, t in reversed(texts.items())] + [(None, "last words")])
    files = token_frames.write_tokens(docs, f"{out_root}/tokens", spec, end_id=1)
    found = {r.key: r for r in token_frames.read_tokens(spark, files).collect()}
    start = 3
    assert found[None].start == 0
    for k, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids and found[k].start == start
        start += len(ids)
    some = token_frames.read_tokens(spark, files, {12, 10}).collect()
    assert {r.key: r.ids for r in some} == {k: found[k].ids for k in (10, 12)}


def test_a_damaged_frame_is_refused(tmp_path):
    with open(tmp_path / "x", "wb") as file:
        writer = token_frames.FrameWriter(file)
        writer.add(1, b"abcd" * 9)
        writer.add(2, b"efgh")
        writer.finish()
    data = bytearray((tmp_path / "x").read_bytes())
    data[len(writer.pack.compress(b"abcd" * 9)) + 10] ^= 1
    (tmp_path / "x").write_bytes(data)
    store, path = token_frames.storage(str(tmp_path / "x"))
    with store.open_input_file(path) as file:
        reader = token_frames.FrameReader(file)
        assert reader.read(0) == b"abcd" * 9
        with pytest.raises(Exception):
            reader.read(1)
