"""Quality rules, the quality model and toxic spans."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import quality_model, quality_rules, toxicity
from pedalytics.llm.texts import WORD, Cache, word_hash


def slow_counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(inside))


def test_plain_counts_match_a_slow_count(prose):
    texts = ["", " \n ", "a", "a b c d e f g h " * 3, "x\nx\n\n\nx", prose(60, 1) + prose(60, 1), "é#*$ \u00a0|", "a " * 9]
    found = quality_rules.plain_counts(texts, [WORD.findall(t) for t in texts], Cache(word_hash))
    assert [tuple(r) for r in found.tolist()] == [slow_counts(t) for t in texts]


def test_rules_keep_prose_and_reject_junk(rows, prose):
    junk = "".join(f"{w}%%% " for w in prose(100, 7).split())
    docs = rows([(k, prose(80, k)) for k in range(40)] + [(90, None), (91, ""), (92, junk), (93, junk.upper()), (93, junk.upper())])
    judged, rules = quality_rules.apply_rules(docs)
    kept = [r.doc_id for r in judged.where(rules["kept"]).collect()]
    assert sorted(kept) == list(range(40))


def test_rules_keep_small_languages(rows, prose):
    """Two made-up languages: one with 0.1 per cent of the words, one with too few for a reference."""
    other = str.maketrans("aeiothnsr", "\u03b1\u03b5\u03b9\u03bf\u03c4\u03b7\u03bd\u03c3\u03c1")
    small = [(k, prose(300, k).translate(other)) for k in range(1000, 1005)]
    tiny = [(2000, prose(300, 2000).translate(str.maketrans("aeiothnsr", "\u0430\u0435\u0438\u043e\u0442\u0445\u043d\u0441\u0440")))]
    docs = rows([(k, prose(5000, k)) for k in range(300)]).union(rows(small).withColumn("lang", F.lit("small"))).union(
        rows(tiny + [(2001, "a b c d e f g h " * 20)]).withColumn("lang", F.lit("tiny")))
    judged, rules = quality_rules.apply_rules(docs)
    assert {r.doc_id for r in judged.where(rules["kept"]).where("doc_id >= 1000").collect()} == {*range(1000, 1005), 2000}


def test_references_count_every_word(rows, prose):
    texts = [prose(50, k) for k in range(30)] + [None, "", " \n", " the\x0bthe\u00a0x  "]
    refs = quality_rules.language_references(rows(list(enumerate(texts))).repartition(7), common=5)
    words = Counter(w for t in texts for w in WORD.findall(t or ""))
    best = sorted(words, key=lambda w: (-words[w], w))[:5]
    shares = [words[w] / words.total() for w in best]
    assert refs.words["en"][0] == best
    assert refs.words["en"][1] == pytest.approx([*shares, 1 - sum(shares)])
    assert refs.classes["en"] == pytest.approx(quality_rules.class_counts("".join(t or "" for t in texts)) / sum(map(len, filter(None, texts))))


def test_rules_on_an_empty_table(rows):
    judged, rules = quality_rules.apply_rules(rows([]))
    assert judged.select(rules["kept"]).count() == 0


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_additive_model_with_one_label_is_constant():
    model = quality_model.fit_additive(np.random.default_rng(0).random((10, 3)), np.ones(10))
    assert len(set(model.score(np.random.default_rng(1).random((5, 3))))) == 1


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(3)
    evidence, steps = rng.normal(size=7), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, True, False, False, False])
    weight, toxic = 0.0, np.zeros(7)
    for path in itertools.product((0, 1), repeat=7):
        score = sum(e for e, s in zip(evidence, path, strict=True) if s)
        score += sum(steps[path[k - 1], path[k]] for k in range(1, 7) if not starts[k])
        score += sum(steps[0, 1] for k in range(7) if starts[k] and path[k])
        weight += np.exp(score)
        toxic += np.exp(score) * np.array(path)
    assert toxicity.forward_backward(evidence, starts, steps) == pytest.approx(toxic / weight)


def test_long_chains_equal_short_ones():
    rng = np.random.default_rng(5)
    evidence, steps = rng.normal(size=1000) - 2, np.array([[0.2, -0.3], [0.1, 0.4]])
    starts = np.arange(1000) % 250 == 0
    whole = toxicity.forward_backward(evidence, starts, steps)
    assert whole[250:500] == pytest.approx(toxicity.forward_backward(evidence[250:500], starts[250:500], steps))


def test_toxic_spans_are_found(rows, prose):
    # Made-up toxic words for the test.
    rng, bad = random.Random(2), ["grubvile", "snotface"]
    texts = []
    for k in range(120):
        words = prose(60, k).split()
        if k % 3 == 0:
            words[rng.randrange(60)] = bad[k % 2]
        texts.append(" ".join(words))
    field = toxicity.fit_field(texts, [k % 3 == 0 for k in range(120)])
    docs = rows([(1, prose(50, 900) + " you grubvile snotface!"), (2, prose(50, 901)), (3, None), (4, "")])
    found = {r.doc_id: r.x for r in docs.select("doc_id", toxicity.toxic_spans(field)("text").alias("x")).collect()}
    assert found[1].score > 0.7 > found[2].score
    start, end = found[1].spans[0].start, found[1].spans[-1].end
    assert (prose(50, 900) + " you grubvile snotface!")[start:end].startswith("grubvile")
    assert found[3].score == found[4].score == 0 and found[3].spans == []
