import random

import pytest

WORDS = ("the of and to in is that for it was on are time person year way day thing man world life hand part child eye woman place work week case point "
         "company number group problem fact as with his they at").split()


@pytest.fixture
def prose():
    """Made-up prose: ``prose(n, seed)`` gives n words, half of them common, in sentences and lines."""
    def make(n: int, seed: int) -> str:
        rng, out = random.Random(seed), []
        while len(out) < n:
            some = [rng.choice(WORDS[:12]) if rng.random() < 0.5 else rng.choice(WORDS) + rng.choice(WORDS) for _ in range(min(n - len(out), rng.randint(6, 14)))]
            out += [some[0].capitalize(), *some[1:-1], some[-1] + "." + "\n" * (rng.random() < 0.2)] if len(some) > 1 else some
        return " ".join(out).replace("\n ", "\n")
    return make


@pytest.fixture
def rows(spark):
    """A frame of documents from (doc_id, text) pairs, with columns whose names operators use themselves."""
    def make(pairs, source="a"):
        return spark.createDataFrame(
            [(k, t, "en", source, len(t or ""), 1, "x", True) for k, t in pairs],
            "doc_id long, text string, lang string, source string, n_chars long, n int, site string, kept boolean")
    return make
