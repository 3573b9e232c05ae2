"""Near duplicates, boilerplate lines, benchmark passages, URLs, archives and the pipeline."""

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pedalytics.llm import archives, decontamination, jaccard_join, site_lines, url_filter
from pedalytics.llm.components import components
from pedalytics.llm.texts import LOWER_ASCII, WORD


def slow_components(docs, width, percent):
    sets = {}
    for k, text in docs:
        w = WORD.findall((text or "").translate(LOWER_ASCII))
        sets[k] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    low = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return {k: (len(s), low[k]) for k, s in sets.items()}


@pytest.mark.parametrize("limit", [3_000_000, 60])
def test_near_groups_match_all_pairs(rows, prose, monkeypatch, limit):
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", limit)
    rng, docs = random.Random(8), [(1, None), (2, ""), (3, "one two"), (4, "One TWO"), (5, "one")]
    for base in range(4):
        words = prose(50, base).split()
        for k in range(9):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(50)] = f"w{rng.randrange(99)}"
            docs.append((100 * base + 10 + k, " ".join(own)))
    found = jaccard_join.near_groups(rows(docs), width=3, percent=80).collect()
    assert {r.key: (r.n, r.component) for r in found} == slow_components(docs, 3, 80)


@pytest.mark.parametrize("percent", [80, 90])
def test_near_groups_link_small_sets_of_every_size(rows, percent):
    docs, linked = [], {}
    for small in range(1, 23):
        for large in range(small + 1, 100 * small // percent + 2):
            for _ in range(3):
                k = len(docs)
                words = [f"w{k}x{i}" for i in range(large)]
                docs += [(k, " ".join(words[:small])), (k + 1, " ".join(words))]
                linked[k], linked[k + 1] = k, k if 100 * small >= percent * large else k + 1
    found = jaccard_join.near_groups(rows(docs), width=1, percent=percent).collect()
    assert {r.key: r.component for r in found} == linked


def test_near_groups_of_an_empty_table(rows):
    assert jaccard_join.near_groups(rows([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(70, 71), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {70: 70, 71: 70}


def test_boilerplate_is_relative_to_the_site(rows):
    many = [(k, f"menu\nown text {k}" if k < 6 else f"own text {k}") for k in range(20)]
    docs = rows(many, "a").union(rows([(k + 50, f"menu\nmore {k}" if k < 1 else None) for k in range(20)], "b")).union(
        rows([(99, "menu")], None))
    out = site_lines.without_boilerplate(docs, ratio=0.2)
    assert out.columns == docs.columns
    text = {r.doc_id: r.text for r in out.collect()}
    assert text[0] == "own text 0" and text[50] == "menu\nmore 0" and text[51] is None and text[99] == "menu"
    assert len(text) == 41


def test_copied_texts_are_not_boilerplate(rows, prose):
    same, article = prose(80, 900), prose(150, 901).replace(". ", ".\n").split("\n")
    versions = ["\n".join([*article[:k % len(article)], f"version {k}", *article[k % len(article) + 1:]]) for k in range(30)]
    own = [f"site menu\n{prose(60, k)}" for k in range(60)]
    texts = [same] * 30 + versions + own
    out = {r.doc_id: r.text for r in site_lines.without_boilerplate(rows(list(enumerate(texts)))).collect()}
    assert [out[k] for k in range(60)] == texts[:60]
    assert [out[k] for k in range(60, 120)] == [t.removeprefix("site menu\n") for t in own]


def test_headers_and_footers_of_few_pages_are_boilerplate(rows, prose):
    own = [prose(60, k) for k in range(400)]
    texts = [f"home | news\n{t}\nall rights reserved" if k < 12 else t for k, t in enumerate(own)]
    out = {r.doc_id: r.text for r in site_lines.without_boilerplate(rows(list(enumerate(texts)))).collect()}
    assert [out[k] for k in range(400)] == own


@pytest.mark.parametrize("own_words", [15, 40, 300])
def test_long_menus_go_whatever_else_a_page_holds(spark, rows, prose, own_words):
    pages, own = [], {}
    for site in range(12):
        menu = prose(100, 5000 + site).replace("\n", " ")
        for k in range(60):
            own[100 * site + k] = prose(own_words, 100 * site + k)
            pages.append((100 * site + k, f"{menu}\n{own[100 * site + k]}"))
    docs = rows(pages).withColumn("source", (F.col("doc_id") / 100).cast("int").cast("string"))
    out = {r.doc_id: r.text for r in site_lines.without_boilerplate(docs).collect()}
    assert out == own


def test_tiles_find_moved_parts():
    item = np.arange(20, dtype=np.uint64)
    text = np.concatenate([np.arange(12, 20), [99, 98], np.arange(0, 12), np.arange(12, 17)]).astype(np.uint64)
    assert decontamination.tiles(item, text) == [(0, 10, 17)]  # the longest run comes first
    text = np.concatenate([np.arange(12, 20), [99, 98], np.arange(0, 12)]).astype(np.uint64)
    assert decontamination.tiles(item, text) == [(0, 10, 12), (12, 0, 8)]


def test_contaminated_documents(spark, rows, prose):
    passage = prose(30, 77)
    half = passage.split()
    docs = rows([(1, prose(90, 1) + " " + passage.upper() + " " + prose(90, 2)), (2, " ".join(half[15:] + ["x"] + half[:15])),
                 (3, prose(200, 3)), (4, None), (5, ""), (6, " ".join(half[:8]))])
    bench = spark.createDataFrame([(7, passage), (8, None), (9, "the of")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert {(r.key, r.item) for r in found} == {(1, "7"), (2, "7")}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_must_match_whole(spark, rows):
    docs = rows([(1, "He asked: who wrote the Odyssey? Nobody knew."), (2, "She wrote the Odyssey of her life."),
                 (3, "\u4eca\u5929\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f"), (4, "\u4e2d\u56fd\u7684\u9996\u90fd\u5f88\u5927")])
    bench = spark.createDataFrame([(7, "Who wrote the Odyssey?"), (8, "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc"), (9, "?")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert {(r.key, r.item, r.coverage) for r in found} == {(1, "7", 1.0), (3, "8", 1.0)}


def test_url_rules_and_models(spark):
    urls = [f"http://good{k}.org/tidy/page{k}" for k in range(60)] + [f"http://bad{k}.biz/win-cash/{k}" for k in range(60)]
    odd = [None, "", "no address", "HTTP://A.Org?x=/y", "x://net/tidy/page", "x://net/win-cash/9", "x://sub.bad.org/win/a#f"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = {r.key: r for r in url_filter.judge_urls(pages, ["org/"], ["biz/", "bad.org/win"]).collect()}
    got = [(r.host, r.path, r.rule, r.verdict) for r in (found[k] for k in range(120, 127))]
    # A text that is no address is still scored; without a text there is nothing to score.
    assert found[122].score is not None and found[120].score is None
    assert got == [("", "", None, "block")] * 2 + [("", "", None, got[2][3])] + [
        ("a.org", "", None, got[3][3]), ("net", "/tidy/page", None, "allow"), ("net", "/win-cash/9", None, "block"),
        ("sub.bad.org", "/win/a", "bad.org/win", "block")]


def test_archives_of_one_name_keep_apart(spark, out_root):
    paths = []
    for k in (1, 2):
        os.mkdir(f"{out_root}/{k}")
        paths.append(f"{out_root}/{k}/crawl.arc")
        with open(paths[-1], "wb") as file:
            file.write(b"filedesc://f 0.0.0.0 2001 text/plain 9\n1 0 test\n\n" + f"http://a/{k} 1.2.3.4 2001 text/html 2\nx{k}\n".encode())
    warcs = archives.convert(spark, spark.createDataFrame([(p,) for p in paths], "path string"), f"{out_root}/warc")
    found = archives.read_records(warcs).collect()
    assert sorted((r.url, bytes(r.payload)) for r in found) == [("http://a/1", b"x1"), ("http://a/2", b"x2")] and len({r.id for r in found}) == 2


def test_archives_of_both_versions(spark, out_root):
    big, head = b"y" * 1500, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [("http://a/1", "20010203040506", head + big), ("http://a/2", "20020203040506", head + big),
               ("dns:a", "20020203", b"a record"), ("http://a/3", "20020203040507", head)]
    paths = []
    for version, more in ((1, ""), (2, " 200 - - 0 f")):
        origin = f"{version} 0 test\nURL ...\n".encode()
        data = f"filedesc://f 0.0.0.0 2001 text/plain{more} {len(origin)}\n".encode() + origin + b"\n"
        for url, date, body in records[:2] if version == 1 else records[2:]:
            data += f"{url} 1.2.3.4 {date} text/html{more} {len(body)}\n".encode() + body + b"\n"
        paths.append(f"{out_root}/v{version}.arc" + ".gz" * (version == 2))
        with open(paths[-1], "wb") as file:
            file.write(gzip.compress(data) if version == 2 else data)
    warcs = archives.convert(spark, spark.createDataFrame([(p,) for p in paths], "path string"), f"{out_root}/warc")
    found = {r.url: r for r in archives.read_records(warcs).collect()}
    assert {u: r.type for u, r in found.items()} == {"http://a/1": "revisit", "http://a/2": "response", "dns:a": "resource", "http://a/3": "response"}
    assert found["http://a/1"].refers_to == found["http://a/2"].id and found["http://a/1"]["size"] == 1500
    assert found["http://a/2"].payload == big and found["dns:a"].date == "2002-02-03T00:00:00Z" and found["http://a/3"]["size"] == 0


def test_pipeline_on_odd_rows(spark, rows, prose, out_root):
    passage = prose(25, 500)
    same = prose(120, 1)
    docs = rows([(k, prose(120, k)) for k in [*range(1, 31), 2]] + [(40, same), (41, same.replace("time", "hour")), (42, None), (43, ""),
                (44, prose(100, 44) + " " + passage), (None, prose(90, 45)), (46, "%%% " * 90)])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{out_root}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, out_root)
        assert docs_after.columns == docs.columns, name
        assert stage(spark, docs.limit(0), out_root).count() == 0, name
        docs = docs_after
    ids = [r.doc_id for r in docs.collect()]
    kept = set(ids)
    assert ids.count(2) == 1
    assert kept >= set(range(1, 31)) and not kept & {40, 42, 43, 44, 46}
    tokens = corpus_pipeline.tokens(spark, docs, out_root).collect()
    assert all(len(r.ids) == 4 * r.n_tokens for r in tokens)
