"""Corpus operators against brute-force versions on small made-up texts, with odd rows."""

from __future__ import annotations

import json
import os
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quaystream.llm import (benchmark_leaks, components, main_text, near_vectors, packing, repeats, ring, simhash,
                            toxicity, url_rules, web_archive)
from quaystream.llm.texts import one_by_one

DOCS = "doc_id long, text string, shard string, removed int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with clashing extra columns."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, "   \n"), (4, "é"), (5, "same text"), (6, "same text"), (None, "no key"),
       (7, words(1, 30_000))]


def test_components_of_chains_cliques_and_bad_links(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50 + a, 50 + b) for a in range(6) for b in range(a)]
    df = spark.createDataFrame(links + [(99, 99), (None, 3), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in components.components(df).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 50 for k in range(50, 56)}
    assert components.components(df.limit(0)).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    base = words(2, 300).split()
    texts = ODD + [(100 + k, " ".join([*base[:k], "changed", *base[k + 1:]])) for k in range(60)]
    got = simhash.simhash_groups(documents(spark, texts)).collect()
    prints = {(k, t): simhash.fingerprint(t, 4) for k, t in texts}
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((k or 0, f) for (k, _), f in prints.items())
    root = {f: f for f in prints.values()}
    for _ in root:
        for a in root:
            for b in root:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    least = {}
    for (k, _), f in prints.items():
        least[root[f]] = min(least.get(root[f], k or 1e9), k or 1e9)
    assert all(r.component_id == least[root[r.fingerprint]] for r in got if r.component_id is not None)
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def covered(texts, length, keep_first):
    """Bytes under strings that occur elsewhere (before, with keep_first)."""
    data = [(k, (t or "").encode()) for k, t in texts]
    seen: dict = {}
    for k, d in data:
        for p in range(len(d) - length + 1):
            seen.setdefault(d[p:p + length], []).append((k, p))
    gone = {k: set() for k, _ in data}
    for places in seen.values():
        for k, p in sorted(places)[1 if keep_first else 0:] if len(places) > 1 else []:
            gone[k].update(range(p, p + length))
    return {k: bytes(b for p, b in enumerate(d) if p not in gone[k]) for k, d in data}


@pytest.mark.parametrize("group_limit", [500, 0])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_equal_brute_force(spark, monkeypatch, keep_first, group_limit):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", group_limit)
    passage, other = words(3, 60), words(4, 45)
    texts = [(k, t) for k, t in ODD if k and k < 7] + [
        (10, f"{words(5, 40)} {passage} {words(6, 30)}"), (11, f"{words(7, 10)} {passage}"), (12, passage),
        (13, f"{other} {words(8, 9)} {other}"), (14, "ab" * 300), (15, f"é{passage[1:]}é")]
    texts += [(20 + k, f"{words(20 + k, 20)} {passage} {words(40 + k, 20)}") for k in range(8)]
    got = repeats.remove_repeats(documents(spark, texts), length=130, keep_first=keep_first, as_bytes=True).collect()
    assert {r.doc_id: bytes(r.text) for r in got} == covered(texts, 130, keep_first)
    assert got[0].shard == "x"


def test_corpus_loses_repeated_passages_of_over_50_words(spark):
    long, short = words(11, 51), words(12, 50)
    assert len(long) < 400
    chinese = "".join(chr(0x4e00 + 7 * k) for k in range(51))
    texts = [(1, f"one {long} two"), (2, f"thr\u00e9e {long.replace(' ', '  ')}\nfour"), (3, f"five {short} six"),
             (4, f"seven {short} eight"), (5, long), (6, f"nine {chinese}"), (7, f"ten {chinese} eleven"), (8, None)]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in texts], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    left = dict(texts) | {2: "thr\u00e9e four", 7: "ten eleven", 8: ""}
    assert got == {k: (t, len(t)) for k, t in left.items() if k != 5}


def test_words_are_hashed_and_searched_by_the_same_python_worker(spark, monkeypatch):
    plans, store = [], repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
                        or store(df))
    passage = words(13, 51)
    got = repeats.remove_repeats(documents(spark, [(1, passage), (2, passage), (3, "other")]), words=51).collect()
    assert {r.doc_id: r.text for r in got} == {1: passage, 2: "", 3: "other"}
    assert plans[0].count("MapInArrow") == 1


def test_benchmark_leaks_tolerate_replaced_words(spark):
    item = words(9, 40).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = ODD + [(20, f"{words(10, 50)} {' '.join(item)} tail"), (21, f"x {' '.join(changed).upper()}!"),
                   (22, " ".join(item[:8]) + words(11, 50)), (23, words(12, 200))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "not there")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.equal_words for r in
           benchmark_leaks.benchmark_leaks(documents(spark, texts), bench).collect()}
    assert got.keys() == {(20, 1), (21, 1)} and got[20, 1] == 40 and 30 <= got[21, 1] < 40
    assert benchmark_leaks.benchmark_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_benchmark_items_of_any_length_and_script_are_found(spark):
    # Made-up items; the documents hold them whole, changed by one word, or not at all.
    items = [(1, "name the largest moon of this planet now"), (2, "月亮绕着地球转，地球绕着太阳转。"), (3, "yes"), (4, "?!")]
    texts = [(1, f"{words(1, 30)} Name the largest moon of this planet, now! {words(2, 30)}"),
             (2, "name the smallest moon of this planet now"), (3, "古人说：月亮绕着地球转、地球绕着太阳转，如此而已"),
             (4, "太阳很大"), (5, "yes, yes and yes"), (6, None), (7, "")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, texts)
    got = sorted((r.doc_id, r.item_id, r.first_word, r.words) for r in
                 benchmark_leaks.benchmark_leaks(docs, bench).collect())
    assert got == [(1, 1, 30, 8), (3, 2, 3, 14), (5, 3, 0, 1)]
    assert {r.doc_id for r in benchmark_leaks.drop_leaks(docs, bench).collect()} == {2, 4, 5, 6, 7}


def test_benchmark_leaks_equal_a_verbatim_search(spark, small_dir):
    docs, bench = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, bench).collect()}
    items = bench.collect()
    verbatim = {(d.doc_id, i.item_id) for d in docs.collect() for i in items if i.text and i.text in (d.text or "")}
    assert verbatim and verbatim <= found


def test_packing_is_gapless_and_equals_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + [(30 + k, words(30 + k, 200)) for k in range(20)] + [(60, "it's  two   spaces\n\n12½ ñandú"),
                                                                             (61, "a<|endoftext|>b"), (62, "x" + " " * 2_000_000)]
    rows = packing.pack(documents(spark, texts), packing.default_vocabulary(), length=512).collect()
    got: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert [n for _, n in sorted(ends.items())][:-1] == [512] * (len(ends) - 1)


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)]).T
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    path = grid[:, np.argsort(keys)]
    assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_ring_balances_and_moves_little(spark):
    docs = spark.createDataFrame([(k, "t", "x", 1) for k in [*range(2000), 5, 5, None, None]], DOCS)
    before = ring.assign_shards(docs, 7).collect()
    shards = [[r.slot for r in before if r.shard == s] for s in range(7)]
    assert {len(s) for s in shards} <= {286, 287} and sum(map(len, shards)) == 2004
    assert all(sorted(s) == list(range(len(s))) for s in shards)
    loose = [{r.doc_id: r.shard for r in ring.assign_shards(docs, n, slack=0.25).collect()} for n in (7, 8)]
    moved = sum(loose[0][k] != loose[1][k] for k in loose[0])
    assert moved < 0.4 * len(loose[0])  # a plain remainder would move seven of eight
    assert ring.assign_shards(docs.limit(0), 7).count() == 0


def test_url_rules_take_the_longest_and_survive_odd_urls(spark):
    urls = ["http://www.Example.com/en/a?x", "http://example.com/en/", "http://notexample.com/en/", "http://a.net/es/1",
            "http://a.net/de", "http://a.org/casino/x", "http://example.com", None, "", "no url", "http://example.com/en/"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "id int, url string, verdict string")
    got = {r.id: (r.rule, r.verdict) for r in
           url_rules.judge_urls(pages, [*url_rules.SECTION_RULES, *url_rules.PAGE_RULES]).collect()}
    block = ("example.com/en/", "block")
    assert got == {0: ("www.example.com/en/", "allow"), 1: block, 2: ("com/", "allow"), 3: ("net/es/", "block"),
                   4: (None, "allow"), 5: ("casino", "block"), 6: (None, "allow"), 7: (None, "allow"),
                   8: (None, "allow"), 9: (None, "allow"), 10: block}


def test_toxicity_tells_aimed_from_negated_and_learns_from_labels(spark):
    # Made-up insult words, so that nothing but the labels can teach them.
    rng, rows = random.Random(1), []
    for k in range(600):
        body = words(1000 + k, 40).split()
        if toxic := k % 5 == 0:
            for _ in range(3):
                body.insert(rng.randrange(len(body)), rng.choice(["zorgling", "quibbat"]))
        rows.append((k, " ".join(body), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 450"))
    assert {"zorgling", "quibbat"} <= model.words.keys()
    scored = toxicity.score(table.filter("doc_id >= 450"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    classes = toxicity._Classes(model.words, model.beginnings)
    kind = lambda text: [n for (n, _), v in zip(toxicity.KINDS, toxicity.clause_kinds(text, classes)) if v]
    assert kind("You zorgling!") == ["aimed"] and kind("not a zorgling") == ["negated"]
    assert kind("he said zorgling. I will hurt you") == ["reported", "threat"] and kind(None) == []
    assert kind("zorgling, all of you") == ["aimed"] and kind("I will not hurt you") == ["negated"]
    assert kind("what a zorgling") == ["plain"] and kind("it can hurt") == []
    untaught = toxicity.fit(table.limit(0))
    assert all(0 <= r.score < 0.5 for r in toxicity.score(documents(spark, ODD), untaught).collect())


def test_texts_of_a_column_are_not_all_held_at_once():
    column = pa.array([letter * 1_000_000 for letter in "abcdefghij"] + [None, ""])
    tracemalloc.start()
    sizes = [len(t or "") for t in one_by_one(column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [1_000_000] * 10 + [0, 0] and peak < 4_000_000


def test_toxicity_separates_texts_that_share_their_insult_words(spark):
    # Made-up insult words: hurled at somebody in toxic texts, quoted, denied or rarely just used in clean ones.
    rng, rows = random.Random(2), []
    for k in range(1500):
        body, toxic = words(3000 + k, 40).split(), k % 5 == 0
        word = rng.choice(["zorgling", "quibbat", "ux"])
        if toxic:
            said = [f". you {words(k + n, 1)} {word} {words(k - n, 1)} ." for n in (1, 2)]
        else:
            said = {1: [f". she said {word} ."], 2: [f". he is not a {word} ."], 3: [f". the {word} ."]}.get(k % 40, [])
        for part in said:
            body.insert(rng.randrange(len(body)), part)
        rows.append((k, " ".join(body), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 1000"))
    assert {"zorgling", "quibbat", "ux"} <= model.words.keys()
    scored = toxicity.score(table.filter("doc_id >= 1000"), model).collect()
    wrong = [r.doc_id for r in scored if (r.score >= 0.5) != bool(r.toxic)]
    assert len(wrong) <= 0.02 * len(scored)
    assert not any(r.score >= 0.5 for r in scored if r.doc_id % 40 in (1, 2) and not r.toxic)


def test_main_text_drops_marked_and_shared_lines(spark):
    frame = "<div>Site name</div>{}<div>All rights reserved</div>"
    rows = [(1, "http://h/a", frame.format("<p>First &amp; only</p>")), (2, "http://h/b", frame.format("<p>Second</p>")),
            (3, "http://g/a", "<nav>Menu</nav><article><h1>T</h1><p>a <b>b</b>c<p class='ad'>buy</p></article><p>x"),
            (4, None, None), (5, "http://k/", ""), (6, "http://z/", "<script>if (a<b) {}</script>text <p")]
    got = {r.id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got == {1: "First & only", 2: "Second", 3: "T a bc", 4: "", 5: "", 6: "text <p"}


def test_main_text_is_the_same_however_pages_are_divided(spark):
    pages = [(k, f"http://h{k % 2}/{k:03}", f"<div>Site {k % 2}</div><p>Page {k}</p><div>Legal</div>") for k in range(40)]
    table = spark.createDataFrame(pages, "id int, url string, html string")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for parts in ("1", "7", "60"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert {r.id: r.text for r in main_text.main_text(table).collect()} == {k: f"Page {k}" for k in range(40)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_main_text_of_careless_pages():
    text = lambda page: " ".join(line for line, _ in main_text.page_lines(page))
    assert text('<body class="has-sidebar"><p>One<main class="content social"><p>Two</main>') == "One Two"
    assert text('<p class="ad">buy<p>One<ul><li class="ad">buy<li>Two<ul><li>Three</ul></ul><div class="with-menu">Four') == (
        "One Two Three Four")
    for part in ("<a ", "<script ", "<!", "<a '", "<!--", "<p class=ad>x"):  # a megabyte of each must not take long
        start = time.time()
        main_text.page_lines(part * (1_000_000 // len(part)))
        assert time.time() - start < 20, part


def test_common_lines_equal_the_table_method():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got, rest = main_text.common_lines(a, b), iter(b)
        assert len(got) == best[-1][-1] and got == sorted(set(got)) and all(a[k] in rest for k in got)
    assert len(main_text.common_lines([1] * 4000, [1] * 3999)) == 3999


def test_main_text_keeps_the_article_of_copied_pages(spark):
    frame = "<div>Site name</div><p>{}</p><div>All rights reserved</div>"
    rows = [(k, f"http://h/a?copy={k}", frame.format("First")) for k in range(3)] + [
        (3, "http://h/b", frame.format("Second")), (4, "http://h/z", frame.format("First")),
        (5, "http://g/a", "<p>Alone"), (6, "http://g/a", "<p>Alone"),
        (7, None, frame.format("Third")), (8, None, frame.format("Third")), (9, None, frame.format("Fourth"))]
    got = {r.id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got == {0: "First", 1: "First", 2: "First", 3: "Second", 4: "First", 5: "Alone", 6: "Alone",
                   7: "Third", 8: "Third", 9: "Fourth"}


def test_main_text_compares_marked_articles_too(spark):
    page = "<article><h1>{0}</h1><p>Quoted<p>End of {0}</article><article><p>Also on this site</article>"
    rows = [(1, "http://h/a", page.format("First")), (2, "http://h/b", page.format("Second")),
            (3, "http://g/a", "<article>Story<p>Same</article><article>x</article>"),
            (4, "http://g/b", "<article>Story, corrected<p>Same</article><article>x</article><article>y</article>"),
            (5, "http://k/a", "<article>One</article><article>Two</article><article>Three</article>"),
            (6, "http://k/b", "<article>One</article><article>Two</article><article>Four</article>")]
    got = {r.id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    # 5 and 6 are mostly the same, so neither loses what they share
    assert got == {1: "First Quoted End of First", 2: "Second Quoted End of Second", 3: "Story Same",
                   4: "Story, corrected Same y", 5: "One Two Three", 6: "One Two Four"}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    points = [(k, (centres[k % 12] + rng.standard_normal(16) * (0.12 if k % 3 else 0.25)).tolist(), k % 2)
              for k in range(240)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [1.0, None], 1), (303, [float("nan")] * 16, 1),
           (304, points[0][1], None), (305, points[0][1], 0), (306, [1.0], 1), (307, [], 1)]
    table = spark.createDataFrame(points + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors.vector_groups(table, passes=6).collect()}
    known = [*points, odd[5]]
    x = np.array([p[1] for p in known])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([p[2] for p in known])
    links = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    assert [got[p[0]].n_links for p in known] == (links.sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (300, 301, 302, 303, 304, 306, 307))


@pytest.mark.parametrize("block_values", [near_vectors.BLOCK_VALUES, 20_000])
def test_vector_links_are_complete_when_all_vectors_point_one_way(spark, monkeypatch, block_values):
    monkeypatch.setattr(near_vectors, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1500, 32)) + 2  # unrelated vectors have a mean cosine of 0.8
    x = np.concatenate([x, x + rng.standard_normal(x.shape) * 0.55])
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_vectors.vector_groups(table, passes=2, window=4).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert [got[k] for k in range(len(x))] == ((x @ x.T >= 0.93).sum(axis=1) - 1).tolist()


def test_archive_records_round_trip(spark):
    page = b"<title>A &amp; B</title><a href='/x'>link</a><p>caf\xe9</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\n\r\n" + page
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://h/\r\n"
              b"WARC-Concurrent-To: <urn:uuid:2>\r\nWARC-Concurrent-To: <urn:uuid:3>\r\n"
              b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    rows = [(bytearray(r) if r is not None else None,) for r in (record, None, b"", b"junk", b"WARC/1.0\r\n\r\n")]
    got = {r.record_type: r for r in web_archive.derived_records(
        spark.createDataFrame(rows, "record binary")).collect()}
    assert got.keys() == {"metadata", "conversion"}
    for r in got.values():
        _, fields, rest = web_archive.read_headers(bytes(r.record))
        fields = dict(fields)
        block = rest[:int(fields["Content-Length"])]
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and rest[len(block):] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == web_archive._digest(block) == r.block_digest
        if r.record_type == "conversion":
            assert block.decode() == "A & B\nlink\ncafé"
        else:
            about = json.loads(block)
            assert about["payload-digest"] == "sha1:ABC" and ["X-A", "1"] in about["headers"] and about["links"] == ["/x"]
            assert [v for n, v in about["source"] if n == "WARC-Concurrent-To"] == ["<urn:uuid:2>", "<urn:uuid:3>"]
