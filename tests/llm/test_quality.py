"""Quality rules against plain counts of small made-up texts, and held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quaystream.llm import quality


def plain_counts(text):
    """The rule counts, word by word and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def clean(rng):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(25, 80)))


def test_counts_equal_plain_ones_on_odd_texts(spark):
    rng = random.Random(4)
    run = clean(rng)
    texts = [None, "", " \t\n\v", "é a b # |", "one\n one\none\n\n \none", f"{run} x {run}", "a " * 40, "a b " * 30,
             "漢字 \x85 \x1c z", run, run, "word " * 20_000, clean(rng) + "\n" + "<&>" * 9]
    rows = [(k, t, "clash", True) for k, t in enumerate(texts)] + [(None, run, "clash", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, kept boolean")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    for k, t in enumerate(texts):
        if k != 11:  # the plain version is quadratic
            assert counts(got[k]) == plain_counts(t), k
    assert counts(got[11]) == (20_000, 80_000, 0, 0, 20_000)
    assert [k for k in got if got[k].kept] == [k for k in got if not got[k].base_failed] != []
    assert quality.judge(docs.limit(0), model).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), st.integers(1, 9))
def test_repeated_runs_of_any_length(words, window):
    windows = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(window)}
    assert quality.repeated_words(words, window) == len(covered)


def test_unlabelled_texts_are_told_apart(spark):
    """Half of the texts are labelled; the verdicts on the others must be right, in any partitioning."""
    rng, rows, labels = random.Random(5), [], []
    for k in range(800):
        good = k % 4 > 0
        text = clean(rng) if good else "".join(w + "@~" for w in clean(rng).upper().split(" ")).replace("~", "~ ")
        rows.append((k, text))
        if k % 8 < 4:
            labels.append((k, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([*labels, labels[0], (None, 1), (5000, 0), (6, None)], "doc_id long, quality int")
    model = quality.fit(docs, table)
    got = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    assert all(got[k].kept == (k % 4 > 0) for k in got)
    again = {r.doc_id: r.score for r in quality.judge(docs.repartition(7), quality.fit(docs.repartition(5), table)).collect()}
    assert again == {k: r.score for k, r in got.items()}


def test_threshold_prefers_keeping_good_rows():
    scores, good = np.array([-9, -8, -3, -2, 5, 6, 7]), np.array([0, 0, 1, 0, 1, 1, 1], bool)
    assert -8 < quality.best_threshold(scores, good, loss=10.0) <= -3
    assert -2 < quality.best_threshold(scores, good, loss=0.1) <= 5
    assert quality.best_threshold(scores, good | True, loss=1.0) < -(1 << 60)


def test_every_labelled_row_counts(spark, monkeypatch):
    """However many rows are labelled, one half gives the weights and the other the threshold."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    used, count, judge = [], quality._gram_counts, quality.judge
    monkeypatch.setattr(quality, "_gram_counts", lambda rows, *a: used.append(rows.count()) or count(rows, *a))
    monkeypatch.setattr(quality, "judge", lambda rows, *a: used.append(rows.count()) or judge(rows, *a))
    quality.fit(docs, docs.selectExpr("doc_id", "1 AS quality"))
    corpus, weighed, judged = used
    assert corpus == weighed + judged == 30_000 and abs(weighed - judged) < 1_000


def test_threshold_of_counted_scores():
    scores, good, rows = np.array([-9, -3, -3, 5]), np.array([0, 0, 1, 1], bool), np.array([4, 2, 1, 7])
    for loss in (0.1, 10.0):
        assert quality.best_threshold(scores, good, loss, rows) == quality.best_threshold(
            np.repeat(scores, rows), np.repeat(good, rows), loss)


def test_few_texts_without_a_label_reach_the_join(spark):
    """All rows with a wanted key stay, repeated ones too, and hardly any other text has to move."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text").union(
        spark.createDataFrame([(5, "again"), (None, "no key")], "doc_id long, text string"))
    near = quality.likely_matches(docs, docs.filter("doc_id % 5 = 0").select("doc_id"))
    found = [r.doc_id for r in near.collect()]
    assert near.columns == docs.columns and found.count(5) == 2
    assert set(range(0, 20_000, 5)) <= set(found) and len(found) < 4_100
