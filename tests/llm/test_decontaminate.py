"""Benchmark passages are found whole, edited and reordered in part, and nothing else is."""

import random

import numpy as np

from tests.llm.rows import documents, prose
from viewscope.llm import decontaminate as d


def test_common_subsequence():
    cases = [("", "ab"), ("abcab", "bacba"), ("aaaa", "aa"), ("abcde", "xaxbxcxdxe"), ("abc", "cba")]
    expected = [0, 3, 2, 5, 1]
    assert [d.common_subsequence([c.encode() for c in a], [c.encode() for c in b]) for a, b in cases] == expected


def test_leaks(spark):
    items = [prose(5000 + i, 20 + i) for i in range(30)] + [None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(3, items[3])], "item_id long, text string")
    edited = items[4].split()
    edited[3], edited[9] = "changed", "words"
    texts = [prose(i, 200) for i in range(40)] + [
        prose(60, 100) + " " + items[3].upper() + ". " + prose(61, 50), items[7], prose(62, 33) + " " + " ".join(edited),
        None, "", " ".join(items[9].split()[:8]) + " " + prose(63, 90)]
    found = {(r["doc_id"], r["item_id"]) for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(40, 3), (41, 7), (42, 4)}
    assert d.find_leaks(documents(spark, texts).limit(0), benchmark).count() == 0
    assert d.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_copies_of_a_large_benchmark(spark):
    items = [prose(20_000 + i, 15 + i % 45, "abc") for i in range(3000)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = items[::50] + [prose(i, 100, "abc") for i in range(20)]
    found = {(r["doc_id"], r["item_id"]) for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, 50 * i) for i in range(60)}


def test_short_items_in_long_documents(spark):
    items = [prose(9000 + i, 4 + i % 12) for i in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(i, 301 + i)} {item} {prose(100 + i, 400)}" for i, item in enumerate(items)] + [prose(500, 3000)]
    found = {(r["doc_id"], r["item_id"], r["start_word"]) for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i, 301 + i) for i in range(60)}


def test_items_with_two_words_in_five_changed(spark, monkeypatch):
    monkeypatch.setattr(d, "BENCHMARK_CHARS", 4000)  # three passes
    items = [prose(3000 + i, 15 + i % 40) for i in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for at in random.Random(i).sample(range(len(words)), 2 * len(words) // 5):
            words[at] = prose(i * 100 + at, 1)
        texts.append(f"{prose(i, 50 + i)} {' '.join(words)} {prose(100 + i, 80)}")
    texts += [prose(900 + i, 300) for i in range(40)]
    found = {(r["doc_id"], r["item_id"]) for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    right = {(i, i) for i in range(60)}
    assert found <= right and len(found) >= 54


def test_text_longer_than_a_stretch(spark):
    item = prose(1, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [f"{prose(2, before)} {item} {prose(3, 9000)}" for before in (d.WORDS_AT_ONCE - 15, d.WORDS_AT_ONCE, 2 * d.WORDS_AT_ONCE - 29)]
    starts = [r["start_word"] for r in d.find_leaks(documents(spark, texts), benchmark).orderBy("doc_id").collect()]
    assert starts == [d.WORDS_AT_ONCE - 15, d.WORDS_AT_ONCE, 2 * d.WORDS_AT_ONCE - 29]


def test_words_of_many_passages_reach_none_of_them():
    words = [[b"%d-%d" % (p, i) for i in range(40)] for p in range(64)]
    column = {w: i for i, w in enumerate(w for x in words for w in x)}
    places = np.repeat(np.eye(64, dtype=np.float32), 40, axis=0)
    (group,) = d.PassageSpace(list(range(64)), words, column, places, 0.5).classes
    mixed = np.array([column[x[i]] for i in range(40) for x in words])
    first = np.arange(0, len(mixed) - group.window, group.step)
    assert not len(group.within_reach(mixed, first, first + group.window, 0.25))
    whole = np.r_[mixed[:100], np.arange(40), mixed[100:200]]
    assert len(group.within_reach(whole, np.array([0, 95]), np.array([49, 144]), 0.25)) == 1
