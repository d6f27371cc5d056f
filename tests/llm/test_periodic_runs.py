"""Runs of repeated words equal those that trying every start and period finds."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, prose
from viewscope.llm import periodic_runs as p


def expected(words):
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                stretch = words[start:end]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.add((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(1, 40), st.integers(0, 150)), max_size=5), st.integers(1, 4))
def test_equals_trying_every_period(parts, letters):
    words = []
    for seed, period, length in parts:
        block = random.Random(seed).choices([b"a", b"b", b"c", b"d"][:letters], k=period)
        words += (block * (length // period + 1))[:length]
    assert p.find_runs(words) == expected(words)


def test_a_period_of_nearer_repeats():
    v, x, y = ([f"{c}{i}".encode() for i in range(n)] for c, n in (("v", 16), ("x", 3), ("y", 4)))
    words = ([*v, *x] * 2 + [*v, *y] * 2) * 4
    assert p.find_runs(words) == expected(words) == [(0, len(words), 78)]


def test_rows(spark):
    texts = [None, "", "one two", "x " * 30, prose(1, 50) + "\n" + "a b\tc " * 20 + prose(2, 9), "w " * 200_000, prose(3, 40) + " " + prose(3, 40)]
    found = {r["doc_id"]: r for r in p.find_periodic_runs(documents(spark, texts, partitions=20)).collect()}
    runs = lambda i: [tuple(x) for x in found[i]["runs"]]
    assert [runs(i) for i in range(7)] == [[], [], [], [(0, 30, 1)], [(50, 60, 3)], [(0, 200_000, 1)], []]
    assert [found[i]["collapsed"] for i in (0, 2, 3, 5)] == ["", "one two", "x", "w"]
    assert found[4]["collapsed"] == " ".join([prose(1, 50), "a b c", prose(2, 9)])
    copies = documents(spark, ["x " * 30] * 2, ids=[None, None])
    assert [len(r["runs"]) for r in p.find_periodic_runs(copies).collect()] == [1, 1]
    assert p.find_periodic_runs(copies.limit(0)).count() == 0
