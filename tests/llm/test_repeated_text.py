"""Repeated byte strings are removed exactly as a brute-force search says."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, prose
from viewscope.llm import repeated_text as r


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept.append((len(d), np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return kept


@pytest.mark.parametrize("data", [b"", b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"abcabcabc\xffabcabcab\xff" * 3])
def test_suffixes_and_common_prefixes(data):
    order = r.suffix_array(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    before, shared = r.common_prefixes(data, order)
    for i, (b, n) in enumerate(zip(before, shared)):
        if b >= 0:
            assert data[i:i + n] == data[b:b + n] and data[i + n:i + n + 1] != data[b + n:b + n + 1] or min(len(data) - i, len(data) - b) == n


def texts():
    shared = prose(1, 40)
    return [None, "", "short", prose(2, 80), prose(2, 80), prose(3, 30) + shared + prose(4, 30), prose(5, 9) + shared,
            "ab" * 200, "ééü " * 60 + prose(6, 20), prose(7, 400), shared[:63], prose(8, 20) + prose(7, 400)[300:900], shared[:64]]


def test_equals_brute_force(spark):
    found = {x["doc_id"]: x for x in r.remove_repeated(documents(spark, texts()), length=64).collect()}
    for i, (size, kept) in enumerate(expected(texts(), 64)):
        assert (found[i]["n_bytes"], bytes(found[i]["kept"])) == (size, kept), i
        assert size - sum(s["end"] - s["start"] for s in found[i]["spans"]) == len(kept)


def test_an_anchor_with_many_pieces_spreads_over_shards():
    core = prose(9, 30)[:100]
    pieces = {(prose(i, 8) + core + prose(i // 2 + 500, 8)).encode(): [(i, 0, 0)] for i in range(60)}
    whole = {tuple(x) for x in r._solve([(1, pieces)], 64)}
    r.SHARD_BYTES, size = 1500, r.SHARD_BYTES
    try:
        assert {tuple(x) for x in r._solve([(1, pieces)], 64)} == whole
    finally:
        r.SHARD_BYTES = size
    texts = [p.decode() for p in pieces]
    for (_, kept), (piece, [(i, _, _)]) in zip(expected(texts, 64), pieces.items()):
        gone = np.zeros(len(piece), bool)
        for a, _, start, end in whole:
            if a == i:
                gone[start:end] = True
        assert np.frombuffer(piece, np.uint8)[~gone].tobytes() == kept


def test_common_anchors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(r, "COMMON", 1)
    passage = prose(20, 60)
    shared = [prose(i, i % 9) + passage[i % 5 * 7:] + prose(i // 2 + 100, 12) for i in range(40)]
    rows = [*texts(), *shared, *shared[:3], (passage + "|") * 3]
    found = {x["doc_id"]: x for x in r.remove_repeated(documents(spark, rows), length=64).collect()}
    for i, (size, kept) in enumerate(expected(rows, 64)):
        assert (found[i]["n_bytes"], bytes(found[i]["kept"])) == (size, kept), i


def test_ranges_of_a_common_anchor_hold_each_start_once():
    data = (prose(30, 90) + "ab" * 100).encode()
    keys = set(r.anchors(data, 64)[2].tolist())
    runs = [(first, last, place) for first, last, key, place in zip(*r.anchors(data, 64)) if key in keys]
    starts = [i for run in runs for first, last, _, _ in r._ranges(data, 64, *run) for i in range(first, last + 1)]
    assert sorted(starts) == list(range(len(data) - 63))


def test_copies_around_a_common_anchor_take_one_row_a_text():
    data = b"-" * 500 + prose(31, 20).encode()
    keys = set(r.anchors(b"-" * 64, 64)[2].tolist())
    (found,) = [x for x in r._common_runs(data, 64, keys) if x[3] > 1]
    assert found[3] == 437 and found[4] == [{"start": 0, "end": 500}]


def test_marks_between_pieces_never_count_as_text():
    string = "a" + prose(999, 40)[:99]
    pieces = [string, *(prose(i, 20) for i in range(1, ord("a") + 1)), string[1:]]
    assert not r.Shard([p.encode() for p in pieces], 100).repeated.any()


def test_shards_need_little_memory_beside_their_text():
    words = prose(40, 6000)
    pieces = [words[i:i + 700].encode() for i in range(0, len(words) - 700, 50)][:700]
    size = sum(map(len, pieces))
    tracemalloc.start()
    try:
        first = r.Shard(pieces[::2], 400)
        assert tracemalloc.get_traced_memory()[1] < 60 * size / 2
        second = r.Shard(pieces[1::2], 400)
        held, _ = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        second.mark_common(first)
        assert tracemalloc.get_traced_memory()[1] - held < 35 * size / 2
    finally:
        tracemalloc.stop()
    assert first.repeated.any() and second.repeated.any()


def test_repeated_rows_and_empty_tables(spark):
    copies = documents(spark, [prose(1, 50)] * 2, ids=[None, None])
    assert [bytes(x["kept"]) for x in r.remove_repeated(copies, length=64).collect()] == [b"", b""]
    assert r.remove_repeated(copies.limit(0), length=64).count() == 0
