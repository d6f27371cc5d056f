"""Spelling variants equal those that comparing every two words finds."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, prose
from viewscope.llm import spelling as s


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(texts):
    n = Counter(w for t in texts for w in s.words_of(t))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 5 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=8), min_size=1), st.text("abé", min_size=1, max_size=8))
def test_index_finds_all_words_one_edit_away(words, word):
    assert sorted(s.BitSlicedIndex(sorted(words)).near(word)) == sorted(w for w in words if one_edit(w, word))


# Misspellings made up for the test, with how often each occurs.
WORDS = {"separate": 700, "seperate": 130, "seperat": 26, "seperato": 5, "eperat": 5, "abcdef": 5, "abcdeg": 25, "abcdeh": 25, "Été": 9,
         "ÉTÉÉTÉ": 6, "éTÉÉTÉ": 6, "thirty": 4, "thirtyone": 5, "bookkeeper": 60, "bookeeper": 5, "xseparate": 5}


def texts():
    return [None, "", "1 2 3", *[f"{w}, " * (n // 2) for w, n in WORDS.items()], *[f"{w.upper() if w.isascii() else w}-9 " * (n - n // 2) for w, n in WORDS.items()],
            " ".join(w[:7] for w in prose(5, 6000, "ab").split())]


@pytest.mark.parametrize("group_words", [4096, 4])
def test_equals_comparing_every_two_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(s.near_words, "__defaults__", (group_words,))
    found = s.group_variants(documents(spark, texts(), partitions=40)).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found) == expected(texts())
    roots = {r["word"]: r["root"] for r in found}
    assert roots["seperato"] == roots["eperat"] == "separate" and roots["abcdef"] == "abcdeg"


def test_no_words(spark):
    docs = documents(spark, [None, "few words"])
    assert s.group_variants(docs).count() == s.group_variants(docs.limit(0)).count() == 0
