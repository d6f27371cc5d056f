"""Licence finder over a positional index of rare words.

Each licence template is indexed by its rarest words and their positions,
rarity being measured over the whole corpus.  A file's words are looked up in
that index; words that point to the same template at the same relative
position name a place where the template may stand.  The place counts only if
the template's key phrases are found there too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Longer notices: the text of the notice, and the phrases that must stand in it.
NOTICES = {
    "agpl-3.0": ("licensed under the gnu affero general public license version 3", ["gnu affero general public license"]),
    "apache-2.0": ("licensed under the apache license version 2 0", ["apache license version 2 0"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ["source and binary forms", "conditions are met"]),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    "cc0-1.0": ("the person who associated a work with this deed has dedicated the work to the public domain",
                ["dedicated the work", "public domain"]),
    "gpl-3.0": ("this work is licensed under the gnu general public license version 3", ["general public license version 3"]),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ["distribute this software for any purpose", "hereby granted"]),
    "lgpl": ("licensed under the gnu lesser general public license", ["gnu lesser general public license"]),
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files to deal in the software without restriction",
                  ["permission is hereby granted free of charge", "without restriction"]),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                ["mozilla public license"]),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  ["free and unencumbered software"]),
}

# Bytes of UTF-8 that end a word become blanks; A-Z become lower case.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and all other characters beyond ASCII, A-Z lower-cased."""
    return text.encode().translate(TO_WORDS).split() if text else []


@dataclass
class Template:
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    exact: bool


def templates(phrases: dict[str, str] = PHRASES,
              notices: dict[str, tuple[str, list[str]]] = NOTICES) -> list[Template]:
    short = [Template(label, words_of(text), [words_of(text)], True) for label, text in phrases.items()]
    return short + [Template(label, words_of(text), [words_of(k) for k in keys], False)
                    for label, (text, keys) in notices.items()]


def word_rarity(docs: DataFrame, known: list[Template], text_col: str = "text") -> dict[bytes, float]:
    """Inverse document frequency, over all rows, of every word the templates use."""
    vocabulary = {w for t in known for w in t.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words_of(text)))
                seen[b""] += 1
        if seen:
            yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    seen = {r["word"].encode(): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((seen.get(b"", 0) + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}


class LicenseIndex:
    """Postings ``word -> (template, position)`` for each template's rarest words."""

    def __init__(self, known: list[Template], rarity: dict[bytes, float], anchors: int = 3):
        self.templates = known
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, t in enumerate(known):
            order = sorted(range(len(t.words)), key=lambda p: (-rarity.get(t.words[p], 0.0), p))
            for p in order[: 1 if t.exact else anchors]:
                self.postings[t.words[p]].append((i, p))
        self.anchors = frozenset(self.postings)

    def find(self, words: list[bytes], least_fit: float = 0.6) -> list[tuple[int, int, float]]:
        """``(template, start, score)`` of every place: for phrases each one, for notices each that fits."""
        if self.anchors.isdisjoint(words):
            return []
        votes: Counter = Counter()
        for at, word in enumerate(words):
            if word in self.anchors:
                votes.update((i, at - p) for i, p in self.postings[word])
        places = []
        for (i, start), agreeing in sorted(votes.items()):
            t = self.templates[i]
            if t.exact:
                if start >= 0 and words[start:start + len(t.words)] == t.words:
                    places.append((i, start, 1.0))
            elif agreeing >= 2:
                window = words[max(0, start):start + len(t.words)]
                fit = sum((Counter(window) & Counter(t.words)).values()) / len(t.words)
                if all(_stands_in(key, window) for key in t.keys) and fit >= least_fit:
                    places.append((i, max(0, start), fit))
        return places


def _stands_in(phrase: list[bytes], words: list[bytes]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def find_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  known: list[Template] | None = None) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``places`` (array of ``(label, exact,
    start, score)``, starts counted in words) and ``score`` (that of the best
    place, else 0).  Null and empty texts have no words and no places.
    Repeated rows are each searched; other columns are not read.
    """
    known = known or templates()
    index = LicenseIndex(known, word_rarity(docs, known, text_col))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, places, scores = [], [], []
            for text in batch["text"]:
                words = words_of(text)
                found = index.find(words)
                sizes.append(len(words))
                places.append([{"label": known[i].label, "exact": known[i].exact, "start": s, "score": x} for i, s, x in found])
                scores.append(max((x for *_, x in found), default=0.0))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "places": places, "score": scores})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, places "
                            "array<struct<label: string, exact: boolean, start: long, score: double>>, score double")
