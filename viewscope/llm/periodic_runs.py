"""Stretches of words that repeat themselves at once, and texts without the repetition.

Words that equal those a fixed lag before them form a diagonal.  A text is read
once, word by word.  Every active diagonal grows with the word that keeps it and
ends with the first that breaks it; one that has grown long enough is a run.

What opens a diagonal is the last earlier occurrence of a word together with the
words after it, looked up at sizes that double.  In a run the last occurrence of
a string no shorter than the period, and at most twice as long, is exactly one
period back.  So each word opens one diagonal per size at most, however often
it occurs, and no run is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
FIRST_SIZE = 16  # a run of 24 words or 3 periods has room for a period and such a string
SLICE_CHARS = 1 << 22


def words_of(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def _longer(names: np.ndarray, size: int) -> np.ndarray:
    """Names of strings of ``2 * size`` words from those of ``size`` words."""
    if len(names) <= size:
        return names[:0]
    both = names[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + names[size:]
    return both ^ both >> np.uint64(29)


def _names(words: list[bytes]) -> np.ndarray:
    """A name for the string of ``FIRST_SIZE`` words at each place; equal strings have equal names."""
    names = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = 1
    while size < FIRST_SIZE:
        names, size = _longer(names, size), 2 * size
    return names


def _openings(names: np.ndarray, n: int) -> list[tuple[int, int]]:
    """``(place, lag)`` of every last earlier occurrence that may lie one period back, by place."""
    found, size, shortest = [], FIRST_SIZE, 1
    while LEAST_PERIODS * shortest <= n:
        order = np.argsort(names, kind="stable")
        lags = np.diff(order)
        repeated = names[order[1:]] == names[order[:-1]]
        if not repeated.any():
            break
        chosen = repeated & (lags >= shortest) & (lags <= size)
        found.append(np.stack([order[1:][chosen], lags[chosen]], axis=1))
        names, size, shortest = _longer(names, size), 2 * size, size + 1
    places = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return places[np.lexsort((places[:, 1], places[:, 0]))].tolist()


def find_runs(words: list[bytes], names: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run has at least 24 words and three periods, its period is the smallest
    it has, and neither neighbouring word continues it.
    """
    n = len(words)
    openings = _openings(_names(words) if names is None else names, n)
    grown: dict[int, int] = {}  # matching words so far, by lag
    runs = []
    at, following = 0, 0
    while grown or following < len(openings):
        if not grown:
            at = openings[following][0]
        while following < len(openings) and openings[following][0] == at:
            grown.setdefault(openings[following][1], 0)
            following += 1
        for lag, length in list(grown.items()):
            if at < n and words[at] == words[at - lag]:
                grown[lag] = length + 1
                continue
            del grown[lag]
            if length + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((at - length - lag, length + lag, lag))
        at += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return [w for w, x in zip(words, dropped) if not x] if runs else words


def find_periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every whole text, and the text with one period left of each.

    Words stand between blanks.  Returns ``doc_id``, ``runs`` (array of
    ``(start, length, period)`` in words from 0, by start, then period) and
    ``collapsed`` (the words kept, one blank apart).  Null and empty texts have
    no words.  The time for a text grows little faster than its length, also if
    it repeats one word.  Repeated rows are each searched; other columns are
    not read.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = (batch["text"].str.len().fillna(0).cumsum() // SLICE_CHARS).to_numpy()
            for _, part in batch.groupby(groups):
                texts = [words_of(t) for t in part["text"]]
                # All texts at once: few have a string of words twice, and only those need a search.
                names = [_names(w) for w in texts]
                places = np.repeat(np.arange(len(names)), [len(x) for x in names])
                again = pd.Series(np.concatenate(names) ^ (places * 0x5851F42D4C957F2D).astype(np.uint64)).duplicated()
                runs = [[] for _ in texts]
                for i in np.unique(places[again]):
                    runs[i] = find_runs(texts[i], names[i])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(),
                                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in x] for x in runs],
                                    "collapsed": [b" ".join(collapse(w, x)).decode() for w, x in zip(texts, runs)]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                            "runs array<struct<start: long, length: long, period: long>>, collapsed string")
