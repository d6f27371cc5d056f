"""Benchmark passages in training documents, found by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with word rarity counted over all
documents, and a randomised singular value decomposition gives their latent
space.  Windows slide over every text, as long as the passages they are
compared with, and each window nominates the passages close to it in that
space.  Nominated passages are checked word by word: their longest common
subsequence with the text must cover half of them, and part of the passage's
end, which holds a question's answer, must be there too.  So passages are also
found when many of their words were changed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.licenses import TO_WORDS

PASSAGE_WORDS = 64
BENCHMARK_CHARS = 1_000_000  # of items sought in one pass over the documents
WORDS_AT_ONCE = 8192
WINDOWS_AT_ONCE = 512
PASSAGES_AT_ONCE = 512
GROUPS = 32  # of passages; the smaller they are, the fewer windows need a vector


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8, without punctuation of ASCII."""
    return text.lower().encode().translate(TO_WORDS).split() if text else []


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if match := free & places.get(word, 0):
            free = (free + match | free - match) & full
    return len(a) - free.bit_count()


@dataclass
class SizeClass:
    """Passages of similar length, which share their windows."""

    passages: np.ndarray
    window: int
    step: int
    least_length: float  # of their vectors in latent space
    pull: np.ndarray  # by column and group of passages: how far a word can bring a window towards any passage of the group
    group_lengths: np.ndarray  # the least length of a vector in each group

    def within_reach(self, known: np.ndarray, first: np.ndarray, last: np.ndarray, least_cosine: float) -> np.ndarray:
        """Which of the windows ``known[first:last]`` have words that could bring them close to a passage."""
        pull = np.zeros((len(known) + 1, self.pull.shape[1]))
        np.cumsum(self.pull.take(known, axis=0), axis=0, out=pull[1:])
        reach = pull.take(last, axis=0) - pull.take(first, axis=0)
        return np.flatnonzero((reach >= 0.999 * least_cosine * self.group_lengths).any(axis=1))


@dataclass
class PassageSpace:
    """Benchmark passages in latent space."""

    items: list
    words: list[list[bytes]]
    column: dict[bytes, int]
    places: np.ndarray  # in latent space, by column, weighted by rarity
    least_overlap: float

    def __post_init__(self) -> None:
        vectors = np.array([self.places[[self.column[w] for w in x]].sum(axis=0) for x in self.words], dtype=np.float32)
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6) if self.words else np.zeros(0)
        self.directions = vectors / self.lengths[:, None] if self.words else vectors
        by_size: dict[int, list[int]] = defaultdict(list)
        for p, x in enumerate(self.words):
            by_size[int(math.log(len(x), 1.5) + 1e-9)].append(p)
        in_group = max(8, math.ceil(len(self.words) / GROUPS))
        self.classes = []
        for members in by_size.values():
            sizes = [len(self.words[p]) for p in members]
            step = max(1, min(sizes) // 4)
            groups = [members[i:i + in_group] for i in range(0, len(members), in_group)]
            pull = np.stack([self._pull(group) for group in groups], axis=1)
            self.classes.append(SizeClass(np.array(members), max(sizes) + step - 1, step, self.lengths[members].min(), pull,
                                          np.array([self.lengths[group].min() for group in groups])))

    def _pull(self, passages: list[int]) -> np.ndarray:
        pull = np.zeros(len(self.places), np.float32)
        for part in range(0, len(passages), PASSAGES_AT_ONCE):
            towards = self.places @ self.directions[passages[part:part + PASSAGES_AT_ONCE]].T
            pull = np.maximum(pull, towards.max(axis=1))
        return pull

    def nominated(self, columns: np.ndarray, least_cosine: float) -> Iterator[tuple[int, int, int]]:
        """``(passage, start, end)`` of windows close to a passage; ``columns`` holds -1 for unknown words.

        A window shorter in latent space than the passage is measured as if
        it had the passage's length, so one shared word isn't enough.  Windows
        whose words could not reach that far in any group of passages, each
        taken towards the group's passage it favours most, need no vector.
        """
        known = columns[columns >= 0]
        before = np.concatenate([[0], np.cumsum(columns >= 0)])
        for group in self.classes:
            starts = np.arange(0, len(columns), group.step)
            ends = np.minimum(starts + group.window, len(columns))
            first, last = before[starts], before[ends]
            near = group.within_reach(known, first, last, least_cosine)
            for i in range(0, len(near), WINDOWS_AT_ONCE):
                part = near[i:i + WINDOWS_AT_ONCE]
                vectors = np.array([self.places.take(known[a:b], axis=0).sum(axis=0) for a, b in zip(first[part], last[part])])
                towards = vectors @ self.directions[group.passages].T
                length = np.linalg.norm(vectors, axis=1)
                close = np.flatnonzero(towards.max(axis=1) >= least_cosine * np.maximum(length, group.least_length))
                needed = least_cosine * np.maximum(length[close, None], self.lengths[group.passages])
                for w, p in zip(*np.nonzero(towards[close] >= needed)):
                    window = part[close[w]]
                    yield int(group.passages[p]), int(starts[window]), int(ends[window])

    def leaks(self, text: str | None, least_cosine: float) -> list[tuple]:
        """``(item, cosine, overlap, start word)`` of each item found, at its best place."""
        words = words_of(text)
        columns = np.fromiter(map(self.column.get, words, repeat(-1)), np.int64, len(words))
        longest = max((group.window for group in self.classes), default=0)
        best: dict[int, tuple] = {}
        checked = set()
        for base in range(0, len(words), WORDS_AT_ONCE):
            for p, start, end in self.nominated(columns[base:base + WORDS_AT_ONCE + longest], least_cosine):
                at = self.aligned(p, words, base + start, base + end)
                if (p, at) not in checked:
                    checked.add((p, at))
                    if found := self.confirmed(p, words, columns, at):
                        best[p] = max(best.get(p, found), found)
        by_item: dict = {}
        for p, found in best.items():
            by_item[self.items[p]] = max(by_item.get(self.items[p], found), found)
        return [(item, cosine, overlap, -at) for item, (overlap, cosine, at) in sorted(by_item.items())]

    def aligned(self, p: int, words: list[bytes], start: int, end: int) -> int:
        """Where the passage would begin for most of its words to meet their equals in the window."""
        places = defaultdict(list)
        for i, word in enumerate(self.words[p]):
            places[word].append(i)
        votes = Counter([at - i for at, word in enumerate(words[start:end], start) if word in places for i in places[word]])
        return max(0, min(votes, key=lambda at: (-votes[at], at), default=start))

    def confirmed(self, p: int, words: list[bytes], columns: np.ndarray, at: int) -> tuple | None:
        """``(overlap, cosine, -at)`` if enough of the passage stands around ``at``, its end included."""
        passage = self.words[p]
        size = len(passage)
        region = words[max(0, at - size // 2):at + size + size // 2]
        overlap = common_subsequence(passage, region) / size
        answer = passage[-max(1, size // 4):]
        if overlap < self.least_overlap or 4 * common_subsequence(answer, region) < len(answer):
            return None
        window = columns[at:at + size]
        vector = self.places[window[window >= 0]].sum(axis=0)
        cosine = float(self.directions[p] @ vector) / max(float(np.linalg.norm(vector)), 1e-6)
        return overlap, round(cosine, 6), -at


def document_frequency(docs: DataFrame, vocabulary: set[bytes], text_col: str) -> tuple[dict[bytes, int], int]:
    """In how many rows each word occurs, and how many rows there are."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(shared.value.intersection(words_of(text)))
            seen[b""] += len(batch)
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    found = {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found, found.pop(b"", 0)


def randomised_basis(passages: DataFrame, column: dict[bytes, int], rarity: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, as ``(words, rank)``.

    Passages stay on the executors.  Each round multiplies a block of
    ``rank`` directions by the matrix and its transpose, partition by
    partition, and makes the sum orthogonal.
    """
    basis = np.random.default_rng(0).standard_normal((len(column), rank))
    for _ in range(rounds + 1):
        shared = passages.sparkSession.sparkContext.broadcast(np.linalg.qr(basis)[0])

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            directions = shared.value
            total = np.zeros_like(directions)
            for batch in batches:
                for words in batch["words"]:
                    where, count = np.unique([column[bytes(w)] for w in words], return_counts=True)
                    vector = count * rarity[where]
                    vector = vector / max(np.linalg.norm(vector), 1e-12)
                    total[where] += np.outer(vector, vector @ directions[where])
            yield pd.DataFrame({"part": [total.tobytes()]})

        basis = sum(np.frombuffer(r["part"]).reshape(basis.shape)
                    for r in passages.mapInPandas(multiply, "part binary").toLocalIterator())
    return np.linalg.qr(basis)[0]


def passage_space(docs: DataFrame, benchmark: DataFrame, *, text_col: str, item_col: str, item_text_col: str,
                  rank: int, least_overlap: float) -> PassageSpace:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                pieces = max(1, round(len(words) / PASSAGE_WORDS))
                edges = [len(words) * i // pieces for i in range(pieces + 1)]
                rows += [(item, words[a:b]) for a, b in zip(edges, edges[1:]) if b > a]
            yield pd.DataFrame(rows, columns=["item", "words"])

    rows = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(F.col("item").isNotNull())
    kind = rows.schema["item"].dataType.simpleString()
    passages = rows.mapInPandas(cut, f"item {kind}, words array<binary>")
    table = passages.toPandas()
    words = [[bytes(w) for w in x] for x in table["words"]]
    column = {w: i for i, w in enumerate(sorted({w for x in words for w in x}))}
    if not column:
        return PassageSpace([], [], {}, np.zeros((0, 0)), least_overlap)
    seen, n = document_frequency(docs, set(column), text_col)
    rarity = np.array([math.log((n + 2) / (seen.get(w, 0) + 1)) for w in column])
    rank = min(max(rank, 8 * math.isqrt(len(words))), len(words), len(column))
    basis = randomised_basis(passages, column, rarity, rank)
    return PassageSpace(table["item"].tolist(), words, column, (rarity[:, None] * basis).astype(np.float32), least_overlap)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", rank: int = 256, least_cosine: float = 0.25,
               least_overlap: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, cosine, overlap, start_word)`` for every document and benchmark item it contains.

    ``overlap`` is the part of the passage's words that stand in the document
    in the same order.  Long items count as passages of about 64 words.  The
    latent space has ``rank`` directions, and more for benchmarks of over a
    thousand passages.  Tasks hold about a million characters of the benchmark
    at a time; a larger one is sought in several passes over the documents.
    Null and empty texts and items match nothing, and very long texts are
    read in stretches.  Repeated document rows each appear, repeated items
    once.  Other columns are not read.
    """
    size = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    passes = max(1, math.ceil(size / BENCHMARK_CHARS))
    parts = [benchmark.where(F.pmod(F.xxhash64(item_col), F.lit(passes)) == i) for i in range(passes)]
    names = {"id_col": id_col, "text_col": text_col, "item_col": item_col, "item_text_col": item_text_col}
    return reduce(DataFrame.unionAll, [_find_leaks(docs, part, **names, rank=rank, least_cosine=least_cosine,
                                                   least_overlap=least_overlap) for part in parts])


def _find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str, text_col: str, item_col: str, item_text_col: str,
                rank: int, least_cosine: float, least_overlap: float) -> DataFrame:
    space = docs.sparkSession.sparkContext.broadcast(passage_space(
        docs, benchmark, text_col=text_col, item_col=item_col, item_text_col=item_text_col, rank=rank,
        least_overlap=least_overlap))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for leak in space.value.leaks(text, least_cosine)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "overlap", "start_word"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = rows.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    return rows.mapInPandas(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, overlap double, start_word long")
