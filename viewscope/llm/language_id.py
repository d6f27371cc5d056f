"""Language identification by known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word backs off: its character 5-grams are looked up, and only if none
is known its 4-grams, and so on down to single letters.  A document takes the
language with the greatest sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.splits import bounded_share

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
MEMO_ENTRIES = 100_000


def word_counts(text: str | None) -> Counter:
    """Lower-cased runs of letters with their counts; empty if the text has no letter."""
    counts = Counter(WORD.findall(text.lower())) if text else Counter()
    return counts if any(c.isalpha() for word in counts for c in word) else Counter()


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word; those longer than one letter see the word's ends."""
    text = f"^{word}$" if size > 1 else word
    return [text[i:i + size] for i in range(len(text) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: ``tables[0]`` holds words, ``tables[n]`` character n-grams.

    A table is a dictionary, or a list of pieces with a matrix of one row each.
    The latter takes less memory and is made a dictionary at the first look-up,
    so a model that is only fitted and sent to tasks stays small.
    """

    languages: list[str]
    tables: list[dict[str, tuple[float, ...]] | tuple[list[str], np.ndarray]]
    memo: dict[str, tuple[float, ...]] = field(default_factory=dict)

    @cached_property
    def pieces(self) -> list[dict[str, tuple[float, ...]]]:
        return [t if isinstance(t, dict) else dict(zip(t[0], map(tuple, t[1].tolist()))) for t in self.tables]

    def word_scores(self, word: str) -> tuple[float, ...]:
        known = self.pieces[0].get(word) or self.memo.get(word)
        if known is None:
            if len(self.memo) >= MEMO_ENTRIES:
                self.memo.clear()
            known = self.memo[word] = self._back_off(word)
        return known

    def _back_off(self, word: str) -> tuple[float, ...]:
        for size in range(LONGEST_GRAM, 0, -1):
            found = [self.pieces[size][g] for g in grams(word, size) if g in self.pieces[size]]
            if found:
                return tuple(sum(column) / len(found) for column in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior under equal priors."""
        counts = word_counts(text)
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        scores = np.array([self.word_scores(word) for word in counts])
        total = np.fromiter(counts.values(), float, len(counts)) @ scores
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def fit(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows_per_language: int = 800, entries_per_size: int = 40_000) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``rows_per_language`` documents of each language.

    The documents are chosen by a hash of their id.  The model keeps the
    ``entries_per_size`` most frequent words and as many n-grams of each
    length, which bounds what reaches Spark's driver.  Rows with a null
    language are left out; a table without labels gives a model without languages.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull())
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)])
    chosen = F.lit(False)
    for lang in languages:
        chosen = F.when(F.col("lang") == lang, bounded_share(F.col("id"), rows_per_language, totals[lang])).otherwise(chosen)

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for word, n in word_counts(text).items():
                    counts[lang, 0, word] += n
        for (lang, _, word), n in list(counts.items()):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    counts[lang, size, gram] += n
        if counts:
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "size", "piece", "n"])

    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}")
               for i, lang in enumerate(languages)]
    table = (rows.where(chosen).select("lang", "text")
             .mapInPandas(count_pieces, "lang string, size int, piece string, n long")
             .groupBy("size", "piece").agg(F.sum("n").alias("n"), *by_lang))
    tables = []
    for size, kept in enumerate(_most_frequent(table, entries_per_size)):
        numbers = kept[[f"n{i}" for i in range(len(languages))]].to_numpy(float) + 0.5
        logs = np.log(numbers / numbers.sum(axis=0)) if len(kept) else numbers
        tables.append((kept["piece"].tolist(), logs))
    return LanguageModel(languages, tables)


def _most_frequent(table: DataFrame, entries: int) -> list[pd.DataFrame]:
    """The most frequent pieces of each size, ties by the piece itself."""
    table = table.persist()
    try:
        return [table.where(F.col("size") == size).orderBy(F.desc("n"), "piece").limit(entries).toPandas()
                for size in range(LONGEST_GRAM + 1)]
    finally:
        table.unpersist()


def annotate(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Every row as ``row``, with its ``(lang_pred, score)`` as ``found``.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text under a model without languages.  Ties go to the first
    language in alphabetical order.  Repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(text) for text in batch], columns=["lang_pred", "score"])

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(text_col).alias("found"))


def predict(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, over its whole text; see ``annotate``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return annotate(rows, model).select("row.doc_id", "found.*")
