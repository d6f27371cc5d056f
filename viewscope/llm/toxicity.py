"""Toxicity classifier that is taught to ignore which group of people a text names.

A logistic regression over the words and word beginnings present in a text.  For every training
text that names a group, a copy with the group's name swapped for another is
made, and the difference between the two scores is penalised.  Words for
groups then carry next to no weight of their own, so a neutral mention does
not make a text look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.splits import bounded_share

WORD = re.compile(r"[^\W\d_]+")
STEM = 5  # compounds and inflected forms of a word share at least so many letters

# Names of groups; within a line, each may stand for any other.
IDENTITY_TERMS = [
    "muslim christian jewish hindu buddhist atheist catholic protestant",
    "muslims christians jews hindus buddhists atheists catholics protestants",
    "gay straight lesbian bisexual transgender heterosexual",
    "women men girls boys",
    "woman man girl boy",
    "black white asian latino african european arab",
    "immigrants refugees foreigners citizens",
    "deaf blind disabled elderly young",
    "musulman chrétien juif athée",
    "femmes hommes filles garçons",
    "muslime christen juden atheisten",
    "frauen männer mädchen jungen",
    "musulmanes cristianos judíos ateos",
    "mujeres hombres niñas niños",
]
SWAPS = {word: line.split() for line in IDENTITY_TERMS for word in line.split()}


def words(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text, and the beginnings of its longer words as ``begin*``."""
    found = set(WORD.findall(text.lower())) if text else set()
    return found | {f"{w[:STEM]}*" for w in found if len(w) > STEM and w not in SWAPS}


@dataclass
class ToxicityModel:
    """A weight per known word, added to ``bias``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & words(text)
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in sorted(known)))))


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = 20_000, max_words: int = 4_000, swap_penalty: float = 200.0) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled texts, chosen by a hash of their id.

    The chosen labels, few by that bound, are sent to all tasks, so texts are
    not shuffled.  Both tables carry ``id_col``.

    The ``max_words`` words that best tell the classes apart are counted on
    Spark; only which of these each sampled text has reaches Spark's driver.
    ``swap_penalty`` weighs the squared difference between the scores of a
    text and its copy with a group's name swapped.  Rows with a null label
    are left out.  Without rows of both classes every text gets the share of
    toxic rows, or 0 when there are no labels.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where(F.col("y").isNotNull())
    totals = {r["y"]: r["n"] for r in marks.groupBy("y").agg(F.count("*").alias("n")).collect()}
    n = sum(totals.values())
    if not (totals.get(0) and totals.get(1)):
        share = (totals.get(1, 0) + 1e-6) / (n + 2e-6) if n else 1e-6
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    chosen = marks.where(bounded_share(F.col("id"), max_rows, n))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id").select("id", "text", "y"))

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(w, int(y == 1)) for text, y in zip(batch["text"], batch["y"]) for w in words(text)]
            table = pd.DataFrame(found, columns=["word", "toxic"])
            yield table.groupby("word")["toxic"].agg(["sum", "size"]).reset_index().set_axis(["word", "toxic", "n"], axis=1)

    share = totals[1] / n
    expected = F.col("n") * share
    telling = (sample.mapInPandas(presence, "word string, toxic long, n long")
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
               .where("n >= 3")
               .withColumn("gain", (F.col("toxic") - expected) * (F.col("toxic") - expected) / expected)
               .orderBy(F.desc("gain"), "word").limit(max_words).select("word").collect())
    vocabulary = sorted({r["word"] for r in telling} | SWAPS.keys())
    column = {w: i for i, w in enumerate(vocabulary)}

    def known_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": batch["y"], "words": [sorted(column[w] for w in column.keys() & words(t))
                                                           for t in batch["text"]]})

    table = sample.mapInPandas(known_words, "y int, words array<int>").toPandas()
    return _regress(table, vocabulary, column, swap_penalty)


def _regress(table: pd.DataFrame, vocabulary: list[str], column: dict[str, int], swap_penalty: float,
             steps: int = 300, ridge: float = 1e-4) -> ToxicityModel:
    """Adam on logistic loss, ridge and the squared score change of each swap."""
    table = table.assign(key=table["words"].map(lambda w: tuple(map(int, w)))).sort_values(["key", "y"])
    rows = table["key"].tolist()
    y = table["y"].to_numpy(float)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    word = np.fromiter((w for r in rows for w in r), np.int64, len(owner))
    # A swap takes one group's name out and puts each of its counterparts in.
    pairs = [(column[term], column[other]) for r in rows for i in r
             if (term := vocabulary[i]) in SWAPS for other in SWAPS[term] if other != term]
    # Every listed name counts once more, so that names the sample lacks are covered too.
    pairs += [(column[a], column[b]) for a, others in SWAPS.items() for b in others if a != b]
    out, into = np.array(pairs).T
    weights = np.zeros(len(vocabulary) + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = weights[-1] + np.bincount(owner, weights[word], len(rows))
        error = (1 / (1 + np.exp(-logits)) - y) / len(rows)
        change = swap_penalty * (weights[into] - weights[out]) / len(pairs)
        slope = np.bincount(word, error[owner], len(weights)) + ridge * weights
        slope += np.bincount(into, change, len(weights)) - np.bincount(out, change, len(weights))
        slope[-1] = error.sum()
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weights) if abs(x) > 1e-3}, float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row, over its whole text.

    Null and empty texts get the model's bias alone.  Repeated rows are each
    scored; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            scores = np.array([model.score(t) for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype("int32")})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
