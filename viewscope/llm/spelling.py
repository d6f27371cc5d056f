"""Words that differ from a far more frequent one by a single letter.

Two words one edit apart share their first or their last half.  So words meet in
groups that share a half, which many tasks search at once.  Each group gets a
bit-sliced index: for every position and letter, the set of words that have it
there, as the bits of one number.  One pass over a word's letters then follows
two sets through the whole group: words equal so far, and words with one letter
replaced, added or left out so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_TIMES = 6, 5
FACTOR = 5  # a form occurs at least so many times as often as its variant
GROUP_WORDS = 4096
HELD_WORDS = 1 << 20


def words_of(text: str | None) -> list[str]:
    """Runs of Latin letters, only A-Z lower-cased."""
    return LETTERS.findall(text.encode().lower().decode()) if text else []


class BitSlicedIndex:
    """Words as bit sets by position and letter."""

    def __init__(self, words: list[str]):
        self.words = words
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.of_length[len(word)] |= 1 << i
            for position, letter in enumerate(word):
                self.at[position, letter] |= 1 << i

    def near(self, word: str) -> list[str]:
        """Words that one replaced, added or left out letter makes of ``word``."""
        at = self.at.get
        equal, replaced, added, missing = (1 << len(self.words)) - 1, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | equal & ~here
            added = (added | equal) & at((i + 1, letter), 0)
            missing = missing & at((i - 1, letter), 0) | equal
            equal &= here
        length = self.of_length.get
        found = (replaced & length(len(word), 0) | (added | equal) & length(len(word) + 1, 0) | missing & length(len(word) - 1, 0))
        near = []
        while found:
            lowest = found & -found
            near.append(self.words[lowest.bit_length() - 1])
            found ^= lowest
        return near


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return (rows.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= LEAST_TIMES))


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, in both orders.

    A group of more than ``group_words`` words is cut into parts, and every
    two parts meet in a group of their own.
    """
    length = F.char_length("word")

    def halves(shorter):
        """The halves of a word as the group of that length of the shorter word compares them."""
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(F.lit(side).alias("side"), shorter.alias("length"), part.alias("part")) for side, part in (
            ("first", F.substring("word", F.lit(1), half)), ("last", F.substring("word", half - shorter, shorter - half)))]

    rows = vocabulary.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("key"))
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / group_words).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(large, "key", "left").withColumn("own", F.when(F.col("parts") > 1, F.pmod(F.hash("word"), "parts")).otherwise(0))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    groups = (rows.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                  .agg(F.collect_list(F.struct("word", "n", "own")).alias("words")).where(F.size("words") > 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for low, high, words in zip(batch["low"], batch["high"], batch["words"]):
                times = {w["word"]: w["n"] for w in words}
                index = BitSlicedIndex([w["word"] for w in words if w["own"] == low])
                for word in [w["word"] for w in words if w["own"] == high]:
                    for near in index.near(word):
                        pairs.append((word, near, times[near]))
                        if low != high:
                            pairs.append((near, word, times[word]))
            yield pd.DataFrame(pairs, columns=["word", "near", "near_n"]).astype({"word": object, "near": object, "near_n": "int64"})

    # Words alike in both halves' groups meet twice.
    return groups.select("low", "high", "words").mapInPandas(search, "word string, near string, near_n long").distinct()


def group_variants(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Every frequent word with the form that it is likely a misspelling of, and the last form that leads to.

    Returns ``word``, ``form`` (of the words one edit away the most frequent,
    ties by code point, if at least five times as frequent; else null),
    ``root`` (from the word on, form by form, the last), ``n``, ``n_near`` (how
    many words are one edit away) and ``form_n``.  Words have at least six
    letters and five occurrences.  Null and empty texts have no words; repeated
    rows count each.  Other columns are not read.
    """
    vocabulary = stored(count_words(docs, text_col), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"), F.col("near_n")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= FACTOR * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")), "forms")
    # Each step from word to form multiplies n, so the longest way is short, and every join doubles what is covered.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(max(1, math.log(most, FACTOR))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{i}")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
