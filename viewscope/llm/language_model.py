"""Document probabilities under a byte model with partial matching, beside those of a word count model.

A trie of byte contexts holds what followed every run of up to five bytes in
the documents to learn from.  The next byte's probability comes from the
longest known context.  A byte that never followed it costs an escape to the
next shorter context, where bytes that the longer one knows are excluded.

The trie lives in a table, one row per string of six bytes, and so do the word
counts.  Entries that make up a fixed share of the corpus are few, and every
task gets them; documents are joined with the others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

ORDER = 5
END = b"\xff"  # no byte of UTF-8; stands before and after every text
SLICE_BYTES = 1 << 20
HELD_ENTRIES = 1 << 20
# Every task gets the words and strings that make up this share of the corpus each.  There can be no more of them
# than its inverse, and at most about 64 MB of either kind.
COMMON_WORDS, COMMON_GRAMS = 1 << 19, 1 << 22
SLOT_BITS = 22


def tokens(text: str | None) -> list[bytes]:
    """Words between blanks, A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """Rows with their words, about a megabyte at a time."""
    for batch in batches:
        groups = (batch["text"].str.len().fillna(0).cumsum() // SLICE_BYTES).to_numpy()
        for _, rows in batch.groupby(groups):
            yield rows, [tokens(t) for t in rows["text"]]


def grams(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(gram, first, real)`` of some texts: every byte with the five before it, as one number.

    Words stand one blank apart and every text ends with an end mark.
    ``first`` is where each text begins; only the places in ``real`` count.
    """
    border = END * ORDER
    joined = [b" ".join(w) for w in words]
    data = border + border.join(joined) + border + bytes(8)
    places = np.ndarray(len(data) - 8 - ORDER, ">u8", data, strides=(1,)).astype(np.int64) >> 16 & (1 << 48) - 1
    sizes = np.array([len(t) for t in joined])
    first = np.cumsum(sizes + ORDER) - sizes - ORDER
    real = np.ones(len(places), bool)
    for beyond in range(1, ORDER):
        real[first + sizes + beyond] = False
    return places, first, real


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word and each gram occurs, in rows to learn from and in all."""
    words: dict[bool, Counter] = {True: Counter(), False: Counter()}
    found: list[np.ndarray] = []
    held = 0

    def merged() -> np.ndarray:
        both = np.concatenate(found, axis=1)
        order = np.argsort(both[0], kind="stable")
        both = both[:, order]
        starts = np.flatnonzero(np.r_[True, both[0][1:] != both[0][:-1]])
        return np.stack([both[0][starts], np.add.reduceat(both[1], starts), np.add.reduceat(both[2], starts)])

    def counted() -> Iterator[pd.DataFrame]:
        for learn, seen in words.items():
            if seen:
                n = np.fromiter(seen.values(), np.int64, len(seen))
                yield pd.DataFrame({"word": list(seen), "gram": None, "learned": n * learn, "n": n})
                seen.clear()

    for rows, texts in _slices(batches):
        for learn in (True, False):
            chosen = [t for t, x in zip(texts, rows["learn"]) if x == learn]
            if not chosen:
                continue
            for t in chosen:
                words[learn].update(t)
            places, _, real = grams(chosen)
            keys, n = np.unique(places[real], return_counts=True)
            found.append(np.stack([keys, n * learn, n]))
            held += len(keys)
        if held > 2 * HELD_ENTRIES:
            found = [merged()]
            held = found[0].shape[1]
            if held > HELD_ENTRIES:
                yield _gram_rows(found[0])
                found, held = [], 0
        if sum(map(len, words.values())) > HELD_ENTRIES:
            yield from counted()
    if found:
        yield _gram_rows(merged())
    yield from counted()


def _gram_rows(counts: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"word": None, "gram": counts[0], "learned": counts[1], "n": counts[2]})


def byte_probabilities(counts: DataFrame) -> DataFrame:
    """Natural logarithm of each gram's last byte given the bytes before it.

    ``counts`` has ``gram`` and ``learned``, how often it occurs in texts to
    learn from.  Contexts grow by one byte per step.  ``escaped`` is what a
    byte costs that never followed the context, once it has been left.  A
    context is followed by at most 256 bytes, which bounds every window.
    """
    level = None
    for order in range(ORDER + 1):
        key = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        rows = counts.groupBy(key.alias("gram")).agg(F.sum("learned").alias("learned"))
        context = Window.partitionBy(F.shiftright("gram", 8))
        known = F.col("learned") > 0
        sums = {"total": F.sum("learned").over(context), "kinds": F.sum(known.cast("long")).over(context)}
        if level is None:
            level = rows.withColumns(sums).withColumn("escaped", -F.log(256.0 - F.col("kinds")))
            continue
        shorter = level.select(F.col("gram").alias("shorter"), *[F.col(c).alias(f"s_{c}") for c in ("learned", "total", "kinds", "escaped")])
        rows = rows.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))).join(shorter, "shorter")
        rows = rows.withColumns(sums | {"excluded": F.coalesce(F.sum(F.when(known, F.col("s_learned"))).over(context), F.lit(0))})
        new_kinds = F.col("s_kinds") - F.col("kinds")
        weight = F.log((F.col("s_total") - F.col("excluded") + new_kinds).cast("double"))
        escaped = (F.when(F.col("s_learned") > 0, F.log(F.col("s_learned").cast("double")) - weight)
                    .when(new_kinds > 0, F.log(new_kinds.cast("double")) - weight + F.col("s_escaped"))
                    .otherwise(F.col("s_escaped")))
        level = rows.withColumn("escaped", F.when(~known, escaped)).select("gram", "learned", "total", "kinds", "escaped")
    weight = F.log((F.col("total") + F.col("kinds")).cast("double"))
    return level.select("gram", F.when(F.col("learned") > 0, F.log(F.col("learned").cast("double")) - weight)
                        .when(F.col("total") > 0, F.log(F.col("kinds").cast("double")) - weight + F.col("escaped"))
                        .otherwise(F.col("escaped")).alias("value"))


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """A place for each gram in a table of ``2^bits``."""
    return keys * 0x1E3779B97F4A7C15 >> 62 - bits & (1 << bits) - 1


def score_documents(docs: DataFrame, learn, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under both models, learned from the rows where ``learn`` is true.

    A text is its words, A-Z lower-cased and one blank apart, and an end.
    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in learning), ``train_tokens`` (tokens learned from), ``word_score``
    (by word counts, each raised by one) and ``score`` (by byte contexts).
    Null and empty texts are an end alone.  Repeated rows are each learned
    from and returned.  Without rows to learn from, bytes are equally likely.
    Other columns are not read.
    """
    # Equal rows may share their keys: each gets the mean of what was summed over them.
    rows = docs.select(F.xxhash64(id_col, text_col).alias("a"), F.hash(text_col, id_col).alias("b"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(rows.select("text", "learn").mapInPandas(_count, "word binary, gram long, learned long, n long")
                    .groupBy("word", "gram").agg(F.sum("learned").alias("learned"), F.sum("n").alias("n")), "language-model-counts")
    words, found = counts.where("word IS NOT NULL"), counts.where("gram IS NOT NULL")
    n_words, n_learned, n_known = words.agg(F.sum("n"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    n_grams = found.agg(F.sum("n")).first()[0] or 0
    ends = rows.where("learn").count()
    train_tokens, vocabulary = (n_learned or 0) + ends, (n_known or 0) + (ends > 0)
    least = math.log10(train_tokens + vocabulary + 1)
    model = stored(byte_probabilities(found).join(found.select("gram", "n"), "gram"), "language-model-bytes")

    common = words.where(F.col("n") * COMMON_WORDS >= (n_words or 0)).select("word", "learned").toArrow()
    common_words = {w: math.log10(c + 1) for w, c in zip(common["word"].to_pylist(), common["learned"].to_pylist())}
    common = model.where(F.col("n") * COMMON_GRAMS >= n_grams).select("gram", "value").orderBy("n", "gram").toArrow()
    common_grams, common_values = common["gram"].to_numpy(), common["value"].to_numpy()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Of grams that share a slot, the most frequent one has it; the others take a binary search.
        known, values = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS)
        at = _slots(common_grams, SLOT_BITS)
        known[at], values[at] = common_grams, common_values
        order = np.argsort(common_grams)
        in_order, their_values = np.r_[common_grams[order], -1], common_values[order]
        for part, texts in _slices(batches):
            places, first, real = grams(texts)
            at = _slots(places, SLOT_BITS)
            common = known[at] == places
            byte_values = np.where(common & real, values[at], 0.0)
            rest = np.flatnonzero(real & ~common)
            at = np.searchsorted(in_order[:-1], places[rest])
            late = in_order[at] == places[rest]
            byte_values[rest[late]] = their_values[at[late]]
            rest = rest[~late]
            byte_score = np.add.reduceat(byte_values, first)
            a, b = part["a"].to_numpy(), part["b"].to_numpy()
            seen, word_score, rare = [], [], []
            for i, words in enumerate(texts):
                n, total = int(ends > 0), math.log10(ends + 1)
                for word, times in Counter(words).items():
                    value = common_words.get(word)
                    if value is None:
                        rare.append((i, word, times))
                    elif value:
                        n += times
                        total += times * value
                seen.append(n)
                word_score.append(total)
            yield pd.DataFrame({"a": a, "b": b, "doc_id": part["doc_id"].to_numpy(), "rows": 1, "n_tokens": [len(w) + 1 for w in texts],
                                "n_known": seen, "word_score": word_score, "score": byte_score, "word": None, "gram": None, "n": None})
            if rare:
                i, word, times = zip(*rare)
                i = list(i)
                yield _entries(a[i], b[i], word=word, n=times)
            if len(rest):
                i = np.searchsorted(first, rest, side="right") - 1
                yield _entries(a[i], b[i], gram=places[rest], n=1)

    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = stored(rows.select("a", "b", "doc_id", "text").mapInPandas(
        score, f"a long, b int, doc_id {kind}, rows long, n_tokens long, n_known long, word_score double, score double, "
        "word binary, gram long, n long"), "language-model-parts")
    rare_words = parts.where("word IS NOT NULL").select("a", "b", "word", "n").join(words.select("word", "learned"), "word").select(
        "a", "b", F.when(F.col("learned") > 0, F.col("n")).otherwise(0).alias("n_known"),
        (F.col("n") * F.log10(F.col("learned") + 1.0)).alias("word_score"), F.lit(0.0).alias("score"))
    rare_grams = parts.where("gram IS NOT NULL").select("a", "b", "gram", "n").join(model.select("gram", "value"), "gram").select(
        "a", "b", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("word_score"), (F.col("n") * F.col("value")).alias("score"))
    own = parts.where("rows IS NOT NULL").drop("word", "gram", "n")
    sums = own.unionByName(rare_words.unionByName(rare_grams), allowMissingColumns=True).groupBy("a", "b").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "word_score", "score")])
    mean = lambda c: F.col(c) / F.col("rows")
    return sums.select(
        "doc_id", mean("n_tokens").cast("long").alias("n_tokens"), mean("n_known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (mean("word_score") - mean("n_tokens") * least).alias("word_score"),
        (mean("score") / math.log(10)).alias("score"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy")).drop("copy")


def _entries(a: np.ndarray, b: np.ndarray, word=None, gram=None, n=None) -> pd.DataFrame:
    """Words or grams of documents that have yet to be looked up."""
    return pd.DataFrame({"a": a, "b": b, "doc_id": None, "rows": None, "n_tokens": None, "n_known": None, "word_score": None,
                         "score": None, "word": word, "gram": gram, "n": n})
