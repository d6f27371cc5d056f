"""Document probabilities equal those of a plain implementation of both models."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from viewscope.llm import language_model as lm


def expected(texts, learned):
    """``(n_known, word score, byte score)`` of every text, by dictionaries and recursion."""
    sequences = [lm.tokens(t) for t in texts]
    words = Counter(w for s, x in zip(sequences, learned) if x for w in [*s, None])
    follows = defaultdict(Counter)
    data = [lm.END * lm.ORDER + b" ".join(s) + lm.END for s in sequences]
    for text, x in zip(data, learned):
        for i in range(lm.ORDER, len(text) if x else 0):
            for order in range(lm.ORDER + 1):
                follows[text[i - order:i]][text[i]] += 1

    def log_p(context, byte, excluded=frozenset()):
        seen = {b: n for b, n in follows[context].items() if b not in excluded}
        weight = sum(seen.values()) + len(seen)
        if byte in seen:
            return math.log10(seen[byte] / weight)
        shorter = log_p(context[1:], byte, excluded | set(seen)) if context else -math.log10(256 - len(excluded | set(seen)))
        return shorter + (math.log10(len(seen) / weight) if seen else 0)

    least = sum(words.values()) + len(words) + 1
    for s, text in zip(sequences, data):
        tokens = [*s, None]
        yield (sum(words[w] > 0 for w in tokens), sum(math.log10((words[w] + 1) / least) for w in tokens),
               sum(log_p(text[i - lm.ORDER:i], text[i]) for i in range(lm.ORDER, len(text))))


TEXTS = [None, "", "  ", "A b\ta\n\nB", prose(1, 60), prose(2, 300), prose(1, 60), "été Été naïve \x00 \x85 x", "a" * 5000,
         "never seen before", prose(3, 40, "abz")]


@pytest.mark.parametrize("common", [1 << 16, 20])
@pytest.mark.parametrize("learned", [[True] * 9 + [False] * 2, [False] * 11])
def test_equals_a_plain_implementation(spark, monkeypatch, common, learned):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    monkeypatch.setattr(lm, "COMMON_GRAMS", common)
    monkeypatch.setattr(lm, "SLOT_BITS", 6)
    docs = documents(spark, TEXTS, partitions=20)
    found = {r["doc_id"]: r for r in lm.score_documents(docs, F.col("doc_id") < sum(learned)).collect()}
    assert len(found) == len(TEXTS)
    for i, (n_known, word_score, score) in enumerate(expected(TEXTS, learned)):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(lm.tokens(TEXTS[i])) + 1, n_known)
        assert found[i]["word_score"] == pytest.approx(word_score, abs=1e-6)
        assert found[i]["score"] == pytest.approx(score, rel=1e-6, abs=1e-6)
        assert found[i]["train_tokens"] == sum(len(lm.tokens(t)) + 1 for t, x in zip(TEXTS, learned) if x)


def test_probabilities_of_the_next_byte_add_up_to_one(spark):
    text = b"abracadabra"
    seen = Counter(int.from_bytes((lm.END * 5 + text)[i:i + 6], "big") for i in range(len(text)))
    for context in (b"abrac", b"zzzra", b"zzzzz"):
        every = [int.from_bytes(context + bytes([b]), "big") for b in range(256)]
        rows = [(g, seen.get(g, 0)) for g in {*every, *seen}]
        found = {r["gram"]: r["value"] for r in lm.byte_probabilities(spark.createDataFrame(rows, "gram long, learned long")).collect()}
        assert sum(math.exp(found[g]) for g in every) == pytest.approx(1)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["one text", "one text", None], ids=[None, None, 3])
    found = lm.score_documents(docs, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in found) == [1, 3, 3] and len({r["score"] for r in found}) == 2
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
