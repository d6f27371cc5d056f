"""Held-out accuracy of the classifiers on invented languages and insults."""

from tests.llm.rows import documents, prose
from viewscope.llm import language_id, toxicity

LETTERS = {"aa": "abcdefg", "bb": "fghijkl"}


def test_language(spark):
    texts = [prose(i, 30, LETTERS["ab"[i % 2] * 2]) for i in range(120)]
    model = language_id.fit(documents(spark, texts, langs=[("ab"[i % 2]) * 2 for i in range(119)] + [None]), rows_per_language=50)
    fresh = [prose(1000 + i, 12, LETTERS["ab"[i % 2] * 2]).upper() for i in range(40)] + [None, "", "12 ² _!", "éé"]
    found = {r["doc_id"]: r for r in language_id.predict(documents(spark, fresh), model).collect()}
    assert sum(found[i]["lang_pred"] == "ab"[i % 2] * 2 for i in range(40)) >= 39
    assert [found[i]["lang_pred"] for i in (40, 41, 42)] == ["und"] * 3
    assert found[43]["lang_pred"] in LETTERS and all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_labels(spark):
    docs = documents(spark, ["a b"], langs=[None])
    model = language_id.fit(docs)
    assert [(r["lang_pred"], r["score"]) for r in language_id.predict(docs, model).collect()] == [("und", 0.0)]
    assert language_id.predict(docs.limit(0), model).count() == 0


def test_unseen_words_back_off_to_the_longest_known_grams():
    model = language_id.LanguageModel(["x", "y"], [{"abc": (-1.0, -9.0)}, {"a": (-5.0, -4.0)}, {"^z": (-2.0, -8.0)}, {}, {}, {}])
    assert model.word_scores("abc") == (-1.0, -9.0)
    assert model.word_scores("za") == (-2.0, -8.0)
    assert model.word_scores("qa") == (-5.0, -4.0)


def test_a_fitted_model_stays_compact_until_it_is_used(spark):
    model = language_id.fit(documents(spark, ["abc abd", "xyz"], langs=["aa", "bb"]))
    assert "pieces" not in model.__dict__ and model.predict("abc")[0] == "aa" and "abd" in model.pieces[0]


def labelled(spark, texts, toxic):
    return spark.createDataFrame(list(zip(range(len(texts)), texts, toxic)), "doc_id long, text string, toxic int")


def test_toxicity_ignores_which_group_is_named(spark):
    # Invented comments: insults are toxic, and one group is named mostly next to insults.
    texts = [prose(i, 20) + (" zorgwit" if i % 4 == 0 else "") + (" muslim" if i % 4 == 0 and i % 3 else " christian" if i % 5 == 0 else "")
             for i in range(400)]
    model = toxicity.fit(*[labelled(spark, texts, [int(i % 4 == 0) for i in range(400)])] * 2)
    fresh = [prose(2000 + i, 20) for i in range(50)]
    assert all(model.score(t) < 0.3 < model.score(t + " Zorgwit!") for t in fresh)
    assert all(abs(model.score(f"{t} muslim") - model.score(f"{t} christian")) < 0.05 for t in fresh)
    found = toxicity.score(documents(spark, [None, "", "zorgwit"]), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in found] == [0, 0, 1]


def test_toxicity_without_both_classes(spark):
    docs = labelled(spark, ["a", "b"], [None, None])
    assert toxicity.fit(docs, docs).score("a") < 0.01
    assert toxicity.fit(docs, labelled(spark, ["a"], [1])).score("a") > 0.9
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, docs)).count() == 0
