"""The corpus jobs over a folder of landed tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import (decontaminate, language_id, language_model, licenses, nearest_codes, packing, pseudonyms, repeated_text,
                           secret_scan, simhash, toxicity)
from viewscope.llm.splits import is_held_out


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those in plain sight, and all spans, hidden ones included."""
    found = secret_scan.scan_documents(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("written", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("written")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "viewscope") -> DataFrame:
    """Every document with its personal data replaced, and what was put in.

    Pass a ``key`` of your own to keep surrogates from being reproduced.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, key=key, report_col="replaced")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.predict(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every fiftieth one."""
    return nearest_codes.nearest_codes(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it is there."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that occur elsewhere."""
    found = repeated_text.remove_repeated(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, mixed by source.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    return packing.with_checksum(packing.pack(table(spark, data_dir, "documents"), tokenizer_file or packing.default_tokenizer()))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.find_licenses(table(spark, data_dir, "documents"))
    phrases = F.filter("places", lambda p: p["exact"])
    starts, labels = F.transform(phrases, lambda p: p["start"]), lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("places")).alias("labels"), "score")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a byte model and under word counts, learned from six sevenths of them."""
    held_out = is_held_out(F.col("doc_id"), folds=7)
    found = language_model.score_documents(table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        F.col("word_score").alias("base_score"), "score")
