"""From raw documents to packed training sequences, in five stages.

Each stage is ``(name, function)``; the function takes ``(spark, docs,
data_dir)`` and returns the documents it keeps, with all their columns.  The
last returns the packed pieces.  ``run`` applies them to the documents of a
folder and stores each stage's result, so every stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import decontaminate, language_id, packing, pseudonyms, simhash
from viewscope.llm.queries import table
from viewscope.llm.splits import is_held_out
from viewscope.llm.storage import stored

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is less than even odds."""
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.annotate(docs, model).where(
        (F.col("found.lang_pred") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    copies = stored(groups.where("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = stored(decontaminate.find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    replaced = pseudonyms.replace_personal_data(docs, key="viewscope")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens, mixed by source."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
