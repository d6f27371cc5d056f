"""The pipeline's stages on a small folder of tables; personal data is made up for the test."""

import os

import pytest

from tests.llm.rows import prose


def test_stages_take_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    item = prose(700, 30)
    texts = [prose(i, 120) for i in range(30)] + [prose(0, 120), "12 34", None, prose(50, 60) + " " + item, prose(51, 90) + " a.b@mail.example.com"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {*range(30), 34}
