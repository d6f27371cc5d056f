"""Nearest codes equal those of comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewscope.llm.nearest_codes import nearest_codes


@pytest.mark.parametrize("bits", [64, 128])
def test_equals_brute_force(spark, bits):
    draw = np.random.default_rng(bits)
    vectors = draw.standard_normal((300, bits))
    vectors[40:70] = vectors[40]  # a frequent vector, with ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (None, vectors[0].tolist(), "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance string").repartition(3)
    found = nearest_codes(frame, F.col("vec_id") % 10 == 0, k=5, bits=bits, shard_rows=90, query_rows=7).collect()
    apart = (vectors[:, None] > 0) ^ (vectors[None] > 0)
    distance = apart.sum(axis=2)
    for q in range(0, 300, 10):
        expected = sorted((int(distance[q, i]), i) for i in range(300) if i != q)[:5]
        assert [(r["distance"], r["neighbor_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == expected
    assert len(found) == 150


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (1, [-1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_codes(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1)]
    assert nearest_codes(frame.limit(0), F.lit(True)).count() == 0
