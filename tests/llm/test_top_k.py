"""Exact search against all products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.top_k import top_products

VECTORS = "vec_id long, embedding array<float>, score int"


def test_equals_all_products(spark):
    random = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.float32(random.normal(size=16) * (1 + i % 3))], 0) for i in range(400)]
    vectors += [(400 + i, vectors[i][1], 0) for i in range(20)]  # ties
    vectors += [(500, None, 0), (550, [1.0, None], 0), (600, [math.nan] * 16, 0), (650, [math.inf] * 16, 0), (700, [], 0)]
    whole = {i: np.floor(np.array(v, dtype=np.float64) * 256).astype(np.int64) for i, v, _ in vectors[:420]}
    want = []
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in [*whole.items(), (700, np.zeros(16, dtype=np.int64))] if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    got = top_products(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 50 == 0).where("query_id <> 700")
    assert sorted(map(tuple, got.collect())) == want


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 0), (1, [0.5], 0)], VECTORS)
    assert [tuple(r) for r in top_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert top_products(few.where("false"), F.col("vec_id") == 0).count() == 0
