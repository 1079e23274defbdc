"""Clustering and classification: invariants rather than exact cluster ids."""

from __future__ import annotations

import random

import numpy as np

from cairn.plans import ml


def test_kmeans_rows_are_nearest_to_their_cluster_mean(spark, medium_dir):
    cars = ml.run_feature_parse(spark, medium_dir)
    assigned = ml.kmeans_clusters(cars).collect()
    feats = {}
    rows = cars.collect()
    assert len(assigned) == len(rows)
    for r in rows:
        feats.setdefault(r["name"], []).append(np.array(r["features"]))
    clusters = {r["cluster"] for r in assigned}
    assert clusters <= {0, 1, 2, 3}
    # Rows with equal features share a cluster; each row is nearest to its own cluster mean.
    by_features, members = {}, {}
    joined = ml.kmeans_clusters(cars).join(cars, "name").collect()
    for r in joined:
        key = tuple(r["features"])
        by_features.setdefault(key, set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_features.values())
    for key, cs in by_features.items():
        members.setdefault(next(iter(cs)), []).append(np.array(key))
    means = {c: np.mean(v, axis=0) for c, v in members.items()}
    for key, cs in by_features.items():
        x = np.array(key)
        d = sorted((float(np.linalg.norm(x - m)), c) for c, m in means.items())
        if len(d) > 1 and abs(d[0][0] - d[1][0]) <= 1e-6 * max(d[0][0], 1e-12):
            continue
        assert d[0][1] == next(iter(cs))


def test_cluster_members_partition_the_rows(spark, small_dir):
    cars = ml.run_feature_parse(spark, small_dir)
    assigned = ml.kmeans_clusters(cars).cache()
    lists = ml.cluster_members(assigned).collect()
    names = sorted(n for r in lists for n in r["names"])
    assert names == sorted(r["name"] for r in assigned.collect())
    assert all(r["names"] == sorted(r["names"]) for r in lists)


def test_forest_predicts_every_test_row_and_learns_a_separable_rule(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1600):
        x = [rng.uniform(0, 10) for _ in range(8)]
        rows.append((i, "train" if i < 1000 else "test", x, int(x[1] + x[5] > 10)))
    df = spark.createDataFrame(rows, "sample_id bigint, split string, features array<double>, label int")
    pred = {r["sample_id"]: r["prediction"] for r in ml.random_forest_predict(df).collect()}
    tests = [r for r in rows if r[1] == "test"]
    assert set(pred) == {r[0] for r in tests}
    assert set(pred.values()) <= {0.0, 1.0}
    accuracy = sum(pred[r[0]] == r[3] for r in tests) / len(tests)
    assert accuracy >= 0.85
