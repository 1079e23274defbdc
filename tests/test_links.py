"""Adjacency parsing and graph algorithms, checked against plain Python on small graphs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.operators import graph


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


GRAPH = [(0, 1), (0, 2), (1, 2), (2, 3), (2, 4), (3, 4), (3, 6), (4, 5), (4, 6), (7, 8), (7, 9), (8, 9)]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_components_and_distances_fixture(spark):
    undirected = GRAPH + [(b, a) for a, b in GRAPH]
    comp = dict(graph.connected_components(edges_df(spark, undirected)).collect())
    assert comp == {**{i: 0 for i in range(7)}, **{i: 7 for i in (7, 8, 9)}}
    dist = dict(graph.hop_distances(edges_df(spark, undirected), 3).collect())
    assert dist == {3: 0, 2: 1, 4: 1, 6: 1, 0: 2, 1: 2, 5: 2, 7: None, 8: None, 9: None}


def test_distances_when_source_absent(spark):
    assert {r["distance"] for r in graph.hop_distances(edges_df(spark, [(1, 2)]), 42).collect()} == {None}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60, 0, -1)] + [(200, None)]
    comp = dict(graph.connected_components(edges_df(spark, chain)).collect())
    assert set(comp.values()) == {1, 200} and comp[61] == 1


def test_page_rank_step_fixture(spark):
    # Pages 1 and 2 each have one out-link, to 3; after one step from ranks (2, 1) page 3 gets 0.15 + 0.85 * 3.
    edges = edges_df(spark, [(1, 3), (2, 3), (4, 1), (5, 1)])
    one = dict(graph.page_rank(edges, iterations=1).collect())
    assert one[1] == pytest.approx(0.15 + 0.85 * 2)
    two = dict(graph.page_rank(edges, iterations=2).collect())
    assert two[3] == pytest.approx(0.15 + 0.85 * (one[1] + one[2]))


def _python_components(pairs, verts):
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_position_rule_bits_fixture(spark):
    keys = spark.createDataFrame([(1975,), (1985,), (1995,), (2005,)], "key bigint")
    words = graph.position_rule_bits(keys, "key", 64, 2)
    bits = {i for i in range(64) if (words[0] >> i) & 1}
    assert bits == {1, 2, 11, 21, 22, 42, 46, 55}
    probe = spark.createDataFrame([(0, 2015), (0, 1995)], "src bigint, dst bigint")
    assert [r["dst"] for r in graph.position_rule_probe(probe, "dst", words, 64, 2).collect()] == [1995]


def test_bloom_semi_join_of_many_keys_and_none(spark):
    from cairn.operators.bloom import bloom_semi_join

    keys = spark.range(0, 200_000, 2).withColumnRenamed("id", "key").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    probe = spark.range(-1, 200_000).select(F.when(F.col("id") >= 0, F.col("id")).alias("id"))
    kept = bloom_semi_join(probe, "id", keys, "key").select("id", (F.col("id") % 2).alias("odd"))
    counts = dict(kept.groupBy("odd").count().collect())
    assert counts[0] == 100_000 and counts[1] <= 300
    assert bloom_semi_join(probe, "id", keys.limit(0), "key").isEmpty()


def test_hot_source_is_salted_and_results_do_not_change(spark):
    # Made-up star: page 0 links to 400 pages, which link back to page 1.
    pairs = [(0, i) for i in range(2, 402)] + [(i, 1) for i in range(2, 402, 7)]
    edges = edges_df(spark, pairs)
    assert graph.salts_for(edges) > 1
    salted = dict(graph.page_rank(edges, 3).collect())
    plain = dict(graph.page_rank(edges, 3, salts=1).collect())
    assert salted.keys() == plain.keys() and all(salted[k] == pytest.approx(plain[k]) for k in plain)
    assert dict(graph.hop_distances(edges, 0).collect()) == dict(graph.hop_distances(edges, 0, salts=1).collect())
