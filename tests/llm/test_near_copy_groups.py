"""Large groups of near copies against an exact comparison of all pairs, on made-up texts."""

from __future__ import annotations

import numpy as np

from cairn.llm import near_copies as module
from cairn.llm.near_copies import intersections, merged, near_copies

WORDS, EDITS = 120, 14


def copies(n, seed):
    """(n, WORDS) flags: which words of one text each copy has changed; from none to too many."""
    random = np.random.default_rng(seed)
    flags = np.zeros((n, WORDS), dtype=bool)
    for row, count in zip(flags, random.integers(0, EDITS, n)):
        row[random.choice(WORDS, count, replace=False)] = True
    return flags


def exact_components(flags, size=4, percent=80):
    """The least row that links lead to, from the sizes of all intersections."""
    codes = np.lib.stride_tricks.sliding_window_view(flags, size, axis=1) @ (1 << np.arange(size))
    holds = np.zeros((len(flags), codes.shape[1] << size), dtype=np.float32)
    np.put_along_axis(holds, codes + (np.arange(codes.shape[1]) << size), 1, axis=1)
    both = (holds @ holds.T).astype(np.int64)
    linked = 100 * both >= percent * (2 * codes.shape[1] - both)
    component = np.arange(len(flags))
    while True:
        new = np.where(linked, component[None], len(flags)).min(axis=1)
        if (new == component).all():
            return component
        component = new


def test_thousands_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_SETS", 250)
    flags = copies(3000, seed=5)
    rows = [(i, " ".join(f"e{j}" if changed else f"w{j}" for j, changed in enumerate(row))) for i, row in enumerate(flags)]
    want = exact_components(flags)
    assert 10 < len(set(want)) < 2900 and np.bincount(want).max() > 100
    got = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()}
    assert [got[i] for i in range(3000)] == want.tolist()


def test_long_texts_and_rows_without_an_id(spark):
    long = " ".join(f"w{i % 9973}x{i // 9973}" for i in range(60_000))
    rows = [(7, long), (None, long), (4, long + " end"), (None, None), (None, "alone here"), (9, "")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in got), key=repr) == sorted(
        [(7, 4, False), (None, 4, False), (4, 4, True), (None, None, True), (None, None, True), (9, 9, True)], key=repr)


def test_sizes_of_intersections():
    random = np.random.default_rng(2)
    sets = [np.unique(random.zipf(1.3, 40) % 5000).astype(np.uint64) for _ in range(90)]
    left, right = np.arange(0, 60), np.arange(30, 90)
    want = [[len(np.intersect1d(sets[i], sets[j])) for j in right] for i in left]
    assert intersections(sets, left, right).tolist() == want


def test_labels_are_merged():
    labels = merged(np.arange(8), np.array([7, 5, 3, 5]), np.array([5, 3, 2, 5]))
    assert labels.tolist() == [0, 1, 2, 2, 4, 2, 6, 2]
