"""Repeated passages and near copies against plain-Python versions on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cairn.llm.near_copies import near_copies, one_of_each
from cairn.llm.repeated_passages import without_repeats

DOCS = "doc_id long, text string, key string, hash long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts):
    """Rows with clashing extra columns."""
    return spark.createDataFrame([(i, t, "k", 1) for i, t in texts], DOCS)


def words(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


def expected_passages(rows, size):
    texts = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        keep = [True] * len(t)
        for i in range(len(t) - size + 1):
            if seen[tuple(t[i : i + size])] > 1:
                keep[i : i + size] = [False] * size
        out.append((doc_id, len(t), keep.count(False), " ".join(w for w, k in zip(t, keep) if k)))
    return sorted(out, key=repr)


PASSAGES = [
    (1, words(0, 60)), (2, words(100, 110) + "\n\t" + words(10, 50) + " " + words(200, 210)),  # shares 40 words
    (3, words(300, 340)), (3, words(300, 340)),  # a repeated row
    (4, "la " * 50), (5, words(400, 420) + " x " + words(400, 420)), (6, words(10, 44)),  # 34 words: no window
    (7, None), (8, ""), (None, words(500, 540)), (9, "é " + words(600, 5000)), (10, words(4950, 5000) + " z"),
]


def test_repeated_passages(spark):
    got = sorted(map(tuple, without_repeats(table(spark, PASSAGES)).collect()), key=repr)
    assert got == expected_passages(PASSAGES, 35)


@pytest.mark.parametrize("size", [1, 3])
def test_short_windows(spark, size):
    rows = [(1, "a b c d e"), (2, "x b c d y"), (3, "q q q q")]
    got = sorted(map(tuple, without_repeats(table(spark, rows), window=size).collect()), key=repr)
    assert got == expected_passages(rows, size)


def test_near_copies(spark):
    base = words(0, 100)
    rows = [
        (5, base), (3, base.upper()), (9, base.replace("w50 ", "changed ")),  # 93 of 101 shingles shared
        (2, words(0, 60) + " " + words(1000, 1040)),  # too different
        (11, "one two"), (12, "One  two"), (13, "two one"), (20, None), (21, " "), (30, words(2000, 2010)), (30, words(2000, 2010)),
    ]
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(table(spark, rows), size=4).collect()}
    assert got == {
        (5, 97, 3, False), (3, 97, 3, True), (9, 97, 3, False), (2, 97, 2, True), (11, 1, 11, True), (12, 1, 11, False),
        (13, 1, 13, True), (20, 0, 20, True), (21, 0, 21, True), (30, 7, 30, True)}
    left = one_of_each(table(spark, rows), size=4)
    assert left.columns == ["doc_id", "text", "key", "hash"]
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 11, 13, 20, 21, 30]


def test_copies_that_only_shorter_shingles_link_both_stay(spark):
    base = words(0, 200).split()
    changed = [f"new{i}" if i % 40 == 20 else w for i, w in enumerate(base)]  # 0.82 alike by four words, 0.77 by five
    rows = table(spark, [(1, " ".join(base)), (2, " ".join(changed))])
    assert sorted(r["doc_id"] for r in one_of_each(rows).collect()) == [1, 2]
    assert [r["doc_id"] for r in one_of_each(rows, size=4).collect()] == [1]


def test_near_copies_of_one_text_partly_too_different(spark):
    rng = random.Random(7)
    rows = []
    for i in range(80):
        text = words(0, 150).split()
        for at in rng.sample(range(150), rng.randrange(9)):
            text[at] = f"edit{i}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(147)} for _, t in rows]
    component = list(range(80))
    for a in range(80):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 2 < len(set(component)) < 80
    assert {r["doc_id"]: r["component_id"] for r in near_copies(table(spark, rows), size=4).collect()} == dict(enumerate(component))


def test_empty_tables(spark):
    assert without_repeats(table(spark, [])).count() == 0
    assert near_copies(table(spark, [])).count() == 0
