"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cairn.llm import lexical
from cairn.llm.lexical import best_documents

DOCS, ITEMS = "doc_id long, text string, score int", "item_id long, text string, rank int"


def terms(text):
    runs = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), r) for r in runs]


def ranked(docs, items, k):
    """Every document's score for every item, from the definition."""
    held = [(i, Counter(terms(t))) for i, t, _ in docs if i is not None]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text, _ in items:
        found = []
        for (doc, c), size in zip(held, sizes):
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(found)[:k])]
    return sorted(out)


def made_up(seed, n_docs, n_items):
    """Made-up texts over a few words, some of them very frequent, with copies and odd texts."""
    pick = random.Random(seed)
    words = [f"{'AbÉя'[i % 4]}{i}" for i in range(150)]
    text = lambda n: " ,.-"[pick.randrange(4)].join(words[min(int(pick.paretovariate(0.6)) - 1, 149)] for _ in range(n))
    docs = [(i, text(pick.randrange(1, 60)), 0) for i in range(n_docs)]
    docs += [(n_docs + i, docs[i][1], 0) for i in range(40)]  # ties
    docs += [(-1, None, 0), (-2, "", 0), (-3, " .,!", 0), (-4, text(30_000), 0), (None, "a0 a0", 0)]
    items = [(i, text(pick.randrange(1, 40)), 0) for i in range(n_items)]
    items += [(-1, None, 0), (-2, "?!", 0), (-3, "nowhere", 0), (-4, " ".join(words) + " A0 a0", 0)]
    return docs, items


def test_equals_scores_of_all_documents(spark):
    docs, items = made_up(1, 600, 12)
    got = best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=20)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 20)


def test_small_blocks_and_tables_change_nothing(spark, monkeypatch):
    docs, items = made_up(2, 300, 8)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 40)
    got = best_documents(spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame(items, ITEMS), k=3)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 3)


def test_documents_are_grouped_by_mask():
    import numpy as np

    present = np.random.default_rng(3).random((130, 500)) < 0.02
    present[:, 250:] = present[:, :250]
    one, kind = lexical.by_mask(present)
    assert (present[:, one[kind]] == present).all() and len(one) == len({c.tobytes() for c in present.T})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(docs.where("false"), items).count() == 0
    assert best_documents(docs, items.where("false")).count() == 0
    assert best_documents(spark.createDataFrame([(1, ". .", 0)], DOCS), items).count() == 0
