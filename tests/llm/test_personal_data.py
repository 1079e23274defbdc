"""The random field against all segmentations of short texts, and texts full of addresses. All data is made up."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from cairn.llm.personal_data import KINDS, LONGEST_SPAN, SpanField, all_spans, features, overlap_test, pattern_spans, stretches, trimmed


def segmentations(n):
    """All ways to cut n words into entities, each with a kind, and single words without one."""
    if n == 0:
        yield []
    for size in range(1, min(LONGEST_SPAN, n) + 1):
        for rest in segmentations(n - size):
            yield from ([(n - size, n, kind), *rest] for kind in KINDS)
    if n:
        for rest in segmentations(n - 1):
            yield rest


@pytest.mark.parametrize("text", ["+1 555 4111 x1", "a@b.c 10.0.0.1 77", "4 5 6 7", "no9 (020) 7946"])
def test_best_segmentation_of_all(text):
    pick = random.Random(text)
    run = next(stretches(text))
    part = lambda low, high: trimmed(text, run[low][0], run[high - 1][1])
    seen = {(low, high): features(text[slice(*part(low, high))], high - low) for low, high in product(range(len(run)), range(1, len(run) + 1)) if low < high}
    field = SpanField({(kind, f): pick.gauss(-0.2, 1) for kind in KINDS for fs in seen.values() for f in fs})
    score = lambda cut: sum(field.weights[kind, f] for low, high, kind in cut for f in seen[low, high])
    best = max(segmentations(len(run)), key=score)
    assert field.best(text, run) == [(kind, *part(low, high)) for low, high, kind in reversed(best)]


def test_many_addresses_take_linear_time():
    field = SpanField({("ip", "bias"): 0.5})
    lines = [f"10.{i % 256}.{i // 256}.7 v{i}" for i in range(50_000)]
    small, large = "\n".join(lines[:5000]), "\n".join(lines)
    taken = []
    for text in (small, large):
        start = time.process_time()
        spans = all_spans(text, pattern_spans(text), field)
        taken.append(time.process_time() - start)
        assert sum(kind == "ip" for kind, _, _ in spans) >= text.count("\n") + 1
    assert taken[1] < 30 * max(taken[0], 0.05)  # 10 times the text


def test_overlaps():
    spans = [("ip", 5, 9), ("card", 7, 12), ("phone", 12, 14), ("email", 20, 21)]
    overlaps = overlap_test(spans)
    for low, high in product(range(25), range(1, 26)):
        if low < high:
            assert overlaps(low, high) == any(s < high and e > low for _, s, e in spans)


def test_all_of_a_long_span_counts():
    assert features("1" * 30 + "x" * 90, 1) != features("1" * 30 + "x" * 90 + "@", 1)
    assert "letters3x" in features("1" * 100 + "abc", 1)
