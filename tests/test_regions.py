"""Regions of a link graph against reachability worked out page by page."""

from __future__ import annotations

import random

import pytest

from cairn.operators.regions import link_regions


def expected_regions(edges):
    ahead, back, ids = {}, {}, set()
    for a, b in edges:
        ids |= {a} if b is None else {a, b}
        if b is not None:
            ahead.setdefault(a, set()).add(b)
            back.setdefault(b, set()).add(a)

    def reach(start, links):
        seen, left = {start}, [start]
        while left:
            new = links.get(left.pop(), set()) - seen
            seen |= new
            left += new
        return seen

    core, done = set(), set()
    for i in sorted(ids):
        if i not in done:
            strong = reach(i, ahead) & reach(i, back)
            done |= strong
            core = strong if len(strong) > len(core) else core
    out, into = reach(min(core), ahead), reach(min(core), back)
    return {i: "core" if i in core else "in" if i in into else "out" if i in out else "other" for i in ids}


def regions(spark, edges):
    return dict(map(tuple, link_regions(spark.createDataFrame(edges, "src long, dst long")).collect()))


@pytest.mark.parametrize("seed,pages,links", [(1, 60, 75), (2, 40, 30)])
def test_random_graphs(spark, seed, pages, links):
    pick = random.Random(seed)
    edges = [(pick.randrange(pages), pick.randrange(pages)) for _ in range(links)]
    edges += [(100, 101), (101, 102), (102, 100), (200, None), (201, 201), *edges[:5]]
    assert regions(spark, edges) == expected_regions(edges)


def test_of_equal_sets_the_least_id_decides(spark):
    assert regions(spark, [(5, 6), (6, 5), (2, 3), (3, 2), (9, 2)]) == {2: "core", 3: "core", 5: "other", 6: "other", 9: "in"}
    assert regions(spark, [(3, 4), (4, 1)]) == {1: "core", 4: "in", 3: "in"}


def test_no_region_smaller_than_the_core_is_searched(spark, monkeypatch):
    def search(*_):
        raise AssertionError("searched for a set larger than the core")

    monkeypatch.setattr("cairn.operators.regions.largest_strong_set", search)
    assert regions(spark, [(1, 2), (2, 3), (3, 1), (4, 1), (3, 5), (6, 6)]) == {
        1: "core", 2: "core", 3: "core", 4: "in", 5: "out", 6: "other"}


def test_page_with_most_links_is_outside_the_core(spark):
    many = [(i, 50) for i in range(60, 64)] + [(50, i) for i in range(70, 74)]
    ring = [(80, 81), (81, 82), (82, 83), (83, 80), (83, 60)]
    assert regions(spark, many + ring) == expected_regions(many + ring)
    assert regions(spark, many + ring)[50] == "out"
