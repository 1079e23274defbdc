"""Regions of a directed graph around its largest strongly connected set, as loops of joins.

Every loop writes its state to the checkpoint folder once a round and drops it when a later one has
replaced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.graph import vertices
from cairn.session import StepTables


def reachable(links: DataFrame, start: DataFrame, steps: StepTables) -> DataFrame:
    """(id): `start` (id) and all that `links` (src, dst) lead to from there."""
    found = frontier = steps.keep(start.select("id"))
    while True:
        ahead = links.join(frontier.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id")).distinct()
        new = steps.keep(ahead.join(found, "id", "left_anti"))
        if new.isEmpty():
            return found
        found, frontier = steps.keep(found.union(new)), new


def greatest_before(links: DataFrame, labels: DataFrame, steps: StepTables) -> DataFrame:
    """(id, label): the greatest label of each id in `labels` and of all ids from which `links` lead to it."""
    changed = labels = steps.keep(labels)
    while True:
        told = links.join(changed.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(F.max("label").alias("told"))
        new = steps.keep(labels.join(told.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.greatest("label", "told").alias("label"), F.coalesce(F.col("told") > F.col("label"), F.lit(False)).alias("moved")))
        labels, changed = new.select("id", "label"), new.where("moved").select("id", "label")
        if changed.isEmpty():
            return labels


def link_counts(links: DataFrame) -> DataFrame:
    """(id, degree): the links to or from every id of `links`, whichever are fewer."""
    ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        links.select("dst", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.least(F.sum("out"), F.sum("in")).alias("degree"))


def largest_strong_set(links: DataFrame, ids: DataFrame, steps: StepTables, best=None) -> DataFrame:
    """(id): the largest set of ids that all reach each other; of equally large ones that with the least id.

    `best` is a set found before, as its size, its least id negated, and its members (id).

    Every id gets a rank, higher with more links both ways, and learns the highest rank that leads to it. The
    ids that share it with its owner and lead back to the owner are a strong set; each round finds one for every
    such owner and takes them out. It ends when fewer ids are left than the largest set has. Ranks hold a
    hash, so the order in which chains of sets are taken apart is random and rounds stay few.
    """
    while True:
        rank = F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), F.xxhash64("id").alias("hash"), F.col("id").alias("of"))
        labels = greatest_before(links, ids.join(link_counts(links), "id", "left").select("id", rank.alias("label")), steps)
        owner = labels.select("id", F.col("label.of").alias("owner"))
        ends = links.join(owner.toDF("src", "a"), "src").join(owner.toDF("dst", "b"), "dst")
        back = steps.keep(ends.where("a = b").select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        strong = steps.keep(reachable(back, owner.where("id = owner"), steps).join(owner, "id"))
        size = strong.groupBy("owner").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
        top = size.orderBy(F.desc("n"), "least").first()
        if top is None:
            return ids if best is None else best[2]
        if best is None or (top["n"], -top["least"]) > best[:2]:
            best = (top["n"], -top["least"], strong.where(F.col("owner") == top["owner"]).select("id"))
        ids = steps.keep(ids.join(strong, "id", "left_anti"))
        if ids.count() < best[0]:
            return best[2]
        links = steps.keep(links.join(ids.toDF("src"), "src", "left_semi").join(ids.toDF("dst"), "dst", "left_semi"))


def regions_around(links: DataFrame, ids: DataFrame, start: DataFrame, steps: StepTables) -> DataFrame:
    """(id, region) of `ids`, with the strong set that `start` (id) belongs to as the core."""
    out = reachable(links, start, steps)
    into = reachable(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), start, steps)
    flag = lambda found, name: found.select("id", F.lit(True).alias(name))
    placed = ids.join(flag(into, "leads"), "id", "left").join(flag(out, "led"), "id", "left")
    region = F.when(F.col("leads") & F.col("led"), "core").when(F.col("leads"), "in").when(F.col("led"), "out").otherwise("other")
    return steps.keep(placed.select("id", region.alias("region")))


def link_regions(edges: DataFrame) -> DataFrame:
    """(id, region) of every page: 'core', 'in', 'out' or 'other'.

    The core is the largest set of pages that all reach each other; 'in' pages lead to it, 'out' pages
    are reached from it. Repeated links and links of a page to itself change nothing.

    The set of the page with the most links both ways is tried first. All other sets lie within one of the regions
    around it, so only regions with at least as many pages are searched for a larger one.
    """
    steps = StepTables(edges.sparkSession, "regions")
    ids = steps.keep(vertices(edges))
    links = steps.keep(edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct())
    hub = link_counts(links).orderBy(F.desc("degree"), "id").select("id").limit(1)
    result = regions_around(links, ids, steps.keep(hub), steps)
    sizes = {r["region"]: r for r in result.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).collect()}
    core = sizes.pop("core", None)
    large = [name for name, r in sizes.items() if core is None or r["n"] >= core["n"]]
    if large:
        rest = steps.keep(result.where(F.col("region").isin(large)))
        ends = links.join(rest.toDF("src", "a"), "src").join(rest.toDF("dst", "b"), "dst")
        tried = core and (core["n"], -core["least"], result.where("region = 'core'").select("id"))
        largest = largest_strong_set(steps.keep(ends.where("a = b").select("src", "dst")), rest.select("id"), steps, tried)
        if tried is None or largest is not tried[2]:
            result = regions_around(links, ids, largest, steps)
    steps.drop_all_but(result)
    return result
