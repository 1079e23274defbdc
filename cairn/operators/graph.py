"""Iterative graph algorithms as loops of joins and aggregations.

Every loop checkpoints its state to the reliable checkpoint folder once per round,
so the plan does not grow with the number of rounds and a lost executor costs at
most one round. Edge tables are hash-partitioned on the join key and checkpointed
once; the checkpoint keeps that partitioning, so later rounds shuffle only the
(smaller) per-vertex state.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import StepTables, cut_lineage

# When one source holds far more edges than a partition's fair share, edges are spread
# over (src, salt) with salt = hash(dst) mod salts, splitting the hot source over that
# many partitions; per-vertex state is then replicated salts times (explode of a short
# sequence) to meet every salt of its edges. MAX_SALTS caps the replication.
MAX_SALTS = 64


def salts_for(edges: DataFrame, src_col: str = "src") -> int:
    """How many ways to split the hottest source: 1 unless its out-degree exceeds twice
    the average partition's share of the edges."""
    stats = edges.groupBy(src_col).agg(F.count(F.lit(1)).alias("d")).agg(
        F.max("d").alias("hot"), F.sum("d").alias("total")
    ).first()
    if not stats or not stats["total"]:
        return 1
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = stats["total"] / max(parts, 1)
    ratio = stats["hot"] / max(share, 1.0)
    return 1 if ratio <= 2 else min(MAX_SALTS, int(math.ceil(ratio)))


def _salt(dst_col, salts: int):
    return F.pmod(F.xxhash64(dst_col), F.lit(salts)).cast("int")


def _replicate(df: DataFrame, salts: int) -> DataFrame:
    if salts == 1:
        return df.withColumn("salt", F.lit(0))
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def vertices(edges: DataFrame) -> DataFrame:
    """(id): every id occurring as src or as non-NULL dst."""
    return (
        edges.select(F.col("src").alias("id"))
        .union(edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("id")))
        .distinct()
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """(id, n): inbound rows per vertex; sources seen only as sources get 0.

    One union and one aggregation with a partial step, so hot targets are
    pre-counted in every task.
    """
    marks = edges.select(F.col("src").alias("id"), F.lit(0).alias("hit")).union(
        edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("id"), F.lit(1).alias("hit"))
    )
    return marks.groupBy("id").agg(F.sum("hit").cast("long").alias("n"))


def orphans(edges: DataFrame) -> DataFrame:
    """(id): vertices that are never a dst."""
    return in_degree(edges).where(F.col("n") == 0).select("id")


# -- connected components ------------------------------------------------------------------


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the least id of each vertex's component, edges taken as undirected.

    Every vertex starts with the least id next to it as its label. In each round it learns the least
    label of its neighbours, passes that on to the vertex its own label names, and then follows its
    label one step further, so that labels travel ever longer ways and a long chain takes few rounds.
    All minima are taken in part before the shuffle. In the joins each vertex has one row on the side
    that is looked up, and both sides are shuffled, so that adaptive execution can split a hub.
    """
    steps = StepTables(edges.sparkSession, "components")
    linked = edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = steps.keep(linked.select("src", "dst").union(linked.select("dst", "src")).distinct())
    labels = steps.keep(pairs.groupBy("src").agg(F.least(F.min("dst"), "src").alias("label")))
    while True:
        seen = labels.select(F.col("src").alias("dst"), "label")
        near = (
            pairs.join(seen, "dst").groupBy("src").agg(F.min("label").alias("near")).join(labels, "src")
            .select("src", "label", F.least("near", "label").alias("near")))
        told = near.groupBy("label").agg(F.min("near").alias("told")).select(F.col("label").alias("src"), "told")
        # Written before the next join, so that its rows are shuffled anew and those of a large component can be split.
        known = steps.keep(near.join(told, "src", "left").select("src", "label", F.least("near", "told").alias("next")))
        done = known.where("next <> label").isEmpty()
        if not done:
            ahead = known.select(F.col("src").alias("next"), F.col("next").alias("ahead"))
            moved = steps.keep(known.join(ahead, "next").select("src", F.least("next", "ahead").alias("label")))
            steps.drop(labels)
            labels = moved
        steps.drop(known)
        if done:
            break
    steps.drop(pairs)
    found = labels.select(F.col("src").alias("id"), "label")
    return vertices(edges).join(found, "id", "left").select("id", F.coalesce("label", "id").alias("component"))


# -- breadth-first hop distances -----------------------------------------------------


def hop_distances(edges: DataFrame, source: int, salts: int | None = None) -> DataFrame:
    """(id, distance): fewest directed edges from ``source``; NULL when unreachable.

    Each round joins the frontier (replicated over the salts) to the edges, which are
    partitioned once by (src, salt); with a hot source (see :func:`salts_for`) its
    out-edges are spread over many tasks.
    """
    verts = cut_lineage(vertices(edges))
    plain = cut_lineage(
        edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
    )
    salts = salts or salts_for(plain)
    links = cut_lineage(
        plain.withColumn("salt", _salt(F.col("dst"), salts))
        .repartition("src", "salt")
    )
    visited = cut_lineage(
        verts.where(F.col("id") == F.lit(source)).select("id", F.lit(0).cast("long").alias("distance"))
    )
    frontier = visited
    for step in count(1):
        probe = _replicate(frontier.select("id"), salts)
        reached = (
            probe.join(links, (probe["id"] == links["src"]) & (probe["salt"] == links["salt"]))
            .select(F.col("dst").alias("id"))
            .distinct()
        )
        new = cut_lineage(reached.join(visited, "id", "left_anti").withColumn("distance", F.lit(step).cast("long")))
        if new.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(new))
        frontier = new
    return verts.join(visited, "id", "left")


# -- PageRank ---------------------------------------------------------------------------


def page_rank(edges: DataFrame, iterations: int = 10, damping: float = 0.85, salts: int | None = None) -> DataFrame:
    """(id, rank): unnormalised PageRank from 1.0 after ``iterations`` synchronous updates.

    new(v) = (1 - damping) + damping * sum over rows u->v of rank(u) / out(u); pages
    without out-links pass nothing on. Parallel edges are folded into one weighted
    edge (multiplicity / out-degree) before the loop.
    """
    verts = cut_lineage(vertices(edges))
    links = edges.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    out = links.groupBy("src").agg(F.sum("mult").alias("out"))
    salts = salts or salts_for(links)
    weighted = cut_lineage(
        links.join(out, "src")
        .select("src", "dst", (F.col("mult") / F.col("out")).alias("w"), _salt(F.col("dst"), salts).alias("salt"))
        .repartition("src", "salt")
    )
    ranks = verts.select("id", F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        spread = _replicate(ranks, salts)
        contrib = (
            weighted.join(spread, (weighted["src"] == spread["id"]) & (weighted["salt"] == spread["salt"]))
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        )
        ranks = cut_lineage(
            verts.join(contrib, verts["id"] == contrib["dst"], "left").select(
                "id", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
            )
        )
    return ranks


# -- bit-set filters --------------------------------------------------------------------


def position_rule_bits(keys: DataFrame, key_col: str, m: int, k: int) -> list[int]:
    """64-bit words of an m-bit set where each key x sets bits (x * i) mod m, i = 1..k.

    The words are aggregated on the executors; only ceil(m / 64) longs reach the driver.
    """
    pos = F.explode(F.array(*[_mul_mod(F.col(key_col), i, m) for i in range(1, k + 1)])).alias("pos")
    words = (
        keys.select(pos)
        .groupBy((F.col("pos") / 64).cast("long").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 64).cast("int"))).alias("bits"))
        .collect()
    )
    out = [0] * math.ceil(m / 64)
    for r in words:
        out[r["word"]] = r["bits"]
    return out


def _mul_mod(x, i: int, m: int):
    """(x * i) mod m, exact for any 64-bit x (computed in decimal, so nothing overflows)."""
    return F.pmod(x.cast("decimal(20,0)") * F.lit(i), F.lit(m)).cast("long")


def word_array(words: list[int]):
    """A literal array<bigint> column holding the bit-set words (folded to one constant)."""
    return F.expr("array(" + ", ".join(f"{int(w)}L" for w in words) + ")")


def bit_test(words, pos):
    """True when bit ``pos`` is set in the words (a list or a :func:`word_array` column)."""
    arr = word_array(words) if isinstance(words, list) else words
    word = F.element_at(arr, (pos / 64).cast("int") + 1)
    return F.call_function("shiftright", word, (pos % 64).cast("int")).bitwiseAND(F.lit(1)) == 1


def position_rule_probe(df: DataFrame, col: str, words: list[int], m: int, k: int) -> DataFrame:
    """Rows of ``df`` whose ``col`` has all k positions (x * i) mod m set."""
    arr = word_array(words)
    cond = None
    for i in range(1, k + 1):
        t = bit_test(arr, _mul_mod(F.col(col), i, m))
        cond = t if cond is None else cond & t
    return df.where(F.col(col).isNotNull() & cond)
