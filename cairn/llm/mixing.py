"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, repeated as often as needed, and is served in
proportion to its target. The virtual time at which a document is finished is the number of words
its source has then had served, divided by the source's target. In order of that time the
documents of all sources interleave evenly; the mix ends where the budget is spent, at time 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cairn.llm.words import Words, groups
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

#: Each source's queue is cut at hash values into this many runs, whose words are added up first.
RUNS = 1024


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    parts = [Words(texts.slice(low, high - low)).counts() for low, high in groups(texts)]
    return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]), type=pa.int64())


def source_targets(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Shares of the budget by weight, none above `most` times its source's size.

    What a full source cannot take is shared among the others by weight again. If all are full,
    the budget is not spent.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if budget * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else budget * weights[i] / weight
        budget -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def with_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) of every source of `sized` (source, size).

    The table of sources is read by the driver: it has a row for each source, not for each document.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share * sum(sizes), most)
    return sized.sparkSession.createDataFrame(
        [(r["source"], s, t) for r, s, t in zip(rows, sizes, targets)], "source string, source_size long, target double")


def queued(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
           seed: int = 0) -> DataFrame:
    """`rows` (doc_id, source, size and others) with each one's place in the mix.

    Adds source_size, target, finish and taken. Sources in order of code points, NULL last, weigh
    `weights` in turn and share `share` times all words, none more than `most` times its own.
    finish is the virtual time at which the document is first done; taken is the number of its words
    in the mix, repeats counted. What a source is being served when the budget ends is taken in
    part, so that the source meets its target to the word.

    A source's order is that of a hash of the id and the seed, so reruns agree; rows of equal hashes
    follow in order of id and size. Documents without words have nothing to take. A source without
    words has target 0 and NULL times.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    placed = rows.withColumns({"shuffled": key, "run": F.pmod(F.shiftright(key, 54), F.lit(RUNS)).cast("int")})
    runs = cut_lineage(placed.groupBy("source", "run").agg(F.sum("size").alias("words")))
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("run")) - F.col("words")
    sources = with_targets(runs.select("source", F.col("words").alias("size")), weights, share, most)
    known = runs.select(F.col("source").alias("of"), F.col("run").alias("at"), earlier.alias("before")).join(
        F.broadcast(sources), F.col("of").eqNullSafe(F.col("source"))).drop("source")
    here = Window.partitionBy("source", "run").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    served = placed.withColumn("within", F.coalesce(F.sum("size").over(here), F.lit(0))).join(
        F.broadcast(known), F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
    start = F.col("before") + F.col("within")
    taken = F.lit(0).cast("long")
    for k in range(max(math.ceil(most), 1)):
        taken += F.greatest(F.lit(0), F.least("size", F.floor("target") - k * F.col("source_size") - start))
    finish = (start + F.col("size")) / F.nullif(F.col("target"), F.lit(0.0))
    return served.withColumns({"taken": taken, "finish": finish}).drop(
        "shuffled", "run", "of", "at", "before", "within")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` (doc_id, source, text) as often as the mix takes them, in its order.

    Options are those of `queued`. Documents stay whole: one that is taken in part counts if at
    least half of it is. A repeat has its place where its source's queue comes to it again. Documents
    without words are left out.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select("doc_id", "source", word_count(F.coalesce("text", F.lit(""))).alias("size"), whole.alias("row"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    passes = F.explode(F.slice(F.sequence(F.lit(0), times), 1, times)).alias("pass")
    copies = queued(rows, **options).where("size > 0").select("doc_id", "row", "finish", "source_size", "target", passes)
    place = F.col("finish") + F.col("pass") * F.col("source_size") / F.col("target")
    return copies.orderBy(place, "doc_id").select("row.*")


def source_mix(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken, finish) for every row of `docs`; see `queued`.

    size is the number of words, 0 for a NULL text.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.coalesce("text", F.lit(""))).alias("size")))
    return queued(sized, **options).orderBy("finish", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "finish")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_mix(read_table(spark, data_dir, "documents"))
