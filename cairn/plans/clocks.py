"""Causal order of events in a message-passing log, by vector clocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_table


def clock_leq(a: Column, b: Column) -> Column:
    """True when every element of clock ``a`` is <= the matching element of ``b``."""
    return F.coalesce(F.forall(F.zip_with(a, b, lambda x, y: x <= y), lambda t: t), F.lit(False))


def _middle_by_window(clock_log: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy("event_id")
    counted = clock_log.select(
        "run_id",
        "event_id",
        (F.row_number().over(w) - 1).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("run_id")).alias("cnt"),
    )
    return counted.where(F.col("pos") == F.floor(F.col("cnt") / 2)).select("run_id", "event_id")


def middle_events(clock_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(event_id): per run, the event at 0-based position floor(count / 2) in event_id order.

    A run may be very large, so it is never sorted whole in one task. Approximate
    percentiles (rank error at most count / ``accuracy``) bracket the middle event;
    an exact count of the events below the lower bound fixes the offset, and only
    the events inside the bracket - a small slice of each run - are ranked. Runs
    whose bracket misses the middle (not expected) are resolved by a full window.
    """
    eps = 3.0 / accuracy
    bounds = clock_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.percentile_approx("event_id", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("b"),
    ).select("run_id", (F.col("cnt") / 2).cast("long").alias("target"), F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    tagged = clock_log.select("run_id", "event_id").join(bounds, "run_id")
    below = tagged.groupBy("run_id").agg(F.sum((F.col("event_id") < F.col("lo")).cast("long")).alias("below"))
    slice_ = tagged.where((F.col("event_id") >= F.col("lo")) & (F.col("event_id") <= F.col("hi")))
    w = Window.partitionBy("run_id").orderBy("event_id")
    ranked = slice_.join(below, "run_id").select(
        "run_id", "event_id", "target", (F.col("below") + F.row_number().over(w) - 1).alias("pos")
    )
    found = ranked.where(F.col("pos") == F.col("target")).select("run_id", "event_id")
    missed = clock_log.join(found.select("run_id"), "run_id", "left_anti")
    return found.unionByName(_middle_by_window(missed)).select("event_id")


def causal_relations(clock_log: DataFrame, anchors: DataFrame) -> DataFrame:
    """(anchor_id, relation, n): how every other event of an anchor's run relates to it.

    'before' when e <= a and the clocks differ, 'after' when a <= e and they differ,
    'equal' when identical, otherwise 'concurrent'. Events meet their anchors through
    an equi-join on run_id, so each event is compared only with the anchors of its run.
    """
    a = clock_log.join(anchors.select("event_id").distinct(), "event_id").select(
        "run_id", F.col("event_id").alias("anchor_id"), F.col("clock").alias("a_clock")
    )
    e = clock_log.select("run_id", "event_id", "clock")
    pairs = e.join(a, "run_id").where(F.col("event_id") != F.col("anchor_id"))
    rel = (
        F.when(F.col("clock") == F.col("a_clock"), "equal")
        .when(clock_leq(F.col("clock"), F.col("a_clock")), "before")
        .when(clock_leq(F.col("a_clock"), F.col("clock")), "after")
        .otherwise("concurrent")
    )
    return pairs.groupBy("anchor_id", rel.alias("relation")).agg(F.count(F.lit(1)).alias("n"))


def run_causal_relations(spark, data_dir, output=None, anchors: DataFrame | None = None):
    """Relations against the given anchors, or against the middle event of every run."""
    log = read_table(spark, data_dir, "clock_log", ["event_id", "run_id", "clock"])
    result = causal_relations(log, anchors if anchors is not None else middle_events(log))
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result


CAUSAL_RELATIONS_SQL = """
WITH pos AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_id) - 1 AS p,
                    count(*) OVER (PARTITION BY run_id) AS c FROM clock_log),
     a AS (SELECT run_id, event_id AS anchor_id, clock AS ac FROM pos WHERE p = c // 2),
     pairs AS (SELECT a.anchor_id, e.clock AS ec, a.ac FROM clock_log e JOIN a USING (run_id) WHERE e.event_id <> a.anchor_id)
SELECT anchor_id,
  CASE WHEN ec = ac THEN 'equal'
       WHEN list_bool_and(list_transform(list_zip(ec, ac), lambda t: t[1] <= t[2])) THEN 'before'
       WHEN list_bool_and(list_transform(list_zip(ec, ac), lambda t: t[2] <= t[1])) THEN 'after'
       ELSE 'concurrent' END AS relation,
  count(*)::BIGINT AS n
FROM pairs GROUP BY ALL
"""
