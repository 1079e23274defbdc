"""Where flights arrive late now: late arrivals by destination in short sliding windows.

Every batch writes the windows that it changed, so windows show while the stream runs and are corrected when late
messages come. Since a message counts however late it is, the state keeps every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.codes import present
from cairn.functions.numbers import pct
from cairn.session import cut_lineage
from cairn.sources.records import DECODED_ARRIVALS_SQL, decode_messages, message_rejects
from cairn.streaming.batches import BatchTable
from cairn.streaming.flights import FeedInput
from cairn.streaming.runner import RunLimits, run_many
from cairn.streaming.sources import feed_stream, unique_messages

TOPIC = "arrival"
KEYS = ["window_start", "dest"]
WINDOWS = "window_start timestamp, dest string, flights long, late long, usual_pct double"


def late_counts(arrivals: DataFrame, *keys: str) -> DataFrame:
    """`keys` with flights and late, for arrivals that were not cancelled and have a destination.

    A flight without an arrival delay is late.
    """
    late = F.coalesce(F.col("arr_delay") > 0, F.lit(True)).cast("long")
    flown = arrivals.where((F.col("cancelled") == 0.0) & present("dest"))
    return flown.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), F.sum(late).alias("late"))


def airport_watch(spark: SparkSession, output: str) -> DataFrame:
    """(window_start, dest, flights, late, usual_pct): the present state of every window."""
    return BatchTable(spark, f"{output}/windows", KEYS, WINDOWS).read()


def stream_airport_watch(spark: SparkSession, feed: FeedInput, output: str, past: DataFrame, limits: RunLimits = RunLimits(False, "5 seconds"),
                         length: str = "20 seconds", every: str = "10 seconds", checkpoint: str | None = None) -> DataFrame:
    """Count flights and late flights by destination in windows of `length`, one starting `every` so often.

    usual_pct is the percentage of late flights at the same destination among `past` flights, worked out once when
    the run starts; NULL if there are none. Messages that cannot be decoded go to ``output``/quarantine with their
    text, the windows to ``output``/windows.
    """
    usual = cut_lineage(late_counts(past, "dest").select("dest", pct("late", "flights").alias("usual_pct")))
    topics = list(feed.topics or [TOPIC])
    raw = lambda: unique_messages(feed_stream(spark, feed.source, topics, feed.source_format, feed.max_per_trigger, feed.glob), feed.max_lateness)
    moving = decode_messages(raw(), topics).withColumn("window", F.window("event_ts", length, every))
    counts = late_counts(moving, "window", "dest").select(F.col("window.start").alias("window_start"), "dest", "flights", "late")
    table = BatchTable(spark, f"{output}/windows", KEYS, WINDOWS)
    publish = lambda changed, batch_id: table.write(changed.join(usual, "dest", "left"), batch_id)
    checkpoint = checkpoint or f"{output}/_checkpoint"
    run_many([(counts.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/windows"),
              (message_rejects(raw()).writeStream.format("parquet").option("path", f"{output}/quarantine"), f"{checkpoint}/quarantine")], limits)
    return airport_watch(spark, output)


# Expected-result SQL (DuckDB) over views ``arrival_feed`` and ``flights``: the final result of the stream.

STREAM_AIRPORT_WATCH_SQL = rf"""
WITH usual AS (
  SELECT dest, (count(*) FILTER (arr_delay > 0 OR arr_delay IS NULL) / count(*)::DOUBLE) * 100 AS usual_pct
  FROM flights WHERE cancelled = 0.0 AND regexp_matches(dest, '\S') GROUP BY dest),
moving AS (
  SELECT time_bucket(INTERVAL 10 SECONDS, event_ts, TIMESTAMP '1970-01-01') - to_seconds(unnest([0, 10])) AS window_start, dest, arr_delay
  FROM ({DECODED_ARRIVALS_SQL}) WHERE cancelled = 0.0 AND regexp_matches(dest, '\S'))
SELECT window_start, dest, count(*) AS flights, count(*) FILTER (arr_delay > 0 OR arr_delay IS NULL) AS late, any_value(usual_pct) AS usual_pct
FROM moving LEFT JOIN usual USING (dest) GROUP BY window_start, dest
"""
