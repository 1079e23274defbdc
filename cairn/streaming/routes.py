"""Running top carriers of every route from the arrival messages.

The counts of a route's carriers are the state of the route, so a batch ranks again only the routes that it
has messages of, whether their rates rise or fall. Each batch writes the lists that it changed to a folder of its
own, which a repeated batch overwrites; a route's list is the one of its newest batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cairn.functions.codes import present
from cairn.sources.records import DECODED_ARRIVALS_SQL, message_rejects
from cairn.streaming.batches import BatchTable
from cairn.streaming.flights import FeedInput, decoded
from cairn.streaming.runner import RunLimits, run_many
from cairn.streaming.sources import feed_stream, unique_messages

LISTS = "origin string, dest string, carriers array<string>, pcts array<double>"
TOPIC = "arrival"


def ranked_carriers(k: int):
    """A state function: adds a route's new messages to its carriers' counts and gives its k best."""

    def rank(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts = {c: (n, hits) for c, n, hits in zip(*state.get)} if state.exists else {}
        for batch in batches:
            for carrier, on_time in batch.groupby("carrier")["on_time"]:
                n, hits = counts.get(carrier, (0, 0))
                counts[carrier] = n + len(on_time), hits + int(on_time.sum())
        state.update((list(counts), [n for n, _ in counts.values()], [hits for _, hits in counts.values()]))
        best = sorted((-(hits / n) * 100, carrier.encode(), carrier) for carrier, (n, hits) in counts.items())[:k]
        yield pd.DataFrame({"origin": [key[0]], "dest": [key[1]], "carriers": [[c for _, _, c in best]], "pcts": [[-p for p, _, _ in best]]})

    return rank


def carrier_lists(spark: SparkSession, output: str) -> DataFrame:
    """(origin, dest, carriers, pcts): the present list of every route, best carrier first."""
    return BatchTable(spark, f"{output}/routes", ["origin", "dest"], LISTS).read()


def stream_top_carriers_per_route(spark: SparkSession, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "5 seconds"),
                                  k: int = 10, checkpoint: str | None = None) -> DataFrame:
    """(origin, dest, rank, carrier, pct): the k carriers of each route that most often arrive on time.

    Cancelled flights and blank codes are not counted; a flight without an arrival delay is late. Messages that
    cannot be decoded go to ``output``/quarantine with their text. The lists are kept in ``output``/routes.
    """
    arrivals = decoded(spark, feed, [TOPIC]).where((F.col("cancelled") == 0.0) & present("origin") & present("dest") & present("carrier"))
    on_time = F.coalesce(F.col("arr_delay") <= 0, F.lit(False)).alias("on_time")
    lists = arrivals.select("origin", "dest", "carrier", on_time).groupBy("origin", "dest").applyInPandasWithState(
        ranked_carriers(k), LISTS, "carriers array<string>, flights array<long>, hits array<long>", "append", GroupStateTimeout.NoTimeout)

    table = BatchTable(spark, f"{output}/routes", ["origin", "dest"], LISTS)

    topics = list(feed.topics or [TOPIC])
    raw = feed_stream(spark, feed.source, topics, feed.source_format, feed.max_per_trigger, feed.glob)
    rejects = message_rejects(unique_messages(raw, feed.max_lateness))
    checkpoint = checkpoint or f"{output}/_checkpoint"
    run_many([(lists.writeStream.outputMode("append").foreachBatch(table.write), f"{checkpoint}/routes"),
              (rejects.writeStream.format("parquet").option("path", f"{output}/quarantine"), f"{checkpoint}/quarantine")], limits)
    best = carrier_lists(spark, output).select("origin", "dest", F.posexplode(F.arrays_zip("carriers", "pcts")).alias("at", "best"))
    return best.select("origin", "dest", (F.col("at") + 1).alias("rank"), F.col("best.carriers").alias("carrier"), F.col("best.pcts").alias("pct"))


# Expected-result SQL (DuckDB) over a view ``arrival_feed``: the final result of the stream.

STREAM_TOP_CARRIERS_PER_ROUTE_SQL = rf"""
SELECT * FROM (
  SELECT origin, dest, row_number() OVER (PARTITION BY origin, dest ORDER BY pct DESC, carrier)::INT AS rank, carrier, pct
  FROM (SELECT origin, dest, carrier, (count(*) FILTER (arr_delay <= 0) / count(*)::DOUBLE) * 100 AS pct
        FROM ({DECODED_ARRIVALS_SQL})
        WHERE cancelled = 0.0 AND regexp_matches(origin, '\S') AND regexp_matches(dest, '\S') AND regexp_matches(carrier, '\S')
        GROUP BY ALL))
WHERE rank <= 10
"""
