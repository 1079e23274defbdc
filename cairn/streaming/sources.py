"""Streaming sources: the flight message feed, text lines and port counters.

The feed comes either from Kafka (``source_format='kafka'``; ``source`` is the
bootstrap server list, one or more topics are subscribed, ``max_per_trigger``
caps offsets per batch) or from a folder of Parquet files with the feed's columns
(``max_per_trigger`` caps files per batch). The Kafka path needs the Kafka
connector on the class path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.records import FEED_ID, decode_messages

FEED_SCHEMA = "topic string, partition_id int, offset_no bigint, event_ts timestamp, msg_key string, msg_value string"
PORT_STATS_SCHEMA = (
    "ts timestamp, switch string, port_no int, tx_bytes bigint, rx_bytes bigint, "
    "tx_dropped bigint, rx_dropped bigint, received_at timestamp"
)
# By default redelivered copies are recognised whatever the arrival order, which keeps one
# state entry per message id. A feed whose disorder is known to be bounded can pass a
# lateness bound instead (e.g. "1 hour"), so state expires with event time.
DEFAULT_MAX_LATENESS: str | None = None


def feed_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    source_format: str = "parquet",
    max_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Raw feed messages (topic, partition_id, offset_no, event_ts, msg_key, msg_value)."""
    if source_format == "kafka":
        # A first run reads each topic from its start; later ones go on from their checkpoint.
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source).option("startingOffsets", "earliest")
        reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option("subscribePattern", ".*")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
        return raw.select(
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").alias("event_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(source)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def unique_messages(feed: DataFrame, max_lateness: str | None = DEFAULT_MAX_LATENESS) -> DataFrame:
    """Drop redelivered copies: the first delivery of each (topic, partition_id, offset_no) wins.

    Without ``max_lateness`` this is exact for any arrival order; the state holds one
    key per message (hash-partitioned across the state store, so it spreads over the
    cluster; a disk-backed state store provider suits long runs). With
    ``max_lateness`` a message id is remembered only while its event time is within
    that bound of the newest event time seen, so state stays bounded, and a message
    arriving later than the bound is dropped.
    """
    if max_lateness is None:
        return feed.dropDuplicates(FEED_ID)
    return feed.withWatermark("event_ts", max_lateness).dropDuplicatesWithinWatermark(FEED_ID)


def decoded_stream(feed: DataFrame, topics: Sequence[str] | None = None,
                   max_lateness: str | None = DEFAULT_MAX_LATENESS) -> DataFrame:
    """Unique, decoded messages of the given topics (malformed ones left out)."""
    return decode_messages(unique_messages(feed, max_lateness), topics)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(line): every line of the text files under ``source``, split only at newlines."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source).select(F.col("value").alias("line"))


def port_stats_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(PORT_STATS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def sentence_stream(spark: SparkSession, sentences: Sequence[str], rows_per_second: int = 10) -> DataFrame:
    """(line): one of ``sentences`` per tick of a rate source, chosen by a hash of the tick."""
    options = F.array(*[F.lit(x) for x in sentences])
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    pick = F.pmod(F.xxhash64("value"), F.lit(len(sentences))).cast("int") + 1
    return ticks.select(F.element_at(options, pick).alias("line"))
