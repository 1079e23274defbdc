"""Streaming decode of the whole feed, with a quarantine of undecodable messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.records import DECODED_COLUMNS, FEED_ID, decode_messages, message_rejects
from cairn.streaming.flights import FeedInput
from cairn.streaming.runner import RunLimits, run
from cairn.streaming.sources import feed_stream, unique_messages


def stream_decode_feed(spark: SparkSession, feed: FeedInput, output: str, topics: Sequence[str] | None = None,
                       limits: RunLimits = RunLimits(False, "5 seconds"), checkpoint: str | None = None) -> DataFrame:
    """Decode every unique message; rows go to ``output``/rows, rejects to ``output``/quarantine.

    Each batch writes its own folders (named by batch id, overwritten on replay),
    so a replayed batch never duplicates rows.
    """
    raw = feed_stream(spark, feed.source, topics, feed.source_format, feed.max_per_trigger, feed.glob)
    uniq = unique_messages(raw, feed.max_lateness)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decode_messages(batch, topics).write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        message_rejects(batch).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        batch.unpersist()

    run(uniq.writeStream.foreachBatch(publish), checkpoint or f"{output}/_checkpoint", limits)
    return spark.read.parquet(f"{output}/rows").select(*FEED_ID, "event_ts", *DECODED_COLUMNS).withColumn(
        "partition_id", F.col("partition_id").cast("int")
    )
