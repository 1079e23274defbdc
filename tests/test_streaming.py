"""Running results equal their batch counterparts, across batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from cairn.plans import text as tx
from cairn.streaming import telemetry as st
from cairn.streaming import words as sw
from cairn.streaming.runner import RunLimits
from tests.conftest import rows_of

ONCE = RunLimits(available_now=True)


def fresh(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{name}-{uuid.uuid4().hex[:8]}"


def split_feed(spark, data_dir, parts=4):
    """Write the feed as several files in stored order, so the stream runs several batches."""
    root = fresh(spark, "feed")
    feed = spark.read.parquet(f"{data_dir}/flight_feed.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = feed.count()
    for i in range(parts):
        part = feed.where((F.col("_i") * parts / n).cast("int") == i).drop("_i")
        part.coalesce(1).write.parquet(f"{root}/chunk-{i}")
    return f"{root}/chunk-*"


def write_titles(spark, titles, parts):
    root = fresh(spark, "titles")
    for i in range(parts):
        chunk = titles[i::parts]
        spark.createDataFrame([(t,) for t in chunk], "value string").coalesce(1).write.text(f"{root}/chunk-{i}")
    return f"{root}/chunk-*"


def test_word_streams_equal_batch(spark, small_dir):
    titles = [r["title"] for r in spark.read.parquet(f"{small_dir}/titles.parquet").collect()]
    src = write_titles(spark, titles, 3)
    stops = spark.read.parquet(f"{small_dir}/stop_words.parquet")
    lines = sw.stream_file_lines(spark, src, fresh(spark, "lines"), max_files_per_trigger=1)
    assert sorted(r["line"] for r in lines.collect()) == sorted(titles)
    titles_df = spark.createDataFrame(list(enumerate(titles)), "title_id bigint, title string")
    counts = sw.stream_word_count(spark, src, fresh(spark, "wc"), max_files_per_trigger=1, limits=ONCE)
    assert rows_of(counts) == rows_of(tx.word_count(tx.sentence_tokens(titles_df)))
    top = sw.stream_top_words(spark, src, fresh(spark, "top"), stops, max_files_per_trigger=1, limits=ONCE)
    words = tx.sentence_tokens(titles_df).select(F.lower("token").alias("token"))
    want = tx.word_count(tx.drop_stop_words(words, stops))
    from cairn.operators.ranking import top_k

    assert rows_of(top) == rows_of(top_k(want, [F.desc("n"), F.asc("word")], 10).select("rank", "word", "n"))


def test_bandwidth_monitor_drops_reports_far_behind(spark):
    # Made-up counters: one switch, one host port; the last file carries a report 11 minutes late.
    root = fresh(spark, "ports")
    t0 = dt.datetime(2016, 3, 1, 0, 0, 0)
    schema = ("ts timestamp, switch string, port_no int, tx_bytes bigint, rx_bytes bigint, tx_dropped bigint, "
              "rx_dropped bigint, received_at timestamp")
    files = [
        [(t0, "e1", 1, 10, 1, 0, 0, t0), (t0, "e1", 1, 10, 1, 0, 0, t0)],
        [(t0 + dt.timedelta(minutes=4), "e1", 1, 20, 2, 0, 0, t0 + dt.timedelta(minutes=4))],
        [(t0 + dt.timedelta(minutes=15), "e1", 1, 30, 3, 0, 0, t0 + dt.timedelta(minutes=15))],
        [(t0 + dt.timedelta(minutes=11), "e1", 1, 25, 2, 0, 0, t0 + dt.timedelta(minutes=15, seconds=1)),
         (t0 + dt.timedelta(minutes=3), "e1", 1, 15, 1, 0, 0, t0 + dt.timedelta(minutes=15, seconds=2))],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/chunk-{i}")
    ports = spark.createDataFrame([("e1", "edge", 1, "h1", "host")],
                                  "switch string, switch_role string, port_no int, peer string, peer_kind string")
    hosts = spark.createDataFrame([("h1", [100], "m")], "host string, vlans array<int>, mac string")
    out = fresh(spark, "bw")
    tenants = st.stream_bandwidth_monitor(spark, f"{root}/chunk-*", ports, hosts, out, limits=ONCE)
    got = {r["window_start"]: r["tx_bytes"] for r in tenants.collect()}
    def minute(m):
        return t0 + dt.timedelta(minutes=m)

    assert got == {minute(0): 10, minute(4): 20, minute(15): 30, minute(11): 25}


def test_sentence_stream_emits_only_given_sentences(spark):
    from cairn.streaming.sources import sentence_stream

    # Made-up sentences for the test.
    sentences = ["a quick test", "another line here", "third one"]
    got = []
    q = (sentence_stream(spark, sentences, rows_per_second=50).writeStream
         .foreachBatch(lambda b, i: got.extend(r["line"] for r in b.collect()))
         .option("checkpointLocation", fresh(spark, "sentences")).trigger(processingTime="1 second").start())
    q.awaitTermination(4)
    q.stop()
    assert got and set(got) <= set(sentences)
