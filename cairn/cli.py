"""Command-line entry points.

Batch jobs::

    python -m cairn top_airports --input DATA_DIR --output RESULT_DIR
    python -m cairn page_rank --input DATA_DIR --output RESULT_DIR --iterations 10
    python -m cairn flight_archive_ingest --input ARCHIVE_ROOT --output TABLE_DIR

Streaming jobs read a feed folder (or Kafka servers with ``--format kafka``) and
stop after ``--timeout`` seconds; rerunning with the same ``--output`` resumes
from its checkpoint::

    python -m cairn stream_top_airports --source FEED --topics endpoints --output OUT --timeout 900

``--input`` is a folder holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cairn.plans import (
    clocks, delay_report, feed, flights, forecast, hosts, itineraries, links, ml, publish, search, tables,
    telemetry, text,
)
from cairn.plans.airport_refresh import refresh_airports
from cairn.session import BATCH_DEFAULTS, STREAMING_DEFAULTS, build_session
from cairn.sources.archives import ingest_archives
from cairn.sources.flight_store import load_delivery
from cairn.sources.records import LAYOUTS
from cairn.sources.tables import read_table
from cairn.streaming import feed as stream_feed
from cairn.streaming import flights as stream_flights
from cairn.streaming import routes as stream_routes
from cairn.streaming import telemetry as stream_telemetry
from cairn.streaming import watch as stream_watch
from cairn.streaming import words as stream_words
from cairn.streaming.runner import RunLimits

BATCH_JOBS = {
    "top_airports": flights.run_top_airports,
    "top_airlines": flights.run_top_airlines,
    "airport_carrier_rankings": flights.run_airport_carrier_rankings,
    "airport_destination_rankings": flights.run_airport_destination_rankings,
    "airport_profile": flights.run_airport_profile,
    "route_mean_lateness": flights.run_route_mean_lateness,
    "airport_popularity_distribution": flights.run_popularity_distribution,
    "two_leg_itineraries": itineraries.run_two_leg_itineraries,
    "routed_leg_store": itineraries.run_routed_leg_store,
    "flight_extract_parse": feed.run_flight_extract_parse,
    "keyed_upsert": tables.run_keyed_upsert,
    "column_upsert": tables.run_column_upsert,
    "result_file_roundtrip": tables.run_result_file_roundtrip,
    "title_word_count": text.run_title_word_count,
    "delimiter_tokens": text.run_delimiter_tokens,
    "sentence_tokens": text.run_sentence_tokens,
    "seeded_sample": text.run_seeded_sample,
    "airport_popularity": flights.run_airport_popularity,
    "airline_on_time": flights.run_airline_on_time,
    "carrier_on_time": flights.run_carrier_on_time,
    "route_on_time": flights.run_route_on_time,
    "route_mean_delay": flights.run_route_mean_delay,
    "usable_flights": flights.run_usable_flights,
    "on_time_flags": flights.run_on_time_flags,
    "day_parts": flights.run_day_parts,
    "top_carriers_per_route": flights.run_top_carriers_per_route,
    "weekday_on_time": flights.run_weekday_on_time,
    "on_time_policy_matrix": flights.run_on_time_policy_matrix,
    "route_scorecard": flights.run_route_scorecard,
    "best_legs": itineraries.run_best_legs,
    "distinct_legs": itineraries.run_distinct_legs,
    "feed_quarantine": feed.run_feed_quarantine,
    "in_degree": links.run_in_degree,
    "league_members": links.run_league_members,
    "bloom_prefilter": links.run_bloom_prefilter,
    "bloom_semi_join": links.run_bloom_semi_join,
    "cluster_members": ml.run_cluster_members,
    "top_title_words": text.run_top_title_words,
    "top_title_word_stats": text.run_top_title_word_stats,
    "top_linked_pages": links.run_top_linked_pages,
    "orphan_pages": links.run_orphan_pages,
    "popularity_league": links.run_popularity_league,
    "connected_components": links.run_connected_components,
    "shortest_paths": links.run_shortest_paths,
    "page_rank": links.run_page_rank,
    "kmeans_clusters": ml.run_kmeans_clusters,
    "random_forest_predict": ml.run_random_forest_predict,
    "wide_column_put": hosts.run_wide_column_put,
    "wide_column_scan": hosts.run_wide_column_scan,
    "causal_relations": clocks.run_causal_relations,
    "host_bandwidth": telemetry.run_host_bandwidth,
    "switch_drops": telemetry.run_switch_drops,
    "tenant_bandwidth": telemetry.run_tenant_bandwidth,
    "tenant_traffic": telemetry.run_tenant_traffic,
    "delay_report": delay_report.run_delay_report,
    "switch_incidents": telemetry.run_switch_incidents,
    "link_regions": links.run_link_regions,
    "related_pages": links.run_related_pages,
    "title_search_index": search.run_title_index,
    "arrival_delay_forecast": forecast.run_arrival_delay_forecast,
}

# Jobs that write their own results under --output (key/value text, keyed tables, folders);
# the others return a DataFrame that the entry point writes to --output as Parquet.
WRITES_ITSELF = {
    "top_airports", "top_airlines", "airport_carrier_rankings", "airport_destination_rankings", "airport_profile",
    "route_mean_lateness", "airport_popularity_distribution", "two_leg_itineraries", "routed_leg_store",
    "flight_extract_parse", "keyed_upsert", "column_upsert", "result_file_roundtrip", "top_title_words",
    "top_linked_pages", "orphan_pages", "popularity_league", "connected_components", "shortest_paths", "page_rank",
    "kmeans_clusters", "random_forest_predict", "wide_column_put", "wide_column_scan", "top_title_word_stats",
    "causal_relations", "link_regions", "arrival_delay_forecast", "title_search_index",
}

# Job -> (topics, default trigger interval)
FEED_JOBS = {
    "stream_top_airports": (stream_flights.stream_top_airports, ["endpoints"], "5 seconds"),
    "stream_top_airlines": (stream_flights.stream_top_airlines, ["airline"], "60 seconds"),
    "stream_airport_carrier_rankings": (stream_flights.stream_airport_carrier_rankings, ["carrier"], "5 seconds"),
    "stream_airport_destination_rankings": (stream_flights.stream_airport_destination_rankings, ["departure"], "5 seconds"),
    "stream_route_mean_delay": (stream_flights.stream_route_mean_delay, ["route"], "5 seconds"),
    "stream_weekday_on_time": (stream_flights.stream_weekday_on_time, ["leg"], "60 seconds"),
    "stream_top_carriers_per_route": (stream_routes.stream_top_carriers_per_route, ["arrival"], "5 seconds"),
    "stream_best_legs": (stream_flights.stream_best_legs, ["leg"], "10 seconds"),
    "stream_itineraries": (stream_flights.stream_itineraries, ["leg"], "10 seconds"),
}


def _session(job: str) -> SparkSession:
    if SparkSession.getActiveSession() is not None:
        return SparkSession.getActiveSession()
    streaming = job.startswith("stream_") or job in ("flight_feed_decode", "bandwidth_monitor")
    return build_session(f"cairn {job}", STREAMING_DEFAULTS if streaming else BATCH_DEFAULTS)


def _limits(args, interval: str) -> RunLimits:
    if args.available_now:
        return RunLimits(available_now=True, timeout=args.timeout)
    return RunLimits(available_now=False, interval=args.interval or interval, timeout=args.timeout)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="cairn", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("--input", help="data folder of <table>.parquet files (batch jobs) or archive root")
    p.add_argument("--output", required=True, help="result folder or keyed table")
    p.add_argument("--source", help="feed folder, text folder or Kafka bootstrap servers (streaming jobs)")
    p.add_argument("--format", default="parquet", help="feed source format: parquet or kafka")
    p.add_argument("--topics", help="comma-separated topics to read")
    p.add_argument("--timeout", type=float, help="stop a streaming run after this many seconds")
    p.add_argument("--interval", help="trigger interval of a streaming run, e.g. '5 seconds'")
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    p.add_argument("--max-per-trigger", type=int, help="cap files (or Kafka offsets) per batch")
    p.add_argument("--checkpoint", help="checkpoint folder (default: <output>/_checkpoint)")
    p.add_argument("--k", type=int, help="list length of ranking jobs")
    p.add_argument("--iterations", type=int, default=10, help="PageRank iterations")
    p.add_argument("--source-page", type=int, default=1, help="page from which shortest_paths counts hops")
    p.add_argument("--airports", help="shared airport table of the airport rankings (default: <output>/airport)")
    p.add_argument("--store", help="flight store that airport_table_refresh loads a delivery into")
    p.add_argument("--words", help="words that title_search looks for in the index --input")
    p.add_argument("--phrase", action="store_true", help="find only titles in which the words follow each other")
    p.add_argument("--seed", default=text.SAMPLE_SEED, help="seed text of sampled_top_words")
    p.add_argument("--ports", help="data folder holding ports.parquet and hosts.parquet (bandwidth_monitor)")
    p.add_argument("--stop-words", help="data folder holding stop_words.parquet (word streams)")
    p.add_argument("--columns", default="Origin,Dest,FlightDate,ArrDelay", help="archive columns to keep, in order")
    p.add_argument("--corpus", help="text files of titles, one per line (title_word_count)")
    p.add_argument("--stop-list", help="text file of stop words, one per line (title_word_count)")
    args = p.parse_args(argv)
    job = args.job
    spark = _session(job)

    if job == "title_word_count" and args.corpus:
        if not args.stop_list:
            p.error("--stop-list is required with --corpus")
        text.run_title_word_count_text(spark, args.corpus, args.stop_list, args.output)
    elif job in BATCH_JOBS:
        kwargs = {}
        if args.k is not None:
            kwargs["n" if job in ("top_title_words", "top_title_word_stats", "top_linked_pages") else "k"] = args.k
        if job == "page_rank":
            kwargs["iterations"] = args.iterations
        if job == "shortest_paths":
            kwargs["source"] = args.source_page
        result = BATCH_JOBS[job](spark, args.input, args.output, **kwargs)
        if job not in WRITES_ITSELF:
            result.write.mode("errorifexists").parquet(args.output)
    elif job == "sampled_top_words":
        text.run_sampled_top_words(spark, args.input, seed=args.seed).write.mode("errorifexists").parquet(args.output)
    elif job == "flight_archive_ingest":
        rows, rejects = ingest_archives(spark, args.input, args.columns.split(","), args.output)
        print(f"unreadable archives: {rejects.count()}, listed in {args.output}/rejects", file=sys.stderr)
    elif job == "flight_store_refresh":
        for reject in load_delivery(spark, args.input, args.output).toLocalIterator():
            print(f"not loaded: {reject['archive']}: {reject['error']}", file=sys.stderr)
    elif job == "airport_table_refresh":
        for reject in refresh_airports(spark, args.input, args.store, args.output).toLocalIterator():
            print(f"not loaded: {reject['archive']}: {reject['error']}", file=sys.stderr)
    elif job == "title_search":
        find = search.titles_with_phrase if args.phrase else search.titles_with_words
        find(spark, args.input, args.words).write.mode("errorifexists").parquet(args.output)
    elif job == "flight_feed_publish":
        topics = args.topics.split(",") if args.topics else list(LAYOUTS)
        publish.run_flight_feed_publish(spark, args.input, args.output, topics, args.format)
    elif job == "stream_airport_table":
        feed_in = stream_flights.FeedInput(args.source, args.format, args.max_per_trigger)
        stream_flights.stream_airport_table(spark, feed_in, args.output, _limits(args, "5 seconds"), args.airports)
    elif job == "stream_airport_watch":
        topics = tuple(args.topics.split(",")) if args.topics else None
        feed_in = stream_flights.FeedInput(args.source, args.format, args.max_per_trigger, topics=topics)
        past = read_table(spark, args.input, "flights", ["dest", "arr_delay", "cancelled"])
        stream_watch.stream_airport_watch(spark, feed_in, args.output, past, _limits(args, "5 seconds"), checkpoint=args.checkpoint)
    elif job in FEED_JOBS:
        fn, topics, interval = FEED_JOBS[job]
        if args.topics:
            topics = args.topics.split(",")
        feed_in = stream_flights.FeedInput(args.source, args.format, args.max_per_trigger, topics=tuple(topics))
        shared = {"airports": args.airports} if args.airports and job.startswith("stream_airport_") else {}
        fn(spark, feed_in, args.output, _limits(args, interval), checkpoint=args.checkpoint, **shared)
    elif job == "flight_feed_decode":
        feed_in = stream_flights.FeedInput(args.source, args.format, args.max_per_trigger)
        topics = args.topics.split(",") if args.topics else None
        stream_feed.stream_decode_feed(spark, feed_in, args.output, topics, _limits(args, "5 seconds"), args.checkpoint)
    elif job == "stream_to_keyed_table":
        # A cap counts files of a folder but messages of a broker.
        cap = args.max_per_trigger or (100_000 if args.format == "kafka" else 1)
        topics = {"topics": tuple(args.topics.split(","))} if args.topics else {}
        feed_in = stream_flights.FeedInput(args.source, args.format, cap, **topics)
        stream_flights.publish_until_exhausted(spark, feed_in, args.output, checkpoint=args.checkpoint, timeout=args.timeout)
    elif job == "stream_file_lines":
        stream_words.stream_file_lines(spark, args.source, args.output, args.max_per_trigger or 2, _limits(args, "5 seconds"))
    elif job in ("stream_word_count", "stream_normalized_word_count", "stream_top_words"):
        stops = read_table(spark, args.stop_words, "stop_words") if args.stop_words else None
        cap = args.max_per_trigger or 2
        if job != "stream_word_count" and stops is None:
            p.error("--stop-words is required")
        if job == "stream_top_words":
            stream_words.stream_top_words(spark, args.source, args.output, stops, args.k or 10, cap,
                                          _limits(args, "20 milliseconds"), args.checkpoint)
        else:
            stream_words.stream_word_count(spark, args.source, args.output,
                                           stops if job == "stream_normalized_word_count" else None, cap,
                                           _limits(args, "5 seconds"), args.checkpoint)
    elif job == "bandwidth_monitor":
        stream_telemetry.stream_bandwidth_monitor(
            spark, args.source, read_table(spark, args.ports, "ports"), read_table(spark, args.ports, "hosts"),
            args.output, max_files_per_trigger=args.max_per_trigger, limits=_limits(args, "5 seconds"),
            checkpoint=args.checkpoint,
        )
    else:
        p.error(f"unknown job {job!r}")
    return 0
