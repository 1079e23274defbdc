"""Running flight results over the message feed.

Each job decodes its topic(s) from the feed, drops redelivered copies within a
lateness bound, keeps its aggregate as Spark streaming state, and publishes to a
keyed table from ``foreachBatch``:

* rankings (airports, airlines, carriers, destinations) run in complete mode - the
  state is one row per airport, airline or (airport, partner) pair, a set bounded
  by the code space - and each batch republishes the ranking;
* route delays and best legs run in update mode, so each batch carries only the
  keys it changed, which are upserted;
* itineraries pair every changed leg with the stored legs two days ahead or
  behind, so either leg may arrive first and an improved leg replaces its trips.

All publishing steps are idempotent, so a batch replayed after a failure leaves
the same tables.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.codes import present
from cairn.functions.flights import day_part, iso_weekday
from cairn.functions.numbers import pct, truncate_to_long
from cairn.functions.policies import rule
from cairn.operators.aggregates import endpoint_counts
from cairn.operators.ranking import ranked_list, top_k, top_k_per_group
from cairn.plans.itineraries import AM_LEG_KEY, BEST_LEG_COLUMNS, LEG_KEY, PM_LEG_KEY, TRIP_KEY, pair_legs
from cairn.sources.keyed import KeyedTable, last_per_key
from cairn.sources.records import DECODED_FEED_SQL, decode_messages
from cairn.streaming.batches import BatchTable
from cairn.streaming.runner import RunLimits, run
from cairn.streaming.sources import DEFAULT_MAX_LATENESS, decoded_stream, feed_stream


@dataclass(frozen=True)
class FeedInput:
    """Where the feed comes from: a Parquet folder (or Kafka servers), its batch cap, and
    optionally which topics to read instead of a job's default topic."""

    source: str
    source_format: str = "parquet"
    max_per_trigger: int | None = None
    glob: str | None = None
    max_lateness: str | None = DEFAULT_MAX_LATENESS
    topics: tuple[str, ...] | None = None


def decoded(spark: SparkSession, feed: FeedInput, topics: list[str]) -> DataFrame:
    """Unique decoded messages of ``topics`` (or of the topics the input names)."""
    topics = list(feed.topics) if feed.topics else topics
    raw = feed_stream(spark, feed.source, topics, feed.source_format, feed.max_per_trigger, feed.glob)
    return decoded_stream(raw, topics, feed.max_lateness)


def _checkpoint(output: str, checkpoint: str | None) -> str:
    return checkpoint or f"{output}/_checkpoint"


def _ensure(table: KeyedTable, schema: str) -> KeyedTable:
    table.create_if_absent(table.spark.createDataFrame([], schema).schema)
    return table


# -- rankings ------------------------------------------------------------------------


def stream_top_airports(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "5 seconds"),
                        k: int = 10, checkpoint: str | None = None) -> DataFrame:
    """Running top-k airports by endpoint count from the ``endpoints`` topic."""
    counts = endpoint_counts(decoded(spark, feed, ["endpoints"]), ["origin", "dest"], "airport")
    table = _ensure(KeyedTable(spark, f"{output}/ranking", ["rank"]), "rank int, airport string, n bigint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.replace(top_k(batch, [F.desc("n"), F.asc("airport")], k).select("rank", "airport", "n"))

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), _checkpoint(output, checkpoint), limits)
    return table.read()


def stream_top_airlines(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "60 seconds"),
                        k: int = 10, policy: str = "arrival_stream", checkpoint: str | None = None) -> DataFrame:
    """Running top-k airlines by on-time arrival percentage from the ``airline`` topic."""
    r = rule(policy)
    msgs = decoded(spark, feed, ["airline"]).where(r.counted & present("airline_id"))
    counts = msgs.groupBy("airline_id").agg(F.count(F.lit(1)).alias("flights"), F.sum(r.flag).cast("long").alias("hits"))
    table = _ensure(KeyedTable(spark, f"{output}/ranking", ["rank"]), "rank int, airline_id string, pct double, flights bigint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = batch.withColumn("pct", pct("hits", "flights"))
        table.replace(top_k(rates, [F.desc("pct"), F.asc("airline_id")], k).select("rank", "airline_id", "pct", "flights"))

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), _checkpoint(output, checkpoint), limits)
    return table.read()


def _stream_partner_rankings(spark, msgs: DataFrame, partner: str, list_col: str, output: str, limits: RunLimits,
                             k: int, round_pct: bool, checkpoint: str | None, flag, airports: str | None) -> DataFrame:
    counts = msgs.groupBy("origin", partner).agg(F.count(F.lit(1)).alias("flights"), F.sum(flag).cast("long").alias("hits"))
    ranking = _ensure(KeyedTable(spark, f"{output}/{list_col}/ranking", ["origin", "rank"]),
                      f"origin string, rank int, {partner} string, pct double")
    column = KeyedTable(spark, f"{airports or output + '/airport'}/{list_col}", ["code"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = batch.withColumn("pct", pct("hits", "flights"))
        ranked = top_k_per_group(rates, ["origin"], [F.desc("pct"), F.asc(partner)], k)
        shown = F.bround("pct", 3) if round_pct else F.col("pct")
        stored = ranking.replace(ranked.select("origin", "rank", partner, shown.alias("pct")))
        lists = ranked_list(stored, ["origin"], "rank", partner, list_col).withColumnRenamed("origin", "code")
        column.update_columns(lists)

    checkpoint = checkpoint or f"{output}/{list_col}/_checkpoint"
    run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, limits)
    return ranking.read()


def airport_table(spark, path: str) -> DataFrame:
    """(code, top_carriers, top_dest): the airport table that the ranking streams fill.

    Each stream writes a column of its own under ``path``, so that both can run at once without
    overwriting each other. An airport that a stream does not rank, or not yet, has NULL there.
    """
    columns = []
    for name in ("top_carriers", "top_dest"):
        column = KeyedTable(spark, f"{path}/{name}", ["code"])
        columns.append(column.read() if column.exists() else spark.createDataFrame([], f"code string, {name} array<string>"))
    return columns[0].join(columns[1], "code", "full_outer")


def stream_airport_table(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "5 seconds"),
                         airports: str | None = None) -> DataFrame:
    """Both ranking streams at the same time, filling one airport table; returns the table.

    Each stream has its own checkpoint under ``output``, the same as when it is started by itself.
    """
    airports = airports or f"{output}/airport"
    jobs = (stream_airport_carrier_rankings, stream_airport_destination_rankings)
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(job, spark, feed, output, limits, airports=airports) for job in jobs]:
            done.result()
    return airport_table(spark, airports)


def stream_airport_carrier_rankings(spark, feed: FeedInput, output: str,
                                    limits: RunLimits = RunLimits(False, "5 seconds"), k: int = 10,
                                    checkpoint: str | None = None, airports: str | None = None) -> DataFrame:
    """Running per-airport top-k carriers (carrier-delay rule), rates shown to 3 decimals.

    Also keeps column top_carriers of the airport table at ``airports``, by default ``output``/airport;
    :func:`airport_table` reads it.
    """
    r = rule("carrier_stream")
    msgs = decoded(spark, feed, ["carrier"]).where(r.counted & present("origin"))
    return _stream_partner_rankings(spark, msgs, "carrier", "top_carriers", output, limits, k, True, checkpoint, r.flag, airports)


def stream_airport_destination_rankings(spark, feed: FeedInput, output: str,
                                        limits: RunLimits = RunLimits(False, "5 seconds"), k: int = 10,
                                        checkpoint: str | None = None, airports: str | None = None) -> DataFrame:
    """Running per-airport top-k destinations by departure punctuality.

    Also keeps column top_dest of the airport table, as :func:`stream_airport_carrier_rankings` does.
    """
    r = rule("departure_stream")
    msgs = decoded(spark, feed, ["departure"]).where(r.counted & present("origin") & present("dest"))
    return _stream_partner_rankings(spark, msgs, "dest", "top_dest", output, limits, k, False, checkpoint, r.flag, airports)


def stream_weekday_on_time(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "60 seconds"),
                           policy: str = "arrival_batch", checkpoint: str | None = None) -> DataFrame:
    """Running ranking of ISO weekdays by on-time arrival percentage from the ``leg`` topic.

    Messages without a valid date are not counted. State is one row per weekday.
    """
    r = rule(policy)
    legs = decoded(spark, feed, ["leg"]).where(F.col("flight_date").isNotNull() & r.counted)
    counts = legs.groupBy(iso_weekday("flight_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(r.flag).cast("long").alias("hits"))
    table = _ensure(KeyedTable(spark, f"{output}/weekdays", ["weekday"]), "weekday int, flights bigint, pct double, rank int")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = batch.withColumn("pct", pct("hits", "flights"))
        table.replace(rates.select("weekday", "flights", "pct",
                                   F.rank().over(Window.orderBy(F.desc("pct"))).cast("int").alias("rank")))

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), _checkpoint(output, checkpoint), limits)
    return table.read()


# -- route mean delay ------------------------------------------------------------------


def _route_delays(spark, feed: FeedInput, output: str):
    """The running sums per route as a stream writer, and the keyed table that it fills."""
    msgs = decoded(spark, feed, ["route"]).where(
        F.col("arr_delay").isNotNull() & present("origin") & present("dest")
    )
    sums = msgs.groupBy("origin", "dest").agg(
        F.sum(truncate_to_long("arr_delay")).alias("s"), F.count(truncate_to_long("arr_delay")).alias("n")
    )
    table = _ensure(KeyedTable(spark, f"{output}/route_delay", ["origin", "dest"]), "origin string, dest string, mean bigint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("origin", "dest", F.expr("s div n").alias("mean")))

    return sums.writeStream.outputMode("update").foreachBatch(publish), table


def stream_route_mean_delay(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "5 seconds"),
                            checkpoint: str | None = None) -> DataFrame:
    """Running mean arrival delay per route, upserted for the routes each batch changes."""
    writer, table = _route_delays(spark, feed, output)
    run(writer, _checkpoint(output, checkpoint), limits)
    return table.read()


def publish_until_exhausted(spark, feed: FeedInput, output: str, batches_per_run: int = 2,
                            checkpoint: str | None = None, timeout: float | None = None) -> DataFrame:
    """Run the route-delay job in short stints, each stopped after a few capped batches and resumed
    from the checkpoint, until one ends by itself because the stream is exhausted.

    With ``timeout``, no stint goes on after that many seconds; the next call resumes there.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    while True:
        left = None if deadline is None else max(deadline - time.monotonic(), 0.0)
        writer, table = _route_delays(spark, feed, output)
        limits = RunLimits(available_now=True, max_batches=batches_per_run, timeout=left)
        if run(writer, _checkpoint(output, checkpoint), limits) or left == 0.0:
            return table.read()


# -- best legs and itineraries ---------------------------------------------------------

_LEGS_SCHEMA = "origin string, dest string, flight_date date, day_part string, dep_time int, flight_num int, arr_delay double"
_TRIPS_SCHEMA = ("x string, y string, z string, x_dep_date date, x_dep_time int, y_dep_date date, y_dep_time int, "
                 "xy_flight int, yz_flight int")


def _best_leg_state(spark, feed: FeedInput) -> DataFrame:
    topics = list(feed.topics or ["leg"])
    raw = feed_stream(spark, feed.source, topics, feed.source_format, feed.max_per_trigger, feed.glob)
    # A message that is delivered again cannot change a minimum, so none is remembered.
    legs = decode_messages(raw, topics).where(
        F.coalesce(F.col("cancelled") == 0.0, F.lit(False))
        & F.col("arr_delay").isNotNull()
        & F.col("dep_time").isNotNull()
        & F.col("flight_date").isNotNull()
        & present("origin")
        & present("dest")
    ).withColumn("day_part", day_part("dep_time"))
    return legs.groupBy(*LEG_KEY).agg(F.min(F.struct("arr_delay", "dep_time", "flight_num")).alias("b")).select(
        *LEG_KEY, "b.dep_time", "b.flight_num", "b.arr_delay"
    )


def _leg_tables(spark, output):
    """Tables of best legs, in folders by month: morning legs keyed by where they
    land, afternoon legs by where they leave."""
    am = BatchTable(spark, f"{output}/legs_am", AM_LEG_KEY, _LEGS_SCHEMA, month_of="flight_date")
    pm = BatchTable(spark, f"{output}/legs_pm", PM_LEG_KEY, _LEGS_SCHEMA, month_of="flight_date")
    return am, pm


def stream_best_legs(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "10 seconds"),
                     checkpoint: str | None = None) -> DataFrame:
    """Running best leg per (origin, dest, date, half-day), never replaced by a worse one.

    Each batch appends the legs it improved to the morning or afternoon table
    (folders by month); the stored legs are the newest row per key.
    """
    am, pm = _leg_tables(spark, output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        am.write(batch.where(F.col("day_part") == "AM").select(*BEST_LEG_COLUMNS), batch_id)
        pm.write(batch.where(F.col("day_part") == "PM").select(*BEST_LEG_COLUMNS), batch_id)
        batch.unpersist()

    run(_best_leg_state(spark, feed).writeStream.outputMode("update").foreachBatch(publish),
        _checkpoint(output, checkpoint), limits)
    return am.read().unionByName(pm.read())


def _partner_filter(df: DataFrame, shift: int) -> Column:
    """A filter on the leg tables for the batch's leg dates shifted by ``shift`` days: the
    month folders prune the read, the date list narrows it (a calendar-bounded list)."""
    dates = [r[0] for r in df.select(F.date_add("flight_date", shift)).distinct().collect()]
    months = sorted({d.replace(day=1) for d in dates})
    return F.col("month").isin(months) & F.col("flight_date").isin(dates)


def stream_itineraries(spark, feed: FeedInput, output: str, limits: RunLimits = RunLimits(False, "10 seconds"),
                       gap_days: int = 2, checkpoint: str | None = None) -> DataFrame:
    """Running best two-leg trips (round trips allowed, no year filter), whatever the arrival order.

    A batch appends its improved legs, then pairs improved morning legs with the stored
    afternoon legs ``gap_days`` later and improved afternoon legs with the stored morning
    legs ``gap_days`` earlier - reading only those months and dates of the leg tables - and appends the
    resulting trips; a trip's latest row reflects the latest best of both its legs.
    """
    am, pm = _leg_tables(spark, output)
    trips = BatchTable(spark, f"{output}/trips", TRIP_KEY, _TRIPS_SCHEMA, month_of="x_dep_date")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changed_am = batch.where(F.col("day_part") == "AM").select(*BEST_LEG_COLUMNS)
        changed_pm = batch.where(F.col("day_part") == "PM").select(*BEST_LEG_COLUMNS)
        # Store the legs first, so two legs of one trip that arrive in the same batch meet.
        am.write(changed_am, batch_id)
        pm.write(changed_pm, batch_id)
        forward = pair_legs(changed_am, pm.read(_partner_filter(changed_am, gap_days)), gap_days, round_trips=True)
        backward = pair_legs(am.read(_partner_filter(changed_pm, -gap_days)), changed_pm, gap_days, round_trips=True)
        trips.write(last_per_key(forward.unionByName(backward), TRIP_KEY), batch_id)
        batch.unpersist()

    run(_best_leg_state(spark, feed).writeStream.outputMode("update").foreachBatch(publish),
        _checkpoint(output, checkpoint), limits)
    return trips.read()


# ----------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over a view ``flight_feed``: the final result of each stream.
# ----------------------------------------------------------------------------------

def _over_decoded(topic: str) -> str:
    return f"(SELECT * FROM ({DECODED_FEED_SQL}) WHERE topic = '{topic}')"


_PRESENT = "NOT regexp_matches({c}, '^\\s*$')"

STREAM_TOP_AIRPORTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, airport))::INT AS rank, airport, n FROM (
  SELECT airport, count(*)::BIGINT AS n FROM (
    SELECT origin AS airport FROM {_over_decoded('endpoints')} UNION ALL SELECT dest FROM {_over_decoded('endpoints')})
  WHERE {_PRESENT.format(c='airport')} GROUP BY airport)
ORDER BY n DESC, airport LIMIT 10
"""

STREAM_TOP_AIRLINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY pct DESC, airline_id))::INT AS rank, airline_id, pct, flights FROM (
  SELECT airline_id, (sum(CASE WHEN arr_delay <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*)) * 100 AS pct,
         count(*)::BIGINT AS flights
  FROM {_over_decoded('airline')} WHERE cancelled = 0.0 AND {_PRESENT.format(c='airline_id')} GROUP BY airline_id)
ORDER BY pct DESC, airline_id LIMIT 10
"""

STREAM_AIRPORT_CARRIER_RANKINGS_SQL = f"""
SELECT origin, rank, carrier, round_even(pct, 3) AS pct FROM (
  SELECT origin, carrier, pct, (row_number() OVER (PARTITION BY origin ORDER BY pct DESC, carrier))::INT AS rank FROM (
    SELECT origin, carrier, (sum(CASE WHEN carrier_delay <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*)) * 100 AS pct
    FROM {_over_decoded('carrier')}
    WHERE cancelled = 0.0 AND carrier_delay IS NOT NULL AND {_PRESENT.format(c='origin')} GROUP BY origin, carrier))
WHERE rank <= 10
"""

STREAM_AIRPORT_DESTINATION_RANKINGS_SQL = f"""
SELECT origin, rank, dest, pct FROM (
  SELECT origin, dest, pct, (row_number() OVER (PARTITION BY origin ORDER BY pct DESC, dest))::INT AS rank FROM (
    SELECT origin, dest, (sum(CASE WHEN dep_delay_minutes <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*)) * 100 AS pct
    FROM {_over_decoded('departure')}
    WHERE dep_delay_minutes IS NOT NULL AND {_PRESENT.format(c='origin')} AND {_PRESENT.format(c='dest')}
    GROUP BY origin, dest))
WHERE rank <= 10
"""

_BEST = "SELECT origin AS code, list({of} ORDER BY rank) AS {name} FROM ({ranking}) GROUP BY origin"
STREAM_AIRPORT_TABLE_SQL = f"""
SELECT code, top_carriers, top_dest
FROM ({_BEST.format(of='carrier', name='top_carriers', ranking=STREAM_AIRPORT_CARRIER_RANKINGS_SQL)})
FULL JOIN ({_BEST.format(of='dest', name='top_dest', ranking=STREAM_AIRPORT_DESTINATION_RANKINGS_SQL)}) USING (code)
"""

STREAM_ROUTE_MEAN_DELAY_SQL = f"""
SELECT origin, dest, (sum(trunc(arr_delay)::BIGINT)::BIGINT // count(*))::BIGINT AS mean
FROM {_over_decoded('route')}
WHERE arr_delay IS NOT NULL AND {_PRESENT.format(c='origin')} AND {_PRESENT.format(c='dest')}
GROUP BY origin, dest
"""

STREAM_BEST_LEGS_SQL = f"""
SELECT origin, dest, flight_date, day_part, dep_time, flight_num, arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date, day_part
                               ORDER BY arr_delay, dep_time, flight_num) AS rn
  FROM (SELECT origin, dest, flight_date, CASE WHEN dep_time < 1200 THEN 'AM' ELSE 'PM' END AS day_part,
               dep_time, flight_num, arr_delay
        FROM {_over_decoded('leg')}
        WHERE cancelled = 0.0 AND arr_delay IS NOT NULL AND dep_time IS NOT NULL AND flight_date IS NOT NULL
          AND {_PRESENT.format(c='origin')} AND {_PRESENT.format(c='dest')}))
WHERE rn = 1
"""

STREAM_ITINERARIES_SQL = f"""
WITH legs AS ({STREAM_BEST_LEGS_SQL})
SELECT a.origin AS x, a.dest AS y, p.dest AS z, a.flight_date AS x_dep_date, a.dep_time AS x_dep_time,
       p.flight_date AS y_dep_date, p.dep_time AS y_dep_time, a.flight_num AS xy_flight, p.flight_num AS yz_flight
FROM legs a JOIN legs p ON a.dest = p.origin AND p.flight_date = a.flight_date + 2
WHERE a.day_part = 'AM' AND p.day_part = 'PM'
"""

STREAM_WEEKDAY_ON_TIME_SQL = f"""
SELECT weekday, flights, pct, (rank() OVER (ORDER BY pct DESC))::INT AS rank FROM (
  SELECT isodow(flight_date)::INT AS weekday, count(*)::BIGINT AS flights,
         (sum(CASE WHEN coalesce(cancelled = 1.0, false) OR coalesce(arr_delay > 0, false) THEN 0 ELSE 1 END)::DOUBLE
          / count(*)) * 100 AS pct
  FROM {_over_decoded('leg')} WHERE flight_date IS NOT NULL GROUP BY 1)
"""
