"""Flight reports over the on-time performance table.

Each report is a DataFrame -> DataFrame function over ``flights`` and a ``run_*``
entry point taking ``(spark, data_dir, output=None)``. Codes are compared exactly as
stored; blank codes (empty or only white space) are skipped where a report says so.

Plan shape: every report is one Parquet scan reading only the columns it needs,
a partial (map-side) aggregation, one shuffle on the grouping keys, and - for
rankings - a per-group ``row_number`` limited to k rows before its shuffle. The hub
airport that carries a tenth of all rows is pre-aggregated in every task, so it
never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cairn.functions.codes import present
from cairn.functions.flights import day_part, in_year, iso_weekday
from cairn.functions.numbers import pct, truncate_to_long
from cairn.functions.policies import POLICIES, flag_or_null, rule
from cairn.operators.aggregates import conditional_rate, endpoint_counts
from cairn.operators.positions import with_positions
from cairn.operators.ranking import ranked_list, top_k, top_k_per_group
from cairn.sources.keyed import KeyedTable
from cairn.sources.kvtext import write_kv_text
from cairn.sources.tables import read_flights

# ----------------------------------------------------------------------------------
# Popularity
# ----------------------------------------------------------------------------------


def airport_popularity(flights: DataFrame) -> DataFrame:
    """(airport, n): departures plus arrivals per airport, blank codes skipped."""
    return endpoint_counts(flights, ["origin", "dest"], "airport", "n")


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """(rank, airport, n): the k busiest airports, by n descending then airport."""
    counts = airport_popularity(flights)
    return top_k(counts, [F.desc("n"), F.asc("airport")], k).select("rank", "airport", "n")


def popularity_distribution(flights: DataFrame) -> DataFrame:
    """(airport, n, rank, log_rank, log_n): the table behind a rank-popularity plot.

    Ranks come from per-partition counts of the range-partitioned airport counts, so
    no single task ranks the whole set, however many distinct codes there are.
    """
    counts = airport_popularity(flights)
    ranked = with_positions(counts, F.desc("n"), "pos", F.asc("airport"))
    return ranked.select(
        "airport", "n", (F.col("pos") + 1).cast("int").alias("rank"),
    ).select(
        "airport", "n", "rank",
        F.log10(F.col("rank").cast("double")).alias("log_rank"),
        F.log10(F.col("n").cast("double")).alias("log_n"),
    )


# ----------------------------------------------------------------------------------
# Punctuality rates
# ----------------------------------------------------------------------------------


def airline_on_time(flights: DataFrame, policy: str = "arrival_batch") -> DataFrame:
    """(airline_id, flights, on_time, pct) per airline with a non-blank id."""
    r = rule(policy)
    return conditional_rate(flights.where(present("airline_id")), ["airline_id"], r.flag, r.counted)


def top_airlines(flights: DataFrame, k: int = 10, policy: str = "arrival_batch") -> DataFrame:
    """(rank, airline_id, pct, flights): the k most punctual airlines."""
    rates = airline_on_time(flights, policy)
    return top_k(rates, [F.desc("pct"), F.asc("airline_id")], k).select("rank", "airline_id", "pct", "flights")


def carrier_on_time(flights: DataFrame, policy: str = "carrier_batch") -> DataFrame:
    """(origin, carrier, flights, on_time, pct) per carrier at each origin airport."""
    r = rule(policy)
    return conditional_rate(flights.where(present("origin")), ["origin", "carrier"], r.flag, r.counted)


def airport_carrier_rankings(flights: DataFrame, k: int = 10, policy: str = "carrier_batch") -> DataFrame:
    """(origin, rank, carrier, pct): the k best carriers at every origin."""
    rates = carrier_on_time(flights, policy)
    ranked = top_k_per_group(rates, ["origin"], [F.desc("pct"), F.asc("carrier")], k)
    return ranked.select("origin", "rank", "carrier", "pct")


def route_on_time(flights: DataFrame, policy: str = "departure_batch") -> DataFrame:
    """(origin, dest, flights, on_time, pct) per route."""
    r = rule(policy)
    routes = flights.where(present("origin") & present("dest"))
    return conditional_rate(routes, ["origin", "dest"], r.flag, r.counted)


def airport_destination_rankings(flights: DataFrame, k: int = 10, policy: str = "departure_batch") -> DataFrame:
    """(origin, rank, dest, pct): the k most punctual destinations from every origin."""
    rates = route_on_time(flights, policy)
    ranked = top_k_per_group(rates, ["origin"], [F.desc("pct"), F.asc("dest")], k)
    return ranked.select("origin", "rank", "dest", "pct")


def top_carriers_per_route(flights: DataFrame, k: int = 10, policy: str = "arrival_batch") -> DataFrame:
    """(origin, dest, rank, carrier, pct): the k most punctual carriers on every route."""
    r = rule(policy)
    routes = flights.where(present("origin") & present("dest"))
    rates = conditional_rate(routes, ["origin", "dest", "carrier"], r.flag, r.counted)
    ranked = top_k_per_group(rates, ["origin", "dest"], [F.desc("pct"), F.asc("carrier")], k)
    return ranked.select("origin", "dest", "rank", "carrier", "pct")


def weekday_on_time(flights: DataFrame, policy: str = "arrival_batch") -> DataFrame:
    """(weekday, flights, pct, rank): ISO weekdays ranked by punctuality, ties sharing a rank.

    The rank window runs over at most seven aggregated rows.
    """
    r = rule(policy)
    rates = conditional_rate(flights.withColumn("weekday", iso_weekday("flight_date")), ["weekday"], r.flag, r.counted)
    return rates.select(
        "weekday", "flights", "pct", F.rank().over(Window.orderBy(F.desc("pct"))).cast("int").alias("rank")
    )


def on_time_flags(flights: DataFrame) -> DataFrame:
    """Every flight with its six on-time flags: 1 on time, 0 late, NULL not counted."""
    return flights.select(
        "origin", "dest", "carrier", "airline_id", "flight_date",
        *[flag_or_null(p).alias(p) for p in POLICIES],
    )


def on_time_policy_matrix(flights: DataFrame) -> DataFrame:
    """Per airline, the on-time percentage under each of the six policies side by side.

    One aggregation pass computes all twelve sums and counts.
    """
    flagged = flights.where(present("airline_id")).select(
        "airline_id", *[flag_or_null(p).alias(p) for p in POLICIES]
    )
    aggs = []
    for p in POLICIES:
        aggs += [F.sum(p).alias(f"{p}__hits"), F.count(p).alias(f"{p}__n")]
    return flagged.groupBy("airline_id").agg(*aggs).select(
        "airline_id", *[pct(f"{p}__hits", f"{p}__n").alias(p) for p in POLICIES]
    )


# ----------------------------------------------------------------------------------
# Delays
# ----------------------------------------------------------------------------------


def _route_delays(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("arr_delay").isNotNull() & present("origin") & present("dest")).select(
        "origin", "dest", truncate_to_long("arr_delay").alias("d")
    )


def route_mean_lateness(flights: DataFrame) -> DataFrame:
    """(origin, dest, mean): floored mean of the positive truncated arrival delays, 0 if none."""
    positive = F.when(F.col("d") > 0, F.col("d"))
    return (
        _route_delays(flights)
        .groupBy("origin", "dest")
        .agg(F.sum(positive).alias("s"), F.count(positive).alias("c"))
        .select("origin", "dest", F.coalesce(F.floor(F.try_divide("s", "c")), F.lit(0)).cast("long").alias("mean"))
    )


def route_mean_delay(flights: DataFrame) -> DataFrame:
    """(origin, dest, n, mean): mean of all truncated arrival delays, truncated toward zero."""
    return (
        _route_delays(flights)
        .groupBy("origin", "dest")
        .agg(F.count("d").alias("n"), F.sum("d").alias("s"))
        .select("origin", "dest", "n", F.expr("s div n").alias("mean"))
    )


def route_scorecard(flights: DataFrame) -> DataFrame:
    """One row per route: volume, departure punctuality, mean delay, mean lateness, best carrier.

    Volume, punctuality and both delay means come from a single aggregation on
    (origin, dest); the best carrier is an arg-max over the per-carrier rates, so
    no window is needed. The two results join on the route key.
    """
    routes = flights.where(present("origin") & present("dest"))
    dep = rule("departure_batch")
    arr = rule("arrival_batch")
    d = F.when(F.col("arr_delay").isNotNull(), truncate_to_long("arr_delay"))
    pos = F.when(d > 0, d)
    per_route = routes.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(dep.flag).alias("dep_hits"),
        F.sum(d).alias("d_sum"),
        F.count(d).alias("d_n"),
        F.sum(pos).alias("p_sum"),
        F.count(pos).alias("p_n"),
    )
    per_carrier = (
        routes.groupBy("origin", "dest", "carrier")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(arr.flag).alias("hits"))
        .withColumn("pct", pct("hits", "n"))
    )
    # Least (-pct, carrier) is the highest rate, ties to the smallest carrier code.
    best = per_carrier.groupBy("origin", "dest").agg(
        F.min(F.struct((-F.col("pct")).alias("neg_pct"), F.col("carrier"))).alias("b")
    )
    return per_route.join(best, ["origin", "dest"], "left").select(
        "origin",
        "dest",
        "flights",
        pct("dep_hits", "flights").alias("dep_pct"),
        F.when(F.col("d_n") > 0, F.expr("d_sum div d_n")).alias("mean_delay"),
        F.when(F.col("d_n") > 0, F.coalesce(F.floor(F.try_divide("p_sum", "p_n")), F.lit(0)).cast("long")).alias(
            "mean_lateness"
        ),
        F.col("b.carrier").alias("best_carrier"),
    )


# ----------------------------------------------------------------------------------
# Filters and labels
# ----------------------------------------------------------------------------------


def usable_flights(flights: DataFrame, required: str = "arr_delay") -> DataFrame:
    """Flights that flew (cancelled = 0; NULL drops) and carry the ``required`` measure."""
    return flights.where(F.coalesce(F.col("cancelled") == 0.0, F.lit(False)) & F.col(required).isNotNull())


def day_parts(flights: DataFrame, year: int | None = 2008) -> DataFrame:
    """Departures labelled AM/PM, optionally restricted to one calendar year."""
    src = flights if year is None else flights.where(in_year("flight_date", year))
    return src.select("origin", "dest", "flight_date", "flight_num", "dep_time", day_part("dep_time").alias("day_part"))


# ----------------------------------------------------------------------------------
# Airport serving table
# ----------------------------------------------------------------------------------


def carrier_lists(rankings: DataFrame) -> DataFrame:
    """(code, top_carriers): each origin's ranked carriers as one ordered list (at most k)."""
    return ranked_list(rankings, ["origin"], "rank", "carrier", "top_carriers").withColumnRenamed("origin", "code")


def destination_lists(rankings: DataFrame) -> DataFrame:
    """(code, top_dest): each origin's ranked destinations as one ordered list (at most k)."""
    return ranked_list(rankings, ["origin"], "rank", "dest", "top_dest").withColumnRenamed("origin", "code")


def popularity_column(flights: DataFrame) -> DataFrame:
    return airport_popularity(flights).select(F.col("airport").alias("code"), F.col("n").alias("popularity"))


def airport_profile(flights: DataFrame) -> DataFrame:
    """(code, popularity, top_carriers, top_dest): the airport serving row, as a pure plan."""
    pop = popularity_column(flights)
    car = carrier_lists(airport_carrier_rankings(flights))
    dst = destination_lists(airport_destination_rankings(flights))
    return pop.join(car, "code", "full_outer").join(dst, "code", "full_outer").select(
        "code", "popularity", "top_carriers", "top_dest"
    )


AIRPORT_KEYS = ["code"]


def publish_airport_columns(spark: SparkSession, table_path: str, columns: DataFrame) -> DataFrame:
    """Write some columns of the airport table keyed by code; other columns stay as they are."""
    return KeyedTable(spark, table_path, AIRPORT_KEYS).update_columns(columns)


# ----------------------------------------------------------------------------------
# Entry points: (spark, data_dir, output=None) -> DataFrame
# ----------------------------------------------------------------------------------

KV_AIRPORT_SCHEMA = StructType([StructField("airport", StringType()), StructField("n", LongType())])


def _flights(spark, data_dir, columns):
    return read_flights(spark, data_dir, columns)


def run_airport_popularity(spark, data_dir, output=None):
    return airport_popularity(_flights(spark, data_dir, ["origin", "dest"]))


def run_top_airports(spark, data_dir, output=None, k=10):
    """Top airports; with ``output``, also writes ``airport<TAB>n`` lines in rank order."""
    result = top_airports(_flights(spark, data_dir, ["origin", "dest"]), k)
    if output:
        write_kv_text(result.orderBy("rank"), output, "airport", "n", single_file=True)
    return result


def run_top_airlines(spark, data_dir, output=None, k=10):
    cols = ["airline_id", "arr_delay", "cancelled"]
    result = top_airlines(_flights(spark, data_dir, cols), k)
    if output:
        write_kv_text(result.orderBy("rank"), output, "airline_id", "pct", single_file=True)
    return result


def run_airline_on_time(spark, data_dir, output=None):
    return airline_on_time(_flights(spark, data_dir, ["airline_id", "arr_delay", "cancelled"]))


def run_carrier_on_time(spark, data_dir, output=None):
    return carrier_on_time(_flights(spark, data_dir, ["origin", "carrier", "carrier_delay", "cancelled"]))


def run_route_on_time(spark, data_dir, output=None):
    return route_on_time(_flights(spark, data_dir, ["origin", "dest", "dep_delay_minutes"]))


def run_airport_carrier_rankings(spark, data_dir, output=None, k=10):
    """Carrier rankings; with ``output`` (an airport table folder) also upserts top_carriers."""
    ranked = airport_carrier_rankings(_flights(spark, data_dir, ["origin", "carrier", "carrier_delay", "cancelled"]), k)
    if output:
        publish_airport_columns(spark, output, carrier_lists(ranked))
    return ranked


def run_airport_destination_rankings(spark, data_dir, output=None, k=10):
    """Destination rankings; with ``output`` (an airport table folder) also upserts top_dest."""
    ranked = airport_destination_rankings(_flights(spark, data_dir, ["origin", "dest", "dep_delay_minutes"]), k)
    if output:
        publish_airport_columns(spark, output, destination_lists(ranked))
    return ranked


def run_route_mean_lateness(spark, data_dir, output=None):
    """Mean lateness per route; with ``output``, upserted into a table keyed by route."""
    result = route_mean_lateness(_flights(spark, data_dir, ["origin", "dest", "arr_delay"]))
    if output:
        return KeyedTable(spark, output, ["origin", "dest"]).upsert(result)
    return result


def run_route_mean_delay(spark, data_dir, output=None):
    return route_mean_delay(_flights(spark, data_dir, ["origin", "dest", "arr_delay"]))


def run_popularity_distribution(spark, data_dir, output=None):
    """Rank-popularity table; with ``output``, upserted into a table keyed by airport."""
    result = popularity_distribution(_flights(spark, data_dir, ["origin", "dest"]))
    if output:
        return KeyedTable(spark, output, ["airport"]).upsert(result)
    return result


def run_airport_profile(spark, data_dir, output=None):
    """The airport serving table, filled by three writers that each own their columns.

    Without ``output`` the combined row is computed as one plan; with ``output`` the
    popularity, carrier and destination writers each update their own columns of
    the keyed table in turn.
    """
    flights = _flights(spark, data_dir, ["origin", "dest", "carrier", "carrier_delay", "cancelled", "dep_delay_minutes"])
    if not output:
        return airport_profile(flights)
    publish_airport_columns(spark, output, popularity_column(flights))
    publish_airport_columns(spark, output, carrier_lists(airport_carrier_rankings(flights)))
    return publish_airport_columns(spark, output, destination_lists(airport_destination_rankings(flights)))


def run_usable_flights(spark, data_dir, output=None):
    return usable_flights(_flights(spark, data_dir, None))


def run_on_time_flags(spark, data_dir, output=None):
    return on_time_flags(_flights(spark, data_dir, None))


def run_day_parts(spark, data_dir, output=None, year=2008):
    return day_parts(_flights(spark, data_dir, ["origin", "dest", "flight_date", "flight_num", "dep_time"]), year)


def run_top_carriers_per_route(spark, data_dir, output=None, k=10):
    cols = ["origin", "dest", "carrier", "arr_delay", "cancelled"]
    return top_carriers_per_route(_flights(spark, data_dir, cols), k)


def run_weekday_on_time(spark, data_dir, output=None):
    return weekday_on_time(_flights(spark, data_dir, ["flight_date", "arr_delay", "cancelled"]))


def run_on_time_policy_matrix(spark, data_dir, output=None):
    return on_time_policy_matrix(_flights(spark, data_dir, None))


def run_route_scorecard(spark, data_dir, output=None):
    cols = ["origin", "dest", "carrier", "dep_delay_minutes", "arr_delay", "cancelled"]
    return route_scorecard(_flights(spark, data_dir, cols))


# ----------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over a view named ``flights``; used by the tests.
# ----------------------------------------------------------------------------------

_BLANK = "regexp_matches({c}, '^\\s*$')"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {_BLANK.format(c=c)})"


AIRPORT_POPULARITY_SQL = f"""
SELECT airport, count(*)::BIGINT AS n
FROM (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights)
WHERE {_present('airport')}
GROUP BY airport
"""

TOP_AIRPORTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, airport))::INT AS rank, airport, n
FROM ({AIRPORT_POPULARITY_SQL}) ORDER BY n DESC, airport LIMIT 10
"""

_ARRIVAL_BATCH_FLAG = "CASE WHEN coalesce(cancelled = 1.0, false) OR coalesce(arr_delay > 0, false) THEN 0 ELSE 1 END"

AIRLINE_ON_TIME_SQL = f"""
SELECT airline_id, count(*)::BIGINT AS flights, sum({_ARRIVAL_BATCH_FLAG})::BIGINT AS on_time,
       (sum({_ARRIVAL_BATCH_FLAG})::DOUBLE / count(*)) * 100 AS pct
FROM flights WHERE {_present('airline_id')} GROUP BY airline_id
"""

TOP_AIRLINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY pct DESC, airline_id))::INT AS rank, airline_id, pct, flights
FROM ({AIRLINE_ON_TIME_SQL}) ORDER BY pct DESC, airline_id LIMIT 10
"""

CARRIER_ON_TIME_SQL = f"""
SELECT origin, carrier, count(*)::BIGINT AS flights,
       sum(CASE WHEN coalesce(carrier_delay > 0, false) THEN 0 ELSE 1 END)::BIGINT AS on_time,
       (sum(CASE WHEN coalesce(carrier_delay > 0, false) THEN 0 ELSE 1 END)::DOUBLE / count(*)) * 100 AS pct
FROM flights WHERE cancelled = 0.0 AND {_present('origin')} GROUP BY origin, carrier
"""

AIRPORT_CARRIER_RANKINGS_SQL = f"""
SELECT origin, rank, carrier, pct FROM (
  SELECT origin, carrier, pct,
         (row_number() OVER (PARTITION BY origin ORDER BY pct DESC, carrier))::INT AS rank
  FROM ({CARRIER_ON_TIME_SQL})) WHERE rank <= 10
"""

ROUTE_ON_TIME_SQL = f"""
SELECT origin, dest, count(*)::BIGINT AS flights,
       sum(CASE WHEN coalesce(dep_delay_minutes <= 0, false) THEN 1 ELSE 0 END)::BIGINT AS on_time,
       (sum(CASE WHEN coalesce(dep_delay_minutes <= 0, false) THEN 1 ELSE 0 END)::DOUBLE / count(*)) * 100 AS pct
FROM flights WHERE {_present('origin')} AND {_present('dest')} GROUP BY origin, dest
"""

AIRPORT_DESTINATION_RANKINGS_SQL = f"""
SELECT origin, rank, dest, pct FROM (
  SELECT origin, dest, pct,
         (row_number() OVER (PARTITION BY origin ORDER BY pct DESC, dest))::INT AS rank
  FROM ({ROUTE_ON_TIME_SQL})) WHERE rank <= 10
"""

_ROUTE_D = f"""SELECT origin, dest, trunc(arr_delay)::BIGINT AS d FROM flights
WHERE arr_delay IS NOT NULL AND {_present('origin')} AND {_present('dest')}"""

ROUTE_MEAN_LATENESS_SQL = f"""
SELECT origin, dest,
       coalesce(floor(sum(CASE WHEN d > 0 THEN d END)::DOUBLE / nullif(count(CASE WHEN d > 0 THEN d END), 0)), 0)::BIGINT AS mean
FROM ({_ROUTE_D}) GROUP BY origin, dest
"""

ROUTE_MEAN_DELAY_SQL = f"""
SELECT origin, dest, count(d)::BIGINT AS n, (sum(d)::BIGINT // count(d))::BIGINT AS mean
FROM ({_ROUTE_D}) GROUP BY origin, dest
"""

POPULARITY_DISTRIBUTION_SQL = f"""
SELECT airport, n, rank, log10(rank) AS log_rank, log10(n) AS log_n FROM (
  SELECT airport, n, (row_number() OVER (ORDER BY n DESC, airport))::INT AS rank
  FROM ({AIRPORT_POPULARITY_SQL}))
"""

USABLE_FLIGHTS_SQL = "SELECT * FROM flights WHERE cancelled = 0.0 AND arr_delay IS NOT NULL"

ON_TIME_FLAGS_SQL = f"""
SELECT origin, dest, carrier, airline_id, flight_date,
  ({_ARRIVAL_BATCH_FLAG})::INT AS arrival_batch,
  (CASE WHEN coalesce(cancelled = 0.0, false) AND {_present('airline_id')}
        THEN CASE WHEN coalesce(arr_delay <= 0, false) THEN 1 ELSE 0 END END)::INT AS arrival_stream,
  (CASE WHEN coalesce(cancelled = 0.0, false)
        THEN CASE WHEN coalesce(carrier_delay > 0, false) THEN 0 ELSE 1 END END)::INT AS carrier_batch,
  (CASE WHEN coalesce(cancelled = 0.0, false) AND carrier_delay IS NOT NULL
        THEN CASE WHEN carrier_delay <= 0 THEN 1 ELSE 0 END END)::INT AS carrier_stream,
  (CASE WHEN coalesce(dep_delay_minutes <= 0, false) THEN 1 ELSE 0 END)::INT AS departure_batch,
  (CASE WHEN dep_delay_minutes IS NOT NULL THEN CASE WHEN dep_delay_minutes <= 0 THEN 1 ELSE 0 END END)::INT
      AS departure_stream
FROM flights
"""

DAY_PARTS_SQL = """
SELECT origin, dest, flight_date, flight_num, dep_time,
       CASE WHEN dep_time < 1200 THEN 'AM' WHEN dep_time >= 1200 THEN 'PM' END AS day_part
FROM flights WHERE flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
"""

TOP_CARRIERS_PER_ROUTE_SQL = f"""
SELECT origin, dest, rank, carrier, pct FROM (
  SELECT origin, dest, carrier, pct,
         (row_number() OVER (PARTITION BY origin, dest ORDER BY pct DESC, carrier))::INT AS rank
  FROM (SELECT origin, dest, carrier, (sum({_ARRIVAL_BATCH_FLAG})::DOUBLE / count(*)) * 100 AS pct
        FROM flights WHERE {_present('origin')} AND {_present('dest')} GROUP BY origin, dest, carrier))
WHERE rank <= 10
"""

WEEKDAY_ON_TIME_SQL = f"""
SELECT weekday, flights, pct, (rank() OVER (ORDER BY pct DESC))::INT AS rank FROM (
  SELECT isodow(flight_date)::INT AS weekday, count(*)::BIGINT AS flights,
         (sum({_ARRIVAL_BATCH_FLAG})::DOUBLE / count(*)) * 100 AS pct
  FROM flights GROUP BY 1)
"""

ON_TIME_POLICY_MATRIX_SQL = f"""
SELECT airline_id,
  {", ".join(f"(sum({p})::DOUBLE / nullif(count({p}), 0)) * 100 AS {p}" for p in POLICIES)}
FROM ({ON_TIME_FLAGS_SQL}) WHERE {_present('airline_id')} GROUP BY airline_id
"""

ROUTE_SCORECARD_SQL = f"""
WITH ot AS ({ROUTE_ON_TIME_SQL}),
     md AS ({ROUTE_MEAN_DELAY_SQL}),
     ml AS ({ROUTE_MEAN_LATENESS_SQL}),
     bc AS (SELECT origin, dest, carrier FROM ({TOP_CARRIERS_PER_ROUTE_SQL}) WHERE rank = 1)
SELECT ot.origin, ot.dest, ot.flights, ot.pct AS dep_pct, md.mean AS mean_delay, ml.mean AS mean_lateness,
       bc.carrier AS best_carrier
FROM ot LEFT JOIN md USING (origin, dest) LEFT JOIN ml USING (origin, dest) LEFT JOIN bc USING (origin, dest)
"""

AIRPORT_PROFILE_SQL = f"""
WITH pop AS (SELECT airport AS code, n AS popularity FROM ({AIRPORT_POPULARITY_SQL})),
     car AS (SELECT origin AS code, list(carrier ORDER BY rank) AS top_carriers
             FROM ({AIRPORT_CARRIER_RANKINGS_SQL}) GROUP BY origin),
     dst AS (SELECT origin AS code, list(dest ORDER BY rank) AS top_dest
             FROM ({AIRPORT_DESTINATION_RANKINGS_SQL}) GROUP BY origin)
SELECT code, popularity, top_carriers, top_dest
FROM pop FULL OUTER JOIN car USING (code) FULL OUTER JOIN dst USING (code)
"""
