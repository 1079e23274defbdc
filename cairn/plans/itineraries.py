"""Best legs and two-leg itineraries X -> Y -> Z.

A trip pairs the best morning leg X -> Y on day d with the best afternoon leg
Y -> Z on day d + gap. Both legs are first reduced to one best flight per
(origin, dest, flight_date, day_part) - an arg-min with a partial aggregation -
which bounds the join fan-out at a hub to (routes into Y) x (routes out of Y) per
day. The pairing itself is an equi-join on (Y, date): the AM side's
``date_add(flight_date, gap)`` is a join key, never a range or nested-loop
condition, so it plans as a sort-merge (or broadcast) hash join and AQE can split a
skewed hub-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.flights import day_part, in_year, usable_leg
from cairn.operators.aggregates import arg_min
from cairn.session import scratch_path
from cairn.sources.keyed import KeyedTable, lookup
from cairn.sources.tables import read_flights

LEG_COLUMNS = ["origin", "dest", "flight_date", "flight_num", "dep_time", "arr_delay", "cancelled"]
LEG_KEY = ["origin", "dest", "flight_date", "day_part"]
BEST_LEG_COLUMNS = ["origin", "dest", "flight_date", "day_part", "dep_time", "flight_num", "arr_delay"]
TRIP_KEY = ["x", "y", "z", "x_dep_date"]
TRIP_COLUMNS = ["x", "y", "z", "x_dep_date", "x_dep_time", "y_dep_date", "y_dep_time", "xy_flight", "yz_flight"]
# Keyed tables of stored legs: morning legs by where they land, afternoon legs by where they leave.
AM_LEG_KEY = ["dest", "flight_date", "origin"]
PM_LEG_KEY = ["origin", "flight_date", "dest"]


def distinct_legs(flights: DataFrame) -> DataFrame:
    """Each distinct leg record (the seven leg columns; NULL equals NULL) exactly once.

    Few records are repeated, so they are dealt out before they are compared: a task then remembers those of
    its share only, not all records of a large input split.
    """
    return flights.select(*LEG_COLUMNS).repartition(*LEG_COLUMNS[:5]).distinct()


def best_legs(flights: DataFrame) -> DataFrame:
    """The usable flight with the least (arr_delay, dep_time, flight_num) per route, date and half-day.

    Repeated records cannot change a minimum, so no distinct step is needed here.
    """
    usable = flights.where(usable_leg()).select(
        "origin", "dest", "flight_date", day_part("dep_time").alias("day_part"), "arr_delay", "dep_time", "flight_num"
    )
    return arg_min(usable, LEG_KEY, ["arr_delay", "dep_time", "flight_num"]).select(*BEST_LEG_COLUMNS)


def _distinct_ci(a, b):
    return F.lower(a) != F.lower(b)


def pair_legs(am: DataFrame, pm: DataFrame, gap_days: int = 2, round_trips: bool = False) -> DataFrame:
    """Join morning legs X->Y on d to afternoon legs Y->Z on d + gap_days."""
    a = am.select(
        F.col("origin").alias("x"), F.col("dest").alias("y"), F.col("flight_date").alias("x_dep_date"),
        F.col("dep_time").alias("x_dep_time"), F.col("flight_num").alias("xy_flight"),
        F.date_add("flight_date", gap_days).alias("_meet"),
    )
    p = pm.select(
        F.col("origin").alias("_y"), F.col("dest").alias("z"), F.col("flight_date").alias("y_dep_date"),
        F.col("dep_time").alias("y_dep_time"), F.col("flight_num").alias("yz_flight"),
    )
    cond = (a["y"] == p["_y"]) & (a["_meet"] == p["y_dep_date"])
    trips = a.join(p, cond, "inner")
    if not round_trips:
        trips = trips.where(
            _distinct_ci(F.col("x"), F.col("y")) & _distinct_ci(F.col("y"), F.col("z")) & _distinct_ci(F.col("x"), F.col("z"))
        )
    return trips.select(*TRIP_COLUMNS)


def two_leg_itineraries(
    flights: DataFrame, gap_days: int = 2, year: int | None = 2008, round_trips: bool = False
) -> DataFrame:
    """Best two-leg trips: best AM leg X->Y on d (d in ``year``), best PM leg Y->Z on d + gap."""
    legs = best_legs(distinct_legs(flights))
    return pair_legs(*halves(legs, gap_days, year), gap_days, round_trips)


def halves(legs: DataFrame, gap_days: int, year: int | None) -> tuple[DataFrame, DataFrame]:
    """Morning legs of ``year`` and the afternoon legs that can follow them; all legs if it is None."""
    am, pm = legs.where(F.col("day_part") == "AM"), legs.where(F.col("day_part") == "PM")
    if year is None:
        return am, pm
    return am.where(in_year("flight_date", year)), pm.where(in_year("flight_date", year, gap_days))


def write_routed_legs(legs: DataFrame, path: str) -> None:
    """Store legs in folders by day part and date.

    Within a folder, morning legs are clustered by destination and afternoon legs by
    origin, so a partner lookup for one airport and date reads one folder and the
    Parquet row-group statistics skip most of it.
    """
    clustered = legs.withColumn(
        "_airport", F.when(F.col("day_part") == "AM", F.col("dest")).otherwise(F.col("origin"))
    )
    (
        clustered.repartition("day_part", "flight_date")
        .sortWithinPartitions("day_part", "flight_date", "_airport")
        .drop("_airport")
        .write.mode("errorifexists")
        .partitionBy("day_part", "flight_date")
        .parquet(path)
    )


def read_routed_legs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BEST_LEG_COLUMNS)


# ----------------------------------------------------------------------------------
# Entry points
# ----------------------------------------------------------------------------------


def _legs_input(spark, data_dir):
    return read_flights(spark, data_dir, LEG_COLUMNS)


def run_best_legs(spark, data_dir, output=None):
    return best_legs(_legs_input(spark, data_dir))


def run_distinct_legs(spark, data_dir, output=None):
    return distinct_legs(_legs_input(spark, data_dir))


def run_two_leg_itineraries(spark, data_dir, output=None, gap_days=2, year=2008, round_trips=False):
    """Trips; with ``output``, also stores the routed legs and a trips table keyed by (x, y, z, x_dep_date)."""
    flights = _legs_input(spark, data_dir)
    if not output:
        return two_leg_itineraries(flights, gap_days, year, round_trips)
    legs = best_legs(distinct_legs(flights))
    write_routed_legs(legs, f"{output}/legs")
    stored = read_routed_legs(spark, f"{output}/legs")
    trips = pair_legs(*halves(stored, gap_days, year), gap_days, round_trips)
    return KeyedTable(spark, f"{output}/trips", TRIP_KEY).upsert(trips)


def run_routed_leg_store(spark, data_dir, output=None):
    """Write best legs partitioned by day part and date under ``output`` and read them all back."""
    path = output or scratch_path(spark, "routed-legs")
    write_routed_legs(best_legs(_legs_input(spark, data_dir)), path)
    return read_routed_legs(spark, path)


def run_keyed_lookup(spark, data_dir, keys: DataFrame):
    """Best legs whose (origin, flight_date) - a prefix-style key - is listed in ``keys``."""
    return lookup(best_legs(_legs_input(spark, data_dir)), keys)


# ----------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over a view named ``flights``.
# ----------------------------------------------------------------------------------

BEST_LEGS_SQL = """
SELECT origin, dest, flight_date, day_part, dep_time, flight_num, arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date, day_part
                               ORDER BY arr_delay, dep_time, flight_num) AS rn
  FROM (SELECT origin, dest, flight_date, CASE WHEN dep_time < 1200 THEN 'AM' ELSE 'PM' END AS day_part,
               dep_time, flight_num, arr_delay
        FROM flights
        WHERE cancelled = 0.0 AND arr_delay IS NOT NULL AND dep_time IS NOT NULL
          AND NOT regexp_matches(origin, '^\\s*$') AND NOT regexp_matches(dest, '^\\s*$')))
WHERE rn = 1
"""

DISTINCT_LEGS_SQL = """
SELECT DISTINCT origin, dest, flight_date, flight_num, dep_time, arr_delay, cancelled FROM flights
"""

TWO_LEG_ITINERARIES_SQL = f"""
WITH legs AS ({BEST_LEGS_SQL})
SELECT a.origin AS x, a.dest AS y, p.dest AS z, a.flight_date AS x_dep_date, a.dep_time AS x_dep_time,
       p.flight_date AS y_dep_date, p.dep_time AS y_dep_time, a.flight_num AS xy_flight, p.flight_num AS yz_flight
FROM legs a JOIN legs p ON a.dest = p.origin AND p.flight_date = a.flight_date + 2
WHERE a.day_part = 'AM' AND p.day_part = 'PM'
  AND a.flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
  AND lower(a.origin) <> lower(a.dest) AND lower(a.dest) <> lower(p.dest) AND lower(a.origin) <> lower(p.dest)
"""

ROUTED_LEG_STORE_SQL = BEST_LEGS_SQL
