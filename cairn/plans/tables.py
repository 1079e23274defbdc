"""Jobs that maintain keyed serving tables and result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.codes import present
from cairn.plans.flights import KV_AIRPORT_SCHEMA, airport_destination_rankings, airport_popularity, destination_lists
from cairn.session import scratch_path
from cairn.sources.keyed import KeyedTable
from cairn.sources.kvtext import read_kv_text, write_kv_text
from cairn.sources.tables import read_flights

ROUTE_KEY = ["origin", "dest"]
LATEST_ORDER = ["flight_date", "dep_time", "flight_num"]


def route_updates(flights: DataFrame) -> DataFrame:
    """(origin, dest, flight_date, dep_time, flight_num) of every flight with both codes."""
    return flights.where(present("origin") & present("dest")).select("origin", "dest", *LATEST_ORDER)


def apply_batch(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Apply one day's batch: per route the latest departure (NULL time lowest) wins."""
    return table.upsert(batch, order=["dep_time", "flight_num"])


def apply_daily_batches(table: KeyedTable, updates: DataFrame, truncate: bool = False) -> DataFrame:
    """Apply the batches of all dates in ascending date order, as one upsert.

    Applying day batches one after another leaves, per key, the row of the latest
    date's batch - the greatest (flight_date, dep_time, flight_num). That is
    computed directly with one arg-max aggregation and one table rewrite instead
    of one rewrite per day.
    """
    if truncate:
        table.truncate(updates.schema)
    return table.upsert(updates, order=LATEST_ORDER)


def run_keyed_upsert(spark: SparkSession, data_dir: str, output: str | None = None, truncate: bool = True):
    table = KeyedTable(spark, output or scratch_path(spark, "route-latest"), ROUTE_KEY)
    return apply_daily_batches(table, route_updates(read_flights(spark, data_dir)), truncate)


def run_column_upsert(spark: SparkSession, data_dir: str, output: str | None = None):
    """Start an airport table (code, popularity, top_dest NULL), then write top_dest lists into it."""
    flights = read_flights(spark, data_dir, ["origin", "dest", "dep_delay_minutes"])
    table = KeyedTable(spark, output or scratch_path(spark, "airport"), ["code"])
    start = airport_popularity(flights).select(
        F.col("airport").alias("code"), F.col("n").alias("popularity"), F.lit(None).cast("array<string>").alias("top_dest")
    )
    table.replace(start)
    return table.update_columns(destination_lists(airport_destination_rankings(flights)))


def run_result_file_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None):
    """Write airport popularity as key<TAB>value text and read it back with a fixed schema."""
    path = output or scratch_path(spark, "popularity-text")
    write_kv_text(airport_popularity(read_flights(spark, data_dir, ["origin", "dest"])), path, "airport", "n")
    return read_kv_text(spark, path, KV_AIRPORT_SCHEMA)


KEYED_UPSERT_SQL = """
SELECT origin, dest, flight_date, dep_time, flight_num FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest
                               ORDER BY flight_date DESC, dep_time DESC NULLS LAST, flight_num DESC) AS rn
  FROM flights WHERE NOT regexp_matches(origin, '^\\s*$') AND NOT regexp_matches(dest, '^\\s*$'))
WHERE rn = 1
"""

COLUMN_UPSERT_SQL = """
WITH pop AS (SELECT airport AS code, count(*)::BIGINT AS popularity FROM (
               SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights)
             WHERE NOT regexp_matches(airport, '^\\s*$') GROUP BY airport),
     rates AS (SELECT origin, dest,
                      (sum(CASE WHEN coalesce(dep_delay_minutes <= 0, false) THEN 1 ELSE 0 END)::DOUBLE / count(*)) * 100 AS pct
               FROM flights WHERE NOT regexp_matches(origin, '^\\s*$') AND NOT regexp_matches(dest, '^\\s*$')
               GROUP BY origin, dest),
     ranked AS (SELECT origin, dest, row_number() OVER (PARTITION BY origin ORDER BY pct DESC, dest) AS rank FROM rates),
     lists AS (SELECT origin AS code, list(dest ORDER BY rank) AS top_dest FROM ranked WHERE rank <= 10 GROUP BY origin)
SELECT code, popularity, top_dest FROM pop FULL OUTER JOIN lists USING (code)
"""
