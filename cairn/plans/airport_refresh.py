"""The airport table kept current from monthly archives, without reading unchanged months again.

Each load of the flight store is summed up once, by month, as counts for airports, carriers and routes. The airport
table is worked out from the counts of the present months, which are few beside the flights::

    <airports>/counts/load=0000000001/month=2008-06/part-*.parquet
    <airports>/profile/...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.codes import present
from cairn.functions.numbers import pct
from cairn.functions.policies import flag_or_null
from cairn.operators.ranking import ranked_list, top_k_per_group
from cairn.plans.flights import AIRPORT_KEYS
from cairn.sources import fs
from cairn.sources.flight_store import load_delivery, month_folders
from cairn.sources.keyed import KeyedTable
from cairn.sources.records import FIELD_TYPES
from cairn.sources.tables import FLIGHT_COLUMNS

COUNTS = "kind string, code string, partner string, flights long, on_time long"


def monthly_counts(flights: DataFrame) -> DataFrame:
    """(month, kind, code, partner, flights, on_time) of `flights` with a month: counts that add up over months.

    kind is 'endpoint' for departures plus arrivals of an airport, 'carrier' for its carriers and 'dest' for its
    destinations, of which only the flights that their rankings count have a row.
    """
    def fact(kind, code, partner, policy=None):
        flag = F.lit(1) if policy is None else flag_or_null(policy)
        return F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code"), partner.alias("partner"), flag.cast("long").alias("flag"))

    none = F.lit(None).cast("string")
    facts = F.array(fact("endpoint", "origin", none), fact("endpoint", "dest", none), fact("carrier", "origin", F.col("carrier"), "carrier_batch"),
                    fact("dest", "origin", F.col("dest"), "departure_batch"))
    rows = flights.select("month", F.inline(facts)).where(
        present("code") & F.col("flag").isNotNull() & ((F.col("kind") != "dest") | present("partner")))
    return rows.groupBy("month", "kind", "code", "partner").agg(F.count(F.lit(1)).alias("flights"), F.sum("flag").alias("on_time"))


def profile_of(counts: DataFrame, k: int = 10) -> DataFrame:
    """(code, popularity, top_carriers, top_dest) from the counts of any number of months."""
    total = counts.groupBy("kind", "code", "partner").agg(F.sum("flights").alias("flights"), F.sum("on_time").alias("on_time"))
    rated = total.where("kind <> 'endpoint'").withColumn("pct", pct("on_time", "flights"))
    best = top_k_per_group(rated, ["kind", "code"], [F.desc("pct"), F.asc("partner")], k)
    lists = ranked_list(best, ["kind", "code"], "rank", "partner", "best").select("code", "kind", F.lit(None).cast("long").alias("flights"), "best")
    popularity = total.where("kind = 'endpoint'").select("code", "kind", "flights", F.lit(None).cast("array<string>"))
    of = lambda kind, value: F.any_value(F.when(F.col("kind") == kind, F.col(value)), True)
    return lists.union(popularity).groupBy("code").agg(
        of("endpoint", "flights").alias("popularity"), of("carrier", "best").alias("top_carriers"), of("dest", "best").alias("top_dest"))


def _table(spark: SparkSession, airports: str) -> KeyedTable:
    return KeyedTable(spark, f"{airports}/profile", AIRPORT_KEYS)


def read_airports(spark: SparkSession, airports: str) -> DataFrame:
    return _table(spark, airports).read()


def update_airports(spark: SparkSession, store: str, airports: str) -> DataFrame:
    """Bring the table under `airports` up to date with the flight store; reads only months loaded since."""
    months: dict[str, list[str]] = {}
    for month, folder in month_folders(spark, store.rstrip("/")).items():
        months.setdefault(folder.rsplit("/rows/", 1)[0], []).append(month)
    schema = ", ".join(f"{c} {FIELD_TYPES[c]}" for c in FLIGHT_COLUMNS)
    counts = spark.createDataFrame([], COUNTS)
    for load, held in months.items():
        target = f"{airports}/counts/{load.rsplit('/', 1)[1]}"
        if not fs.exists(spark, f"{target}/_SUCCESS"):
            rows = spark.read.schema(f"{schema}, month string").parquet(f"{load}/rows").where(F.col("month").isin(held))
            monthly_counts(rows).write.mode("overwrite").partitionBy("month").parquet(target)
        present_months = spark.read.schema(f"{COUNTS}, month string").parquet(target).where(F.col("month").isin(held))
        counts = counts.union(present_months.drop("month"))
    return _table(spark, airports).replace(profile_of(counts))


def refresh_airports(spark: SparkSession, delivery: str, store: str, airports: str) -> DataFrame:
    """Load a delivery of monthly archives into `store` and update the table under `airports`.

    Returns (archive, error) of the damaged archives, which change neither. Running it again, also after a failure
    at any point, gives the same table.
    """
    rejects = load_delivery(spark, delivery, store)
    update_airports(spark, store, airports)
    return rejects
