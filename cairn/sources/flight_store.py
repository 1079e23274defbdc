"""A typed flight store by month, filled from deliveries of monthly archives.

An archive is named by its month, as in 2008-06.zip, and replaces all of it. Each load writes a folder of its
own and, last of all, the list of months that it holds::

    <store>/load=0000000001/rows/month=2008-06/part-*.parquet
    <store>/load=0000000001/months/part-*.parquet

A month's rows are those of the newest load that lists it. So a run that fails midway changes nothing, a
reader never meets half a month, and loading a delivery again gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import StepTables
from cairn.sources import fs
from cairn.sources.archives import read_archives, snake_case
from cairn.sources.records import FIELD_TYPES, typed
from cairn.sources.tables import FLIGHT_COLUMNS

#: Header names of the archives' columns, in the order of the store's columns.
HEADERS = ["Origin", "Dest", "UniqueCarrier", "AirlineID", "FlightDate", "FlightNum", "DepTime", "DepDelayMinutes",
           "ArrDelay", "CarrierDelay", "Cancelled"]
#: Rows that one task writes, about.
TASK_ROWS = 1_000_000
MONTH_IN_NAME = r"([0-9]{4}-[0-9]{2})[^/]*$"


def load_delivery(spark: SparkSession, delivery: str, store: str) -> DataFrame:
    """Load the archives under the folder `delivery` into `store`; returns (archive, error) of the damaged ones.

    A damaged archive, or one without a month in its name, changes nothing. Months that the delivery does not
    hold stay as they are. Several archives of one month are loaded together.
    """
    steps = StepTables(spark, "delivery")
    month = F.regexp_extract("archive", MONTH_IN_NAME, 1)
    read = steps.keep(read_archives(spark, delivery, HEADERS))
    damaged = read.where("status = 'reject'").select("archive", "error")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(delivery)
    named = files.select(F.col("path").alias("archive")).withColumn("month", month)
    unnamed = named.where("month = ''").select("archive", F.lit("no month in the name").alias("error"))
    rejects = steps.keep(damaged.union(unnamed.join(damaged, "archive", "left_anti")))
    good = named.join(rejects, "archive", "left_anti")
    if not good.isEmpty():
        target = f"{store.rstrip('/')}/load={max(_loads(spark, store), default=0) + 1:010d}"
        columns = [typed(F.col(snake_case(h)), c).cast(FIELD_TYPES[c]).alias(c) for h, c in zip(HEADERS, FLIGHT_COLUMNS)]
        rows = read.where("status = 'row'").join(good, "archive")
        # Each task sorts its rows by month, so a larger delivery has more tasks, not larger ones.
        tasks = max(1, math.ceil(read.count() / TASK_ROWS))
        rows.select("month", *columns).repartition(tasks, *FLIGHT_COLUMNS).write.partitionBy("month").parquet(f"{target}/rows")
        good.select("month").distinct().coalesce(1).write.parquet(f"{target}/months")
    steps.drop(read)
    return rejects


def _loads(spark: SparkSession, store: str) -> list[int]:
    return [int(name[5:]) for name in fs.list_children(spark, store) if name.startswith("load=")]


def month_folders(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that holds each month's present rows; an empty month has a folder that does not exist."""
    complete = [n for n in _loads(spark, store) if fs.exists(spark, f"{store}/load={n:010d}/months/_SUCCESS")]
    if not complete:
        return {}
    lists = [f"{store}/load={n:010d}/months" for n in complete]
    months = spark.read.schema("month string, load long").option("basePath", store).parquet(*lists)
    newest = months.groupBy("month").agg(F.max("load").alias("load")).collect()
    return {r["month"]: f"{store}/load={r['load']:010d}/rows/month={r['month']}" for r in newest}


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the store, with the columns and types of the flights table."""
    schema = ", ".join(f"{c} {FIELD_TYPES[c]}" for c in FLIGHT_COLUMNS)
    folders = [f for f in month_folders(spark, store.rstrip("/")).values() if fs.exists(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
