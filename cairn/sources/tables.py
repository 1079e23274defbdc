"""Reading the input tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir``; selecting ``columns`` prunes the Parquet scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


FLIGHT_COLUMNS = (
    "origin", "dest", "carrier", "airline_id", "flight_date", "flight_num",
    "dep_time", "dep_delay_minutes", "arr_delay", "carrier_delay", "cancelled",
)


def read_flights(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "flights", columns)
