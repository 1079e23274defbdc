"""Wide-column tables as long cell tables (row_key, family, qualifier, value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.keyed import KeyedTable

CELL_KEY = ["row_key", "family", "qualifier"]


def to_cells(df: DataFrame, row_key: str, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One cell per (row, family:qualifier); ``columns`` are (family, qualifier, text column).

    Built with ``stack`` (an unpivot inside one projection); NULL values give no cell.
    """
    args = ", ".join(f"'{fam}', '{qual}', `{col}`" for fam, qual, col in columns)
    return df.selectExpr(f"`{row_key}` AS row_key", f"stack({len(columns)}, {args}) AS (family, qualifier, value)").where(
        F.col("value").isNotNull()
    )


def put_cells(spark: SparkSession, table_path: str, cells: DataFrame) -> DataFrame:
    """Store cells in a table keyed by (row_key, family, qualifier); the last write per cell wins."""
    return KeyedTable(spark, table_path, CELL_KEY).upsert(cells)


def scan_column(cells: DataFrame, family: str, qualifier: str, alias: str | None = None) -> DataFrame:
    """(row_key, value) of one column for the rows that have it, in row-key order."""
    return (
        cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
        .select("row_key", F.col("value").alias(alias or qualifier))
        .orderBy("row_key")
    )
