"""Key/value result files: ``key<TAB>value`` lines with no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_kv_text(df: DataFrame, path: str, key: str, value: str, single_file: bool = False) -> None:
    """Write one ``key<TAB>value`` line per row. ``single_file`` suits short ranked lists."""
    lines = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def read_kv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``key<TAB>value`` lines back with a fixed two-column schema, never inferred."""
    key_field, value_field = schema.fields
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.option("lineSep", "\n").text(path).select(
        parts.getItem(0).cast(key_field.dataType).alias(key_field.name),
        parts.getItem(1).cast(value_field.dataType).alias(value_field.name),
    )
