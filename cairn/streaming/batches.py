"""Running tables written batch by batch: each batch writes the rows it changed, once, to its own folder.

Spark's state store holds the running values; a batch that is repeated overwrites its folder with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.sources import fs


class BatchTable:
    """The rows of `schema` that batches have written under `path`; a key's row is that of its newest batch.

    With `month_of`, the name of a date column, a batch's rows lie in folders by month, and readers that filter
    on the column `month` open only those.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str, month_of: str | None = None):
        self.spark, self.path, self.keys, self.month_of = spark, path, list(keys), month_of
        self.schema = spark.createDataFrame([], schema).schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows that a batch changed, at most one for each key."""
        rows = rows.select(*self.schema.names)
        target = f"{self.path}/batch={batch_id}"
        if self.month_of:
            monthly = rows.withColumn("month", F.trunc(self.month_of, "month")).repartition("month")
            monthly.write.mode("overwrite").partitionBy("month").parquet(target)
        else:
            rows.write.mode("overwrite").parquet(target)

    def read(self, where: Column | None = None, before: int | None = None) -> DataFrame:
        """The newest row of each key, only of batches before `before` and of rows that `where` holds for."""
        if not any(name.startswith("batch=") for name in fs.list_children(self.spark, self.path)):
            return self.spark.createDataFrame([], self.schema)
        places = StructType(list(self.schema.fields)).add("batch", "long")
        rows = self.spark.read.schema(places.add("month", "date") if self.month_of else places).parquet(self.path)
        for condition in (where, None if before is None else F.col("batch") < before):
            rows = rows if condition is None else rows.where(condition)
        rest = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch").alias("newest"))
        return newest.select(*[c if c in self.keys else F.col(f"newest.{c}") for c in self.schema.names])
