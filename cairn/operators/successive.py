"""Each row of a series with the one before it, without sorting a long series in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str], slice_: str = "hour") -> DataFrame:
    """`rows` plus `previous`, a struct of `time` and `columns` of the row before in the series of `keys`.

    NULL for a series' first row. Times must be unique in a series. Rows are ordered within slices of
    time; the first row of a slice follows the last one of the latest slice before, of which there is one row.
    """
    own = F.struct(time, *columns)
    sliced = rows.withColumn("_slice", F.date_trunc(slice_, time))
    last = sliced.groupBy(*keys, "_slice").agg(F.max(own).alias("_last"))
    earlier = last.select(*keys, "_slice", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_earlier"))
    before = F.lag(own).over(Window.partitionBy(*keys, "_slice").orderBy(time))
    return (sliced.withColumn("_before", before).join(earlier, [*keys, "_slice"])
            .select(*rows.columns, F.coalesce("_before", "_earlier").alias("previous")))
