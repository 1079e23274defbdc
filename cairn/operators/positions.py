"""Dense 0-based positions of rows in a total order, computed without a global window.

An unpartitioned ``row_number`` would pull the whole table into one task. Instead
the rows are range-partitioned on the order column and sorted within partitions,
the result is checkpointed (so the partition layout is fixed even if a task is
recomputed), each partition is counted, and every row's position is its
partition's offset plus its index within the partition. Only one count per
partition reaches the join, as a broadcast of a table whose size is the
partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order_col, pos_col: str = "pos", *more_order) -> DataFrame:
    """``df`` plus ``pos_col`` = 0-based rank under the order ``order_col, *more_order``
    (column names or sort expressions), which must be a total order on the rows."""
    order = [order_col, *more_order]
    laid_out = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = laid_out.select(
        "*",
        F.shiftright(F.col("_mono"), 33).alias("_part"),
        F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local"))
        .drop("_mono", "_part", "_local", "_offset")
    )


def with_earlier_max(df: DataFrame, value_col: str, max_col: str, *order) -> DataFrame:
    """``df`` plus ``max_col``: the greatest ``value_col`` of all rows before each one in ``order``.

    NULL for the first row. Each range partition's own maximum is passed on to the later ones, and a
    window then runs inside every partition.
    """
    laid_out = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright(F.col("_mono"), 33))
    tops = laid_out.groupBy("_part").agg(F.max(value_col).alias("_top"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    return (
        laid_out.withColumn("_inside", F.max(value_col).over(inside))
        .join(F.broadcast(tops.select("_part", F.max("_top").over(before).alias("_before"))), "_part")
        .withColumn(max_col, F.greatest("_inside", "_before"))
        .drop("_mono", "_part", "_inside", "_before")
    )
