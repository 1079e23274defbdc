"""Top-k, per-group top-k and rank columns.

Global top-k plans as ``TakeOrderedAndProject``: every task keeps its own best k and
one task merges them, so nothing but k rows per task crosses the network. The rank
column is then numbered over those k rows only. Per-group top-k uses ``row_number``
over a window partitioned by the group, which Spark plans with a ``WindowGroupLimit``
ahead of the shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under a total ``order``, numbered 1..k in ``rank_col``."""
    order = _orders(order)
    best = df.orderBy(*order).limit(k)
    # The window below sees at most k rows, all already in one partition.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group under a total ``order``; the rest are dropped."""
    w = Window.partitionBy(*group).orderBy(*_orders(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def ranked_list(df: DataFrame, group: Sequence[str], rank_col: str, value_col: str, out_col: str) -> DataFrame:
    """One row per group with ``value_col`` gathered in ``rank_col`` order (for bounded lists)."""
    return df.groupBy(*group).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(value_col).alias("v")))),
            lambda s: s["v"],
        ).alias(out_col)
    )
