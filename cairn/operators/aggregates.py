"""Aggregation building blocks: endpoint counts, conditional rates, arg-min per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.codes import present
from cairn.functions.numbers import pct


def endpoint_counts(df: DataFrame, columns: Sequence[str], out_key: str, out_count: str = "n") -> DataFrame:
    """How often each code occurs across ``columns`` (blank codes skipped).

    Each row contributes one endpoint per column. The explode happens before the
    partial aggregation, so a hub airport is pre-counted inside every task and
    the shuffle carries one row per (task, airport).
    """
    codes = F.explode(F.array(*[F.col(c) for c in columns])).alias(out_key)
    return (
        df.select(codes)
        .where(present(out_key))
        .groupBy(out_key)
        .agg(F.count(F.lit(1)).alias(out_count))
    )


def conditional_rate(
    df: DataFrame,
    group: Sequence[str],
    flag: Column,
    counted: Column | None = None,
    flights_col: str = "flights",
    hits_col: str = "on_time",
    pct_col: str = "pct",
) -> DataFrame:
    """Per group: counted rows, rows with ``flag`` = 1, and (hits / rows) * 100."""
    src = df if counted is None else df.where(counted)
    return (
        src.groupBy(*group)
        .agg(F.count(F.lit(1)).alias(flights_col), F.sum(flag).cast("long").alias(hits_col))
        .withColumn(pct_col, pct(hits_col, flights_col))
    )


def arg_min(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The row with the least ``order`` tuple per key, returning ``keys + order + carry``.

    Implemented as ``min(struct(order..., carry...))``: one aggregation with a partial
    step before the shuffle, so repeated rows and hot keys are reduced map-side.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def arg_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULL fields order lowest)."""
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
