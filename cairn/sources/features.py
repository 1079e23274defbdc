"""Feature lines for clustering and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.numbers import DECIMAL_PATTERN


def _all_decimal(arr):
    return F.forall(arr, lambda x: x.rlike(DECIMAL_PATTERN))


def _strip_quotes(c):
    return F.regexp_replace(F.regexp_replace(c, '^"', ""), '"$', "")


def _car_ok(f, n_features):
    return (F.size(f) == n_features + 1) & _all_decimal(F.slice(f, 2, n_features))


def parse_named_features(lines: DataFrame, n_features: int = 11, col: str = "line") -> DataFrame:
    """(name, features): a name (surrounding quotes removed) then ``n_features`` numbers."""
    f = F.split(F.col(col), ",", -1)
    ok = lines.select(f.alias("_f")).where(_car_ok(F.col("_f"), n_features))
    return ok.select(
        _strip_quotes(F.col("_f")[0]).alias("name"),
        F.transform(F.slice("_f", 2, n_features), lambda x: x.cast("double")).alias("features"),
    )


def named_feature_rejects(lines: DataFrame, n_features: int = 11, col: str = "line") -> DataFrame:
    f = F.split(F.col(col), ",", -1)
    return lines.where(~_car_ok(f, n_features)).select(F.col(col).alias("line"))


def _labelled_ok(f, n_features):
    return (F.size(f) == n_features + 1) & _all_decimal(F.slice(f, 1, n_features)) & F.coalesce(F.try_element_at(f, F.lit(n_features + 1)).isin("0", "1"), F.lit(False))


def parse_labelled_features(rows: DataFrame, n_features: int = 8, col: str = "line") -> DataFrame:
    """(sample_id, split, features, label): ``n_features`` numbers then a 0/1 label, kept apart."""
    f = F.split(F.col(col), ",", -1)
    ok = rows.select("sample_id", "split", f.alias("_f")).where(_labelled_ok(F.col("_f"), n_features))
    return ok.select(
        "sample_id",
        "split",
        F.transform(F.slice("_f", 1, n_features), lambda x: x.cast("double")).alias("features"),
        F.col("_f")[n_features].cast("int").alias("label"),
    )


def labelled_feature_rejects(rows: DataFrame, n_features: int = 8, col: str = "line") -> DataFrame:
    f = F.split(F.col(col), ",", -1)
    return rows.where(~_labelled_ok(f, n_features))
