"""Keyed tables on Parquet: create, truncate, upsert, column upsert and lookups.

A keyed table is a folder of numbered, complete versions::

    <table>/version-0000000001/part-*.parquet (+ _SUCCESS)
    <table>/version-0000000002/...

Readers use the highest version that has a ``_SUCCESS`` marker, so a failed write
is never seen and a writer never overwrites a path that its own plan reads. Each
change writes the whole new content (copy-on-write). Every operation is
idempotent: applying the same rows again yields the same content, so a replayed
streaming batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.operators.aggregates import arg_max
from cairn.sources import fs

_PREFIX = "version-"


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), else by all other columns."""
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order else rest
    carry = [c for c in rest if c not in order]
    return arg_max(df, keys, order, carry).select(*df.columns)


def upsert_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Content of ``old`` after writing ``new``: the last write per key wins."""
    latest = last_per_key(new, keys, order)
    kept = old.join(latest.select(*keys), list(keys), "left_anti").select(*old.columns)
    return kept.unionByName(latest.select(*old.columns))


def merge_columns(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write the columns of ``new`` into ``old``; other columns of ``old`` keep their values.

    Rows of new keys are added. A row-present flag decides which side a value comes
    from, so a NULL that is written overwrites, and an unwritten column never changes.
    """
    keys = list(keys)
    written = [c for c in new.columns if c not in keys]
    kept = [c for c in old.columns if c not in keys and c not in written]
    o = old.withColumn("_in_old", F.lit(True)).alias("o")
    n = new.withColumn("_in_new", F.lit(True)).alias("n")
    joined = o.join(n, keys, "full_outer")
    cols = [F.col(k) for k in keys] + [F.col(f"o.{c}").alias(c) for c in kept]
    for c in written:
        if c in old.columns:
            cols.append(F.when(F.col("n._in_new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.col(f"n.{c}").alias(c))
    return joined.select(*cols)


def lookup(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose key columns (full key or a key prefix) are listed in ``keys``.

    A left-semi join: repeated or absent listed keys never repeat or invent rows. The
    key list is shuffled or broadcast by the planner according to its measured size.
    """
    return table.join(keys.dropDuplicates(), keys.columns, "left_semi").select(*table.columns)


class KeyedTable:
    """A Parquet table with a primary key, stored as complete numbered versions."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], retain: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.retain = retain
        self._written: list[str] = []

    # -- versions ---------------------------------------------------------------------
    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_children(self.spark, self.path):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def _next_version(self) -> int:
        names = [n for n in fs.list_children(self.spark, self.path) if n.startswith(_PREFIX)]
        nums = [int(n[len(_PREFIX):]) for n in names if n[len(_PREFIX):].isdigit()]
        return max(nums, default=0) + 1

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"keyed table {self.path} has no complete version")
        return self.spark.read.parquet(f"{self.path}/{_PREFIX}{versions[-1]:010d}")

    # -- writes -----------------------------------------------------------------------
    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new content and return the table as stored."""
        target = f"{self.path}/{_PREFIX}{self._next_version():010d}"
        df.write.mode("errorifexists").parquet(target)
        self._written.append(target)
        self._drop_old_own_versions()
        return self.read()

    def _drop_old_own_versions(self) -> None:
        # Only versions written by this object in this run are ever removed.
        while len(self._written) > self.retain:
            fs.remove_tree(self.spark, self._written.pop(0))

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema))

    def truncate(self, schema: StructType) -> None:
        self.replace(self.spark.createDataFrame([], schema))

    def upsert(self, new: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        """Apply ``new``; the last write per key wins (by ``order`` within ``new``)."""
        self.create_if_absent(new.schema)
        return self.replace(upsert_rows(self.read(), new, self.keys, order))

    def update_columns(self, new: DataFrame) -> DataFrame:
        """Write only the columns of ``new``; keep the others; add rows for new keys."""
        if not self.exists():
            return self.replace(last_per_key(new, self.keys))
        return self.replace(merge_columns(self.read(), last_per_key(new, self.keys), self.keys))
