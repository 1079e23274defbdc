"""Session helpers: scratch locations and lineage cuts.

Intermediate tables, streaming checkpoints and keyed-table versions live under the
shared folder named by ``spark.checkpoint.dir``. On a local master with no such
setting a private temporary folder is used instead; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cairn.sources.fs import remove_tree


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cairn-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/cairn-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the new plan.

    Used by iterative jobs so that each round's plan stays constant in size and a
    lost executor only recomputes from the last round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class StepTables:
    """Tables that the steps of an iterative job write to the checkpoint folder and read again.

    A table read back has a plan of one scan and a known size, so plans stay small however many
    steps there are, and small tables are broadcast. :meth:`drop` removes a table that no later step
    reads; it removes nothing but folders that this object has written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._paths.pop(id(table))
            remove_tree(self.spark, path)

    def drop_all_but(self, *tables: DataFrame) -> None:
        """Remove every table that this object has written except `tables`."""
        kept = {id(table) for table in tables}
        self.drop(*[table for table, _ in list(self._paths.values()) if id(table) not in kept])


# Session settings for large inputs, applied by the command-line entry points unless
# already set (spark-submit --conf or spark-defaults take precedence).
BATCH_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Start wide and let adaptive execution coalesce small partitions after each shuffle.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "128m",
}
STREAMING_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Streaming state partitions are fixed at a query's first start; state lives on disk.
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str, defaults: dict[str, str]) -> SparkSession:
    """A session with ``defaults`` for every setting the environment leaves unset."""
    from pyspark import SparkConf

    present = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in defaults.items():
        if not present.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
