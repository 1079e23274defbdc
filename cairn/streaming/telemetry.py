"""Streaming bandwidth monitor: per-poll host, switch-drop and tenant roll-ups.

Reports arrive late and out of order. The late rule is applied per report: a
report is counted when its poll time is at most ``allowed_lateness`` behind the
newest poll time received before it (earlier batches, and earlier arrivals within
its own batch by ``received_at``); otherwise it is dropped. Each poll of a port is
counted once, also when its copy arrives in a later batch.

State lives in keyed tables written from ``foreachBatch``:

* ``_progress``: the newest poll time after each batch id, so a
  replayed batch sees exactly the threshold it saw the first time;
* ``_open_reports``: the counted reports (copies included) whose windows can still
  change (within twice the lateness of the newest poll), used to recompute the
  windows a batch touches, counting each poll once;
* ``hosts``, ``switch_drops``, ``tenants``: the roll-ups per
  5-second tumbling window aligned to the epoch; each batch appends the windows it
  touched, and the latest row per window and key is the roll-up.

Every step is a deterministic function of the batch and the state written for
earlier batch ids, so replaying a batch rewrites the same rows. The arrival-order
scan inside a batch sorts that batch only; its size is bounded by the source's
per-batch cap, not by the data at rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.positions import with_earlier_max
from cairn.plans.telemetry import POLL_ID, TENANT_BANDWIDTH_SQL, host_ports, host_vlans
from cairn.sources.keyed import KeyedTable
from cairn.streaming.batches import BatchTable
from cairn.streaming.runner import RunLimits, run
from cairn.streaming.sources import port_stats_stream

WINDOW = "5 seconds"
REPORT_COLUMNS = ["ts", "switch", "port_no", "tx_bytes", "rx_bytes", "tx_dropped", "rx_dropped", "received_at"]


def _window_start(col: str = "ts"):
    return F.window(col, WINDOW).start


def rollups(reports: DataFrame, ports: DataFrame, hosts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hosts, switch_drops, tenants) roll-ups per window of reports counted once per poll."""
    once = reports.groupBy(*POLL_ID).agg(
        F.max("tx_bytes").alias("tx_bytes"), F.max("rx_bytes").alias("rx_bytes"),
        F.max("tx_dropped").alias("tx_dropped"), F.max("rx_dropped").alias("rx_dropped"),
    ).withColumn("window_start", _window_start())
    faced = once.join(host_ports(ports), ["switch", "port_no"])
    per_host = faced.groupBy("window_start", "host").agg(
        F.sum("tx_bytes").cast("long").alias("tx_bytes"), F.sum("rx_bytes").cast("long").alias("rx_bytes"))
    drops = once.groupBy("window_start", "switch").agg(
        F.sum(F.coalesce(F.col("tx_dropped"), F.lit(0)) + F.coalesce(F.col("rx_dropped"), F.lit(0))).cast("long").alias("dropped"))
    tenants = faced.join(host_vlans(hosts), "host").groupBy("window_start", "vlan").agg(
        F.sum("tx_bytes").cast("long").alias("tx_bytes"), F.sum("rx_bytes").cast("long").alias("rx_bytes"))
    return per_host, drops, tenants


def _outputs(spark: SparkSession, output: str, ports: DataFrame, hosts: DataFrame, report_schema) -> dict:
    empty = rollups(spark.createDataFrame([], report_schema), ports, hosts)
    return {
        "hosts": BatchTable(spark, f"{output}/hosts", ["window_start", "host"], empty[0].schema),
        "switch_drops": BatchTable(spark, f"{output}/switch_drops", ["window_start", "switch"], empty[1].schema),
        "tenants": BatchTable(spark, f"{output}/tenants", ["window_start", "vlan"], empty[2].schema),
    }


def monitor_outputs(spark: SparkSession, output: str, ports: DataFrame, hosts: DataFrame) -> dict[str, DataFrame]:
    """The monitor's current tables: ``hosts``, ``switch_drops`` and ``tenants``."""
    schema = spark.createDataFrame([], _REPORT_DDL).schema
    return {name: table.read() for name, table in _outputs(spark, output, ports, hosts, schema).items()}


_REPORT_DDL = ("ts timestamp, switch string, port_no int, tx_bytes bigint, rx_bytes bigint, tx_dropped bigint, "
               "rx_dropped bigint, received_at timestamp")


def stream_bandwidth_monitor(spark: SparkSession, source: str, ports: DataFrame, hosts: DataFrame, output: str,
                             allowed_lateness: str = "5 minutes", max_files_per_trigger: int | None = 1,
                             limits: RunLimits = RunLimits(False, "5 seconds"), glob: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Run the monitor; returns the tenant table (window_start, vlan, tx_bytes, rx_bytes).

    Side outputs: ``output``/hosts (window_start, host, tx_bytes, rx_bytes) and
    ``output``/switch_drops (window_start, switch, dropped).
    """
    lateness = F.expr(f"INTERVAL {allowed_lateness}")
    horizon = F.expr(f"INTERVAL {allowed_lateness}") * 2
    progress = BatchTable(spark, f"{output}/_progress", ["batch_id"], "batch_id bigint, max_ts timestamp")
    # Copies of a poll are all kept (keyed with their arrival time); the roll-up counts a poll
    # once, taking each counter's non-NULL value from any copy.
    open_reports = KeyedTable(spark, f"{output}/_open_reports", [*POLL_ID, "received_at"])
    raw = port_stats_stream(spark, source, max_files_per_trigger, glob)
    open_reports.create_if_absent(raw.select(*REPORT_COLUMNS).schema)
    tables = _outputs(spark, output, ports, hosts, raw.select(*REPORT_COLUMNS).schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        prev_max = progress.read(before=batch_id).agg(F.max("max_ts")).first()[0]
        rows = with_earlier_max(batch.select(*REPORT_COLUMNS), "ts", "_seen", "received_at", *POLL_ID)
        if prev_max is not None:
            rows = rows.withColumn("_seen", F.greatest("_seen", F.lit(prev_max).cast("timestamp")))
        kept = rows.where(F.col("_seen").isNull() | (F.col("ts") >= F.col("_seen") - lateness)).drop("_seen").cache()
        batch_max = batch.agg(F.max("ts")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        stored = open_reports.upsert(kept)
        touched = kept.select(_window_start().alias("window_start")).distinct()
        current = stored.withColumn("window_start", _window_start()).join(touched, "window_start", "left_semi")
        for table, df in zip(tables.values(), rollups(current.drop("window_start"), ports, hosts)):
            table.write(df, batch_id)
        if prev_max is not None:
            # Counted from the newest poll before this batch, so that a replay of it finds the same reports.
            open_reports.replace(open_reports.read().where(F.col("ts") >= F.lit(prev_max).cast("timestamp") - horizon))
        progress.write(spark.createDataFrame([(batch_id, new_max)], "batch_id bigint, max_ts timestamp"), batch_id)
        kept.unpersist()

    run(raw.writeStream.foreachBatch(publish), checkpoint or f"{output}/_checkpoint", limits)
    return tables["tenants"].read()


# Expected-result SQL (DuckDB) over views ``port_stats``, ``ports`` and ``hosts``: polls sit on 5 s
# boundaries and all reports are within the lateness bound, so each window is one poll.
BANDWIDTH_MONITOR_SQL = f"SELECT ts AS window_start, vlan, tx_bytes, rx_bytes FROM ({TENANT_BANDWIDTH_SQL})"
