"""Network telemetry roll-ups over polled switch-port counters.

Counters are cumulative as the switches report them. The per-poll roll-ups take them
as they are; traffic and incidents come from each port's successive polls. A
poll reported twice counts once. Both roll-ups need one row per
(ts, switch, port_no) first and a coarser group after it; the rows are
hash-partitioned once on the coarser key, which also satisfies the finer
grouping, so each roll-up costs a single shuffle. The port and host tables are
small dimensions that the planner broadcasts by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.successive import with_previous
from cairn.sources.tables import read_table

POLL_ID = ["ts", "switch", "port_no"]


def host_ports(ports: DataFrame) -> DataFrame:
    """(switch, port_no, host): edge-switch ports that face a host."""
    return (
        ports.where((F.col("switch_role") == "edge") & (F.col("peer_kind") == "host"))
        .select("switch", "port_no", F.col("peer").alias("host"))
        .distinct()
    )


def host_bandwidth(port_stats: DataFrame, ports: DataFrame) -> DataFrame:
    """(ts, host, tx_bytes, rx_bytes): per poll, the counters of the port(s) facing each host."""
    reports = port_stats.select(*POLL_ID, "tx_bytes", "rx_bytes").join(host_ports(ports), ["switch", "port_no"])
    once = (
        reports.repartition("ts", "host")
        .groupBy("ts", "host", "switch", "port_no")
        .agg(F.max("tx_bytes").alias("tx_bytes"), F.max("rx_bytes").alias("rx_bytes"))
    )
    return once.groupBy("ts", "host").agg(
        F.sum("tx_bytes").cast("long").alias("tx_bytes"), F.sum("rx_bytes").cast("long").alias("rx_bytes")
    )


def switch_drops(port_stats: DataFrame) -> DataFrame:
    """(ts, switch, dropped): per poll and switch, tx + rx drop counters over all ports (NULL adds 0)."""
    once = (
        port_stats.select(*POLL_ID, "tx_dropped", "rx_dropped")
        .repartition("ts", "switch")
        .groupBy(*POLL_ID)
        .agg(F.max("tx_dropped").alias("tx"), F.max("rx_dropped").alias("rx"))
    )
    return once.groupBy("ts", "switch").agg(
        F.sum(F.coalesce(F.col("tx"), F.lit(0)) + F.coalesce(F.col("rx"), F.lit(0))).cast("long").alias("dropped")
    )


def host_vlans(hosts: DataFrame) -> DataFrame:
    """(host, vlan): each distinct tenant VLAN of each host."""
    return hosts.select("host", F.explode(F.array_distinct("vlans")).alias("vlan"))


def tenant_bandwidth(host_bw: DataFrame, hosts: DataFrame, time_col: str = "ts") -> DataFrame:
    """(ts, vlan, tx_bytes, rx_bytes): host counters summed per tenant VLAN."""
    return (
        host_bw.join(host_vlans(hosts), "host")
        .groupBy(time_col, "vlan")
        .agg(F.sum("tx_bytes").cast("long").alias("tx_bytes"), F.sum("rx_bytes").cast("long").alias("rx_bytes"))
    )


def successive_polls(port_stats: DataFrame) -> DataFrame:
    """(ts, switch, port_no, tx_bytes, rx_bytes, previous): each port's polls with the one before, NULL at first.

    Reports of one poll are one row with the greatest counters among them.
    """
    once = port_stats.groupBy(*POLL_ID).agg(F.max("tx_bytes").alias("tx_bytes"), F.max("rx_bytes").alias("rx_bytes"))
    return with_previous(once, ["switch", "port_no"], "ts", ["tx_bytes", "rx_bytes"])


def restarted() -> Column:
    """Whether a counter has fallen since the port's previous poll."""
    return (F.col("tx_bytes") < F.col("previous.tx_bytes")) | (F.col("rx_bytes") < F.col("previous.rx_bytes"))


def tenant_traffic(port_stats: DataFrame, ports: DataFrame, hosts: DataFrame) -> DataFrame:
    """(minute, vlan, tx_bytes, rx_bytes): the bytes that each tenant's hosts moved in each minute.

    A poll moves what its counters have grown by since the port's previous poll, or all they show if either
    has fallen, which means that the port restarted. A port's first poll moves nothing.
    """
    faced = port_stats.join(host_ports(ports), ["switch", "port_no"])
    moved = successive_polls(faced.select(port_stats.columns)).where("previous IS NOT NULL")
    grown = lambda c: F.when(restarted(), F.col(c)).otherwise(F.col(c) - F.col(f"previous.{c}"))
    per_port = moved.groupBy(F.date_trunc("minute", "ts").alias("minute"), "switch", "port_no").agg(
        F.sum(grown("tx_bytes")).alias("tx"), F.sum(grown("rx_bytes")).alias("rx"))
    tenants = host_ports(ports).join(host_vlans(hosts), "host")
    return per_port.join(tenants, ["switch", "port_no"]).groupBy("minute", "vlan").agg(
        F.sum("tx").cast("long").alias("tx_bytes"), F.sum("rx").cast("long").alias("rx_bytes"))


def switch_incidents(port_stats: DataFrame, period: int = 5) -> DataFrame:
    """(switch, started, ended, ports, restarted): times in which ports of a switch fell silent or restarted.

    A port has a fault between two successive polls more than `period` seconds apart, or if a counter fell.
    Faults of a switch that overlap or touch are one incident. Only faults are ordered by switch, not polls.
    """
    started = F.col("previous.ts")
    late = F.unix_micros("ts") - F.unix_micros(started) > period * 1_000_000
    faults = successive_polls(port_stats).where(late | restarted()).select(
        "switch", "port_no", started.alias("started"), F.col("ts").alias("ended"), restarted().alias("restart"))
    order = Window.partitionBy("switch").orderBy("started", "ended", "port_no")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("started") > before).cast("int"), F.lit(1))
    return faults.withColumn("apart", apart).withColumn("incident", F.sum("apart").over(order)).groupBy("switch", "incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.countDistinct("port_no").alias("ports"),
        F.max("restart").alias("restarted")).drop("incident")


def _ps(spark, data_dir):
    return read_table(spark, data_dir, "port_stats")


def run_host_bandwidth(spark, data_dir, output=None):
    return host_bandwidth(_ps(spark, data_dir), read_table(spark, data_dir, "ports"))


def run_switch_drops(spark, data_dir, output=None):
    return switch_drops(_ps(spark, data_dir))


def run_tenant_bandwidth(spark, data_dir, output=None):
    hb = host_bandwidth(_ps(spark, data_dir), read_table(spark, data_dir, "ports"))
    return tenant_bandwidth(hb, read_table(spark, data_dir, "hosts"))


def run_tenant_traffic(spark, data_dir, output=None):
    return tenant_traffic(_ps(spark, data_dir), read_table(spark, data_dir, "ports"), read_table(spark, data_dir, "hosts"))


def run_switch_incidents(spark, data_dir, output=None):
    return switch_incidents(_ps(spark, data_dir))


# Expected-result SQL (DuckDB) over views ``port_stats``, ``ports`` and ``hosts``.

HOST_BANDWIDTH_SQL = """
WITH faces AS (SELECT DISTINCT switch, port_no, peer AS host FROM ports WHERE switch_role = 'edge' AND peer_kind = 'host'),
     once AS (SELECT ts, switch, port_no, max(tx_bytes) AS tx, max(rx_bytes) AS rx FROM port_stats GROUP BY ALL)
SELECT once.ts, faces.host, sum(tx)::BIGINT AS tx_bytes, sum(rx)::BIGINT AS rx_bytes
FROM once JOIN faces USING (switch, port_no) GROUP BY ALL
"""

SWITCH_DROPS_SQL = """
SELECT ts, switch, sum(coalesce(tx, 0) + coalesce(rx, 0))::BIGINT AS dropped FROM (
  SELECT ts, switch, port_no, max(tx_dropped) AS tx, max(rx_dropped) AS rx FROM port_stats GROUP BY ALL)
GROUP BY ALL
"""

TENANT_BANDWIDTH_SQL = f"""
WITH hb AS ({HOST_BANDWIDTH_SQL}),
     hv AS (SELECT DISTINCT host, unnest(vlans) AS vlan FROM hosts)
SELECT ts, vlan, sum(tx_bytes)::BIGINT AS tx_bytes, sum(rx_bytes)::BIGINT AS rx_bytes
FROM hb JOIN hv USING (host) GROUP BY ALL
"""

_POLLS = """
SELECT *, lag(ts) OVER w AS ts0, lag(tx) OVER w AS tx0, lag(rx) OVER w AS rx0
FROM (SELECT ts, switch, port_no, max(tx_bytes) AS tx, max(rx_bytes) AS rx FROM port_stats GROUP BY ALL)
WINDOW w AS (PARTITION BY switch, port_no ORDER BY ts)
"""

TENANT_TRAFFIC_SQL = f"""
SELECT date_trunc('minute', ts) AS minute, vlan,
       sum(CASE WHEN tx < tx0 OR rx < rx0 THEN tx ELSE tx - tx0 END)::BIGINT AS tx_bytes,
       sum(CASE WHEN tx < tx0 OR rx < rx0 THEN rx ELSE rx - rx0 END)::BIGINT AS rx_bytes
FROM ({_POLLS}) p
JOIN (SELECT DISTINCT switch, port_no, peer AS host FROM ports WHERE switch_role = 'edge' AND peer_kind = 'host')
  USING (switch, port_no)
JOIN (SELECT DISTINCT host, unnest(vlans) AS vlan FROM hosts) USING (host)
WHERE ts0 IS NOT NULL GROUP BY ALL
"""

SWITCH_INCIDENTS_SQL = f"""
WITH faults AS (
  SELECT switch, port_no, ts0 AS s, ts AS e, tx < tx0 OR rx < rx0 AS r FROM ({_POLLS})
  WHERE ts - ts0 > INTERVAL 5 SECONDS OR tx < tx0 OR rx < rx0),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY switch ORDER BY s, e, port_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart FROM faults),
numbered AS (SELECT *, sum(apart::INT) OVER (PARTITION BY switch ORDER BY s, e, port_no ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT switch, min(s) AS started, max(e) AS ended, count(DISTINCT port_no)::BIGINT AS ports, bool_or(r) AS restarted
FROM numbered GROUP BY switch, n
"""
