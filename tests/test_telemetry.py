"""Network roll-ups and vector-clock relations."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cairn.plans import clocks as ck
from cairn.plans import hosts as hs
from cairn.plans import telemetry as tm
from tests.conftest import duck_rows, rows_of

T0 = dt.datetime(2016, 3, 1, 0, 0, 0)


def test_host_and_tenant_rollups_count_each_poll_once(spark):
    ports = spark.createDataFrame([
        ("e1", "edge", 1, "h1", "host"), ("e1", "edge", 2, "h2", "host"), ("e1", "edge", 3, "a1", "switch"),
        ("a1", "aggregate", 1, "h9", "host"), ("e1", "edge", 4, None, None)],
        "switch string, switch_role string, port_no int, peer string, peer_kind string")
    stats = spark.createDataFrame([
        (T0, "e1", 1, 10, 20, 1, None), (T0, "e1", 1, 10, 20, None, 2), (T0, "e1", 2, 5, 6, 0, 0),
        (T0, "e1", 3, 100, 100, 3, 3), (T0, "a1", 1, 7, 7, None, None)],
        "ts timestamp, switch string, port_no int, tx_bytes bigint, rx_bytes bigint, tx_dropped bigint, rx_dropped bigint")
    hosts = spark.createDataFrame([("h1", [100, 101, 100], "m1"), ("h2", [101], "m2"), ("h3", [], "m3")],
                                  "host string, vlans array<int>, mac string")
    hb = tm.host_bandwidth(stats, ports)
    assert rows_of(hb) == [(T0, "h1", 10, 20), (T0, "h2", 5, 6)]
    assert rows_of(tm.tenant_bandwidth(hb, hosts)) == [(T0, 100, 10, 20), (T0, 101, 15, 26)]
    assert rows_of(tm.switch_drops(stats)) == [(T0, "a1", 0), (T0, "e1", 9)]


EXPECTED_SQL = [(tm.run_host_bandwidth, tm.HOST_BANDWIDTH_SQL), (tm.run_switch_drops, tm.SWITCH_DROPS_SQL),
           (tm.run_tenant_bandwidth, tm.TENANT_BANDWIDTH_SQL), (ck.run_causal_relations, ck.CAUSAL_RELATIONS_SQL),
           (hs.run_wide_column_put, hs.WIDE_COLUMN_PUT_SQL), (hs.run_wide_column_scan, hs.WIDE_COLUMN_SCAN_SQL)]


@pytest.mark.parametrize("run,sql", EXPECTED_SQL, ids=[r.__name__ for r, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, data_dirs, run, sql):
    for d in data_dirs:
        tables = {t: os.path.join(d, f"{t}.parquet") for t in ("port_stats", "ports", "hosts", "clock_log")}
        assert rows_of(run(spark, d)) == duck_rows(sql, tables), d


def test_causal_relations_on_hand_made_clocks(spark):
    log = spark.createDataFrame([
        (1, 0, [0, 0, 0, 2]), (2, 0, [0, 0, 0, 1]), (3, 0, [1, 0, 0, 2]), (4, 0, [0, 1, 0, 0]),
        (5, 0, [0, 0, 0, 2]), (6, 0, [0, 0, 1, 3]), (7, 1, [9, 9, 9, 9])],
        "event_id bigint, run_id bigint, clock array<bigint>")
    anchors = spark.createDataFrame([(1,)], "event_id bigint")
    got = {(r["relation"]): r["n"] for r in ck.causal_relations(log, anchors).collect()}
    assert got == {"before": 1, "after": 2, "concurrent": 1, "equal": 1}
    middle = [r["event_id"] for r in ck.middle_events(log).collect()]
    assert sorted(middle) == [4, 7]


def test_middle_event_of_large_runs(spark):
    import random

    rng = random.Random(3)
    rows = []
    for run, size in ((0, 25_001), (1, 2), (2, 1), (3, 40_000)):
        ids = rng.sample(range(10_000_000), size)
        rows += [(i + run * 10_000_000, run, [0]) for i in ids]
    log = spark.createDataFrame(rows, "event_id bigint, run_id bigint, clock array<bigint>")
    want = []
    for run in range(4):
        ids = sorted(r[0] for r in rows if r[1] == run)
        want.append(ids[len(ids) // 2])
    assert sorted(r["event_id"] for r in ck.middle_events(log, accuracy=1000).collect()) == sorted(want)


@pytest.mark.parametrize("run,sql", [(tm.run_tenant_traffic, tm.TENANT_TRAFFIC_SQL), (tm.run_switch_incidents, tm.SWITCH_INCIDENTS_SQL)],
                         ids=["tenant_traffic", "switch_incidents"])
def test_successive_polls(spark, data_dirs, run, sql):
    for folder in data_dirs:
        tables = {t: f"{folder}/{t}.parquet" for t in ("port_stats", "ports", "hosts")}
        assert rows_of(run(spark, folder)) == duck_rows(sql, tables)


def test_restarts_and_long_gaps(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    polls = [(0, 100, 10), (5, 130, 10), (5, 130, 10), (10, 4, 30), (7300, 9, 31), (7305, 9, 31)]  # a restart at 10, then two silent hours
    stats = spark.createDataFrame([(at(s), "e1", 1, tx, rx) for s, tx, rx in polls],
                                  "ts timestamp, switch string, port_no int, tx_bytes bigint, rx_bytes bigint")
    ports = spark.createDataFrame([("e1", "edge", 1, "h1", "host")], "switch string, switch_role string, port_no int, peer string, peer_kind string")
    hosts = spark.createDataFrame([("h1", [7, 7, 8])], "host string, vlans array<int>")
    assert rows_of(tm.tenant_traffic(stats, ports, hosts).where("vlan = 7")) == [(T0, 7, 34, 30), (at(7260), 7, 5, 1)]
    assert rows_of(tm.switch_incidents(stats)) == [("e1", at(5), at(7300), 1, True)]
