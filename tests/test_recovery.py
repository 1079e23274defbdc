"""Jobs that stop, resume or meet damaged input give the same tables as undisturbed runs."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest

from cairn.sources.archives import ingest_archives
from cairn.session import scratch_path
from cairn.streaming import flights as sf
from cairn.streaming.batches import BatchTable
from cairn.streaming.runner import RunLimits
from cairn.streaming.telemetry import _REPORT_DDL, monitor_outputs, stream_bandwidth_monitor
from tests.conftest import rows_of

FEED = "topic string, partition_id int, offset_no bigint, event_ts timestamp, msg_key string, msg_value string"
NOON = dt.datetime(2008, 1, 1, 12)


def feed_files(spark, files):
    """A feed folder with one file for each list of (topic, value); the messages are made up."""
    root = scratch_path(spark, "feed")
    for i, messages in enumerate(files):
        rows = [(topic, 0, 100 * i + j, NOON + dt.timedelta(seconds=i), None, v) for j, (topic, v) in enumerate(messages)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{root}/part-{i:03d}")
    return f"{root}/part-*"


def test_publishing_goes_on_past_files_of_other_topics(spark):
    files = [[("endpoints", "AAA,BBB")]] * 6 + [[("route", "AAA,BBB,7.00"), ("route", "AAA,BBB,1e30")], [("route", "AAA,BBB,10.00")]]
    feed = sf.FeedInput(feed_files(spark, files), max_per_trigger=1)
    out = scratch_path(spark, "routes")
    sf.publish_until_exhausted(spark, feed, out, timeout=0)
    assert rows_of(sf.publish_until_exhausted(spark, feed, out)) == [("AAA", "BBB", 8)]


def test_two_rankings_fill_one_airport_table(spark):
    files = [[("carrier", "AAA,XX,0.00,0.00,0.00"), ("carrier", "AAA,YY,20.00,20.00,0.00"), ("departure", "AAA,0.00,BBB")]]
    feed, out, airports = feed_files(spark, files), scratch_path(spark, "rankings"), scratch_path(spark, "airports")
    once = RunLimits(available_now=True)
    carriers = sf.stream_airport_carrier_rankings(spark, sf.FeedInput(feed), out, once, airports=airports)
    dests = sf.stream_airport_destination_rankings(spark, sf.FeedInput(feed), out, once, airports=airports)
    assert rows_of(carriers) == [("AAA", 1, "XX", 100.0), ("AAA", 2, "YY", 0.0)]
    assert rows_of(dests) == [("AAA", 1, "BBB", 100.0)]
    row = sf.airport_table(spark, airports).first()
    assert row["code"] == "AAA" and "XX" in str(row["top_carriers"]) and "BBB" in str(row["top_dest"])


@pytest.mark.parametrize("failing_write", range(1, 5))
def test_monitor_replays_a_batch_that_failed(spark, monkeypatch, failing_write):
    """The second batch spans 20 minutes and fails at one of its writes; a resumed run repeats it."""
    at = lambda minute, second=0: NOON + dt.timedelta(minutes=minute, seconds=second)
    report = lambda port, ts, tx: (ts, "s1", port, tx, 0, 0, 0, ts)
    batches = [[report(1, at(0), 10)], [(at(0), "s1", 2, 100, 0, 0, 0, at(0, 1)), report(1, at(20), 5)]]
    source = scratch_path(spark, "polls")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, _REPORT_DDL).coalesce(1).write.parquet(f"{source}/part-{i}")
    ports = spark.createDataFrame(
        [("s1", "edge", 1, "h1", "host"), ("s1", "edge", 2, "h2", "host")],
        "switch string, switch_role string, port_no int, peer string, peer_kind string")
    hosts = spark.createDataFrame([("h1", [100], "m1"), ("h2", [100], "m2")], "host string, vlans array<int>, mac string")
    out = scratch_path(spark, "monitor")
    start = lambda: stream_bandwidth_monitor(spark, f"{source}/part-*", ports, hosts, out, limits=RunLimits(available_now=True))
    write, calls = BatchTable.write, []

    def broken(self, df, batch_id):
        if batch_id == 1:
            calls.append(self.path)
            if len(calls) == failing_write:
                raise OSError("made-up failure")
        return write(self, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", broken)
    with pytest.raises(Exception):
        start()
    got = {(r["window_start"].minute, r["vlan"]): r["tx_bytes"] for r in start().collect()}
    assert got == {(0, 100): 110, (20, 100): 5}
    assert monitor_outputs(spark, out, ports, hosts)["hosts"].count() == 3


def test_damaged_archives_are_rejected_whole(spark, tmp_path):
    """Deliberately damaged archives beside a good one in a folder whose name has a space."""
    good = "Origin,Dest\nAAA,BBB\n"
    folder = tmp_path / "a b"
    folder.mkdir()
    for name in ("good", "flipped", "late"):
        with zipfile.ZipFile(folder / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("one.csv", good + ("CCC,DDD\n" * 50 if name == "flipped" else ""))
            zf.writestr("two.csv", b"Origin,Dest\n\xff\xfe,BBB\n" if name == "late" else good)
    damaged = bytearray((folder / "flipped.zip").read_bytes())
    damaged[40] ^= 0xFF
    (folder / "flipped.zip").write_bytes(damaged)
    locked = bytearray((folder / "good.zip").read_bytes())
    for signature, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        locked[locked.find(signature) + flags] |= 1  # marks the member as encrypted
    (folder / "locked.zip").write_bytes(locked)
    rows, rejects = ingest_archives(spark, str(tmp_path), ["Origin", "Dest"], scratch_path(spark, "ingest"))
    assert rows_of(rows) == [("AAA", "BBB")] * 2
    assert sorted(r["archive"].rsplit("/", 1)[1] for r in rejects.collect()) == ["flipped.zip", "late.zip", "locked.zip"]
