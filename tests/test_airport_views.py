"""The airport table refreshed from monthly archives, and the live view of late arrivals."""

from __future__ import annotations

import datetime as dt

import pytest

from cairn.plans import airport_refresh
from cairn.plans.flights import airport_profile
from cairn.session import scratch_path
from cairn.sources import fs
from cairn.sources.flight_store import load_delivery, read_store
from cairn.streaming.flights import FeedInput
from cairn.streaming.runner import RunLimits
from cairn.streaming.watch import stream_airport_watch
from tests.conftest import rows_of
from tests.test_recovery import FEED
from tests.test_running_tables import archive

JUNE, JULY = dt.date(2008, 6, 5), dt.date(2008, 7, 1)


def test_refresh_equals_a_fresh_profile(spark, tmp_path, monkeypatch):
    """Made-up archives: two months, then a correction of one of them next to a damaged archive."""
    store, airports = scratch_path(spark, "store"), scratch_path(spark, "airports")
    archive(tmp_path / "first", "2008-06.zip", ("AAA", JUNE, "5.0"), ("CCC", JUNE, ""), (" ", JUNE, "1.0"))
    archive(tmp_path / "first", "2008-07.zip", ("AAA", JULY, "1.0"), ("DDD", JULY, "1.0"))
    refresh = lambda name: airport_refresh.refresh_airports(spark, str(tmp_path / name), store, airports)
    same = lambda: rows_of(airport_refresh.read_airports(spark, airports)) == rows_of(airport_profile(read_store(spark, store)))
    assert refresh("first").count() == 0 and same()

    archive(tmp_path / "second", "2008-06.zip", ("AAA", JUNE, "5.0"))
    (tmp_path / "second" / "2008-07.zip").write_bytes(b"PK\x03\x04 deliberately damaged")
    with monkeypatch.context() as broken:  # a run that fails once the store has its delivery
        broken.setattr(airport_refresh, "profile_of", lambda counts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh("second")
    for _ in range(2):
        assert refresh("second").count() == 1 and same()
    codes = {r["code"]: r["popularity"] for r in airport_refresh.read_airports(spark, airports).collect()}
    assert codes == {"AAA": 2, "BBB": 3, "DDD": 1}


def test_refresh_reads_only_months_loaded_since(spark, tmp_path):
    store, airports = scratch_path(spark, "store"), scratch_path(spark, "airports")
    archive(tmp_path / "first", "2008-06.zip", ("AAA", JUNE, "5.0"))
    archive(tmp_path / "second", "2008-07.zip", ("AAA", JULY, "5.0"))
    airport_refresh.refresh_airports(spark, str(tmp_path / "first"), store, airports)
    load_delivery(spark, str(tmp_path / "second"), store)
    fs.remove_tree(spark, f"{store}/load=0000000001/rows/month=2008-06")  # the flights of June are not there to be read
    counts = {r["code"]: r["popularity"] for r in airport_refresh.update_airports(spark, store, airports).collect()}
    assert counts == {"AAA": 2, "BBB": 2}


def test_windows_are_corrected_by_late_messages_after_a_restart(spark):
    """Made-up messages; the second run resumes, repeats a message and brings one that is hours late."""
    source, out = scratch_path(spark, "arrivals"), scratch_path(spark, "watch")
    past = spark.createDataFrame([("B", 5.0, 0.0), ("B", 0.0, 0.0), ("B", None, 0.0), ("B", None, 1.0), ("B", -1.0, 0.0)],
                                 "dest string, arr_delay double, cancelled double")
    at = lambda seconds: dt.datetime(2008, 1, 1, 12) + dt.timedelta(seconds=seconds)

    def deliver(name, *messages):
        rows = [("arrival", 0, offset, at(seconds), None, value) for offset, seconds, value in messages]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{source}/part-{name}")

    run = lambda: sorted(map(tuple, stream_airport_watch(spark, FeedInput(f"{source}/part-*", max_per_trigger=1), out, past,
                                                         RunLimits(available_now=True)).collect()))
    deliver("a", (0, 0, "A,B,XX,5.00,0.00"), (1, 9, "A,B,XX,0.00,0.00"), (2, 10, "A,C,XX,,0.00"), (3, 10, "A,B,XX,5.00,1.00"), (4, 0, "A,B"))
    first = [(at(-10), "B", 2, 1, 50.0), (at(0), "B", 2, 1, 50.0), (at(0), "C", 1, 1, None), (at(10), "C", 1, 1, None)]
    assert run() == sorted(first)
    deliver("b", (5, 7200, "A,C,XX,0.00,0.00"))
    deliver("c", (0, 0, "A,B,XX,5.00,0.00"), (6, 5, "A,B,YY,,0.00"))
    later = [(at(-10), "B", 3, 2, 50.0), (at(0), "B", 3, 2, 50.0), *first[2:], (at(7190), "C", 1, 0, None), (at(7200), "C", 1, 0, None)]
    assert run() == sorted(later)
    assert [r["msg_value"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["A,B"]
