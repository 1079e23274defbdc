"""Tables that grow by deliveries or streams: corrections, restarts and failures leave the right rows."""

from __future__ import annotations

import datetime as dt
import zipfile

from cairn.session import scratch_path
from cairn.sources import flight_store
from cairn.sources.flight_store import HEADERS, load_delivery, read_store
from cairn.streaming import flights as sf
from cairn.streaming.routes import stream_top_carriers_per_route
from cairn.streaming.runner import RunLimits
from tests.conftest import duck_rows, rows_of
from tests.test_recovery import FEED, NOON
from tests.test_streaming import split_feed

ONCE = RunLimits(available_now=True)


def archive(folder, name, *flights):
    """A made-up archive with (origin, date, arrival delay) rows."""
    folder.mkdir(exist_ok=True)
    lines = [",".join(HEADERS)] + [f'"{o}",BBB,XX,,{d},7,,0.0,{delay},,0.0' for o, d, delay in flights]
    with zipfile.ZipFile(folder / name, "w") as zf:
        zf.writestr("On_Time.csv", "\n".join(lines) + "\n")


def stored(spark, store):
    return rows_of(read_store(spark, store).select("origin", "flight_date", "arr_delay", "dep_time"))


def test_deliveries_replace_whole_months(spark, tmp_path):
    june, july = dt.date(2008, 6, 5), dt.date(2008, 7, 1)
    store = scratch_path(spark, "store")
    assert stored(spark, store) == []
    archive(tmp_path / "first", "2008-06.zip", ("A,1", june, "5.0"), ("A,1", june, "5.0"), (" ", june, ""))
    archive(tmp_path / "first", "2008-07.zip", ("C", july, "x"))
    assert load_delivery(spark, str(tmp_path / "first"), store).count() == 0
    assert stored(spark, store) == rows_of(spark.createDataFrame(
        [("A,1", june, 5.0, None), ("A,1", june, 5.0, None), (" ", june, None, None), ("C", july, None, None)],
        "origin string, flight_date date, arr_delay double, dep_time int"))

    archive(tmp_path / "second", "2008-06.zip", ("D", june, "1.0"))
    (tmp_path / "second" / "2008-07.zip").write_bytes(b"PK\x03\x04 deliberately damaged")
    archive(tmp_path / "second", "undated.zip", ("E", june, "1.0"))
    for _ in range(2):  # loading a delivery again changes nothing
        rejects = load_delivery(spark, str(tmp_path / "second"), store)
        assert sorted(r["archive"].rsplit("/", 1)[1] for r in rejects.collect()) == ["2008-07.zip", "undated.zip"]
        assert stored(spark, store) == [("C", july, None, None), ("D", june, 1.0, None)]

    # A load that failed before its list of months was written is not read.
    read_store(spark, store).write.parquet(f"{store}/load=0000000008/rows/month=2008-06")
    assert len(stored(spark, store)) == 2
    archive(tmp_path / "third", "2008-06.zip")
    load_delivery(spark, str(tmp_path / "third"), store)
    assert stored(spark, store) == [("C", july, None, None)]


def test_both_rankings_at_once_with_a_stop(spark, small_dir):
    feed, out = sf.FeedInput(split_feed(spark, small_dir), max_per_trigger=1), scratch_path(spark, "airports")
    sf.stream_airport_table(spark, feed, out, RunLimits(available_now=True, max_batches=1))
    sf.stream_airport_carrier_rankings(spark, feed, out, RunLimits(available_now=True, max_batches=1), airports=f"{out}/airport")
    want = duck_rows(sf.STREAM_AIRPORT_TABLE_SQL, {"flight_feed": f"{small_dir}/flight_feed.parquet"})
    assert rows_of(sf.stream_airport_table(spark, feed, out, ONCE)) == want


def test_one_ranking_alone_leaves_the_other_column_null(spark, small_dir):
    feed, out = sf.FeedInput(split_feed(spark, small_dir, 1)), scratch_path(spark, "airports")
    assert rows_of(sf.airport_table(spark, f"{out}/airport")) == []
    sf.stream_airport_destination_rankings(spark, feed, out, ONCE)
    rows = sf.airport_table(spark, f"{out}/airport").collect()
    assert rows and all(r["top_carriers"] is None and r["top_dest"] for r in rows)


def test_route_rankings_fall_and_go_on_after_a_stop(spark):
    """Made-up messages; the second run resumes and repeats one message of the first."""
    source, out = scratch_path(spark, "arrivals"), scratch_path(spark, "routes")

    def deliver(name, first, values):
        rows = [("arrival", 0, first + i, NOON, None, v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{source}/part-{name}")

    run = lambda: rows_of(stream_top_carriers_per_route(spark, sf.FeedInput(f"{source}/part-*", max_per_trigger=1), out, ONCE, k=2))
    deliver("a", 0, ["A,B,XX,0.00,0.00", "A,B,YY,5.00,0.00", "A,C,ZZ,,0.00", "A,B, ,0.00,0.00", "A,B,XX,0.00,1.00", "A,B,XX"])
    assert run() == [("A", "B", 1, "XX", 100.0), ("A", "B", 2, "YY", 0.0), ("A", "C", 1, "ZZ", 0.0)]
    deliver("b", 5, ["A,B,XX", "A,B,XX,9.00,0.00", "A,B,WW,-1.00,0.00"])
    deliver("c", 0, ["A,B,XX,0.00,0.00"])  # delivered again
    assert run() == [("A", "B", 1, "WW", 100.0), ("A", "B", 2, "XX", 50.0), ("A", "C", 1, "ZZ", 0.0)]
    assert [r["msg_value"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["A,B,XX"]


def test_large_months_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    """A made-up month of 200 flights, with about 20 for each task."""
    monkeypatch.setattr(flight_store, "TASK_ROWS", 20)
    archive(tmp_path / "first", "2008-06.zip", *[(f"A{i}", "2008-06-01", f"{i}.0") for i in range(200)])
    flight_store.load_delivery(spark, str(tmp_path / "first"), str(tmp_path / "store"))
    assert len(list((tmp_path / "store").glob("load=*/rows/month=2008-06/*.parquet"))) >= 8
    assert sorted(r["arr_delay"] for r in flight_store.read_store(spark, str(tmp_path / "store")).collect()) == list(range(200))
