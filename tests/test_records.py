"""Positional records, feed decoding and quarantine, feature lines, zip archives."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from cairn.sources import archives
from cairn.sources.archives import ingest_archives, snake_case
from cairn.sources.features import named_feature_rejects, parse_labelled_features, parse_named_features
from cairn.sources.records import LAYOUTS, parse_records, record_rejects
from tests.conftest import rows_of

def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")

def test_leg_records(spark):
    df = lines(spark, ["GRB,EYE,2007-12-20,6663,1835,,0.00", "A,B,2008-02-30,12,9.5,16.00,",
                       "A,B,2008-01-01,1,2,3", "A,B,2008-01-01,1,2,3,4,5", "a , b,2008-1-1,x,0010,1.0O,1"])
    got = [tuple(r) for r in parse_records(df, LAYOUTS["leg"]).collect()]
    assert got == [("GRB", "EYE", dt.date(2007, 12, 20), 6663, 1835, None, 0.0),
                   ("A", "B", None, 12, None, 16.0, None),
                   ("a ", " b", None, None, 10, None, 1.0)]
    assert sorted(r["fields"] for r in record_rejects(df, LAYOUTS["leg"]).collect()) == [6, 8]

def feed_df(spark, rows):
    ts = dt.datetime(2016, 1, 20, 9, 0, 0)
    full = [(t, p, o, ts, None, v) for t, p, o, v in rows]
    return spark.createDataFrame(full, "topic string, partition_id int, offset_no bigint, event_ts timestamp, msg_key string, msg_value string")

# Made-up feed messages for the test, including malformed ones.
MESSAGES = [
    ("endpoints", 0, 0, "ABC,DEF"), ("endpoints", 0, 0, "ABC,DEF"), ("airline", 1, 0, "19805,-4.00,0.00"),
    ("carrier", 0, 1, "HOU,WN,,-10.00,0.00"), ("departure", 2, 5, "HOU,1.00,LIT"), ("route", 0, 2, "HOU,LIT,"),
    ("leg", 0, 3, "heartbeat"), ("route", 0, 3, ""), ("weather", 0, 0, "sunny"), ("airline", 1, 1, "1,2"),
]

def test_feature_lines(spark):
    df = spark.createDataFrame([('"Car A",1,2,3',), ('Car B,1.5,2,3',), ('"C",1,n/a,3',), ('"D",1,,3',), ('"E",1,2',)],
                               "line string")
    assert [tuple(r) for r in parse_named_features(df, 3).collect()] == [("Car A", [1.0, 2.0, 3.0]), ("Car B", [1.5, 2.0, 3.0])]
    assert named_feature_rejects(df, 3).count() == 3

def test_labelled_lines_keep_label_out(spark):
    df = spark.createDataFrame([(1, "train", "0,1.5,1"), (2, "test", "2,0,0"), (3, "test", "2,,1"), (4, "train", "1,2,2")],
                               "sample_id bigint, split string, line string")
    got = [tuple(r) for r in parse_labelled_features(df, 2).collect()]
    assert got == [(1, "train", [0.0, 1.5], 1), (2, "test", [2.0, 0.0], 0)]

def test_snake_case():
    assert [snake_case(c) for c in ["Origin", "FlightDate", "ArrDelay", "UniqueCarrier"]] == [
        "origin", "flight_date", "arr_delay", "unique_carrier"]

def test_archive_ingest(spark, tmp_path):
    root = tmp_path / "archives"
    (root / "a" / "b").mkdir(parents=True)
    header = "Origin,Dest,FlightDate,ArrDelay,Cancelled\n"
    with zipfile.ZipFile(root / "a" / "one.zip", "w") as zf:
        zf.writestr("part1.csv", header + "AAA,BBB,2008-01-01,16.0,0.0\nAAA,BBB,2008-01-01,16.0,0.0\n")
        zf.writestr("notes.txt", "not data\n")
    with zipfile.ZipFile(root / "a" / "b" / "two.zip", "w") as zf:
        zf.writestr("data.csv.txt", "Dest,Origin,ArrDelay,FlightDate\nZZZ, YY,,2008-02-02\n")
    (root / "a" / "bad.zip").write_bytes(b"PK\x03\x04 made-up truncated archive")
    (root / "readme.txt").write_text("skip me")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/test-ingest-{uuid.uuid4().hex[:8]}"
    rows, rejects = ingest_archives(spark, str(root), ["Origin", "Dest", "FlightDate", "ArrDelay"], out)
    assert rows.columns == ["origin", "dest", "flight_date", "arr_delay"]
    assert rows_of(rows) == sorted([("AAA", "BBB", "2008-01-01", "16.0"), ("AAA", "BBB", "2008-01-01", "16.0"),
                                    (" YY", "ZZZ", "2008-02-02", "")], key=repr)
    assert [r["archive"].rsplit("/", 1)[-1] for r in rejects.collect()] == ["bad.zip"]


def test_archives_are_parsed_in_blocks(monkeypatch):
    """Made-up members: only rows from a block with a short or long row on are read one by one."""
    monkeypatch.setattr(archives, "BLOCK_BYTES", 1000)
    plain = [[str(i), f'{i},"x"\n' if i % 7 == 0 else "", "é"] for i in range(2000)]
    odd = [["a"], ["b", "", "c", "surplus"], ["d", "e", "f"]]
    with zipfile.ZipFile(io.BytesIO(), "w") as zf:
        for name, rows in (("plain", plain), ("odd", plain + odd), ("empty", [])):
            text = io.StringIO(newline="")
            csv.writer(text).writerows([["x", "y", "z"], *rows])
            zf.writestr(name, text.getvalue() + "\n")
        read = lambda name: [r for c in archives._chunks(zf, name, 3, [2, 0]) for r in zip(*(a.to_pylist() for a in c))]
        assert read("odd") == [(r[2], r[0]) for r in plain] + [(None, "a"), ("c", "b"), ("f", "d")]
        assert read("empty") == []
        monkeypatch.setattr(archives.csv, "reader", None)
        assert read("plain") == [(r[2], r[0]) for r in plain]
