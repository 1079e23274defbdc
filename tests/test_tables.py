"""Keyed tables, column upserts, lookups, routed leg storage and key/value files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cairn.plans import itineraries as it
from cairn.plans import tables as tb
from cairn.sources.keyed import KeyedTable, lookup
from cairn.sources.kvtext import read_kv_text, write_kv_text
from cairn.sources.widecolumn import put_cells, scan_column
from cairn.streaming.batches import BatchTable
from tests.conftest import duck_rows, rows_of


def fresh(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_upsert_last_write_wins_and_is_idempotent(spark):
    t = KeyedTable(spark, fresh(spark, "kt"), ["k"])
    batch1 = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("a", 3, "z")], "k string, o int, v string")
    t.upsert(batch1, order=["o"])
    batch2 = spark.createDataFrame([("b", 0, "w"), ("c", 1, None)], "k string, o int, v string")
    once = rows_of(t.upsert(batch2, order=["o"]))
    assert once == [("a", 3, "z"), ("b", 0, "w"), ("c", 1, None)]
    assert rows_of(t.upsert(batch2, order=["o"])) == once


def test_daily_batches_in_one_step_equal_applying_each_day(spark):
    D = dt.date
    rows = [("A", "B", D(2008, 1, 1), 900, 5), ("A", "B", D(2008, 1, 1), None, 7), ("A", "B", D(2008, 1, 2), None, 1),
            ("A", "B", D(2008, 1, 2), None, 3), ("C", "D", D(2008, 1, 1), 2400, 1), ("C", "D", D(2008, 1, 1), 100, 9)]
    updates = spark.createDataFrame(rows, "origin string, dest string, flight_date date, dep_time int, flight_num int")
    step = KeyedTable(spark, fresh(spark, "daily"), ["origin", "dest"])
    for day in sorted({r[2] for r in rows}):
        last = tb.apply_batch(step, updates.where(F.col("flight_date") == day))
    again = tb.apply_batch(step, updates.where(F.col("flight_date") == D(2008, 1, 2)))
    assert rows_of(again) == rows_of(last)
    one = tb.apply_daily_batches(KeyedTable(spark, fresh(spark, "oneshot"), ["origin", "dest"]), updates, truncate=True)
    assert rows_of(one) == rows_of(last) == [("A", "B", D(2008, 1, 2), None, 3), ("C", "D", D(2008, 1, 1), 2400, 1)]


def test_column_upsert_laws(spark):
    t = KeyedTable(spark, fresh(spark, "airport"), ["code"])
    t.replace(spark.createDataFrame([("AAA", 5, ["X"]), ("BBB", 7, None)], "code string, popularity bigint, top_dest array<string>"))
    new = spark.createDataFrame([("AAA", None), ("CCC", ["Y", "Z"])], "code string, top_dest array<string>")
    once = rows_of(t.update_columns(new))
    assert once == [("AAA", 5, None), ("BBB", 7, None), ("CCC", None, ("Y", "Z"))]
    assert rows_of(t.update_columns(new)) == once
    added = rows_of(t.update_columns(spark.createDataFrame([("BBB", ["Q"])], "code string, top_carriers array<string>")))
    assert ("BBB", 7, None, ("Q",)) in added and ("AAA", 5, None, None) in added


def test_kv_text_roundtrip_keeps_padding_and_case(spark):
    path = fresh(spark, "kv")
    df = spark.createDataFrame([("ab c", 1), (" x", 2), ("low", 3)], "airport string, n bigint")
    write_kv_text(df, path, "airport", "n")
    schema = StructType([StructField("airport", StringType()), StructField("n", LongType())])
    assert rows_of(read_kv_text(spark, path, schema)) == rows_of(df)


def test_routed_leg_store_reads_back_best_legs_and_one_folder(spark, small_dir):
    path = fresh(spark, "legs")
    back = it.run_routed_leg_store(spark, small_dir, path)
    best = it.run_best_legs(spark, small_dir)
    assert rows_of(back) == rows_of(best)
    row = best.where(F.col("day_part") == "AM").first()
    folder = spark.read.parquet(f"{path}/day_part=AM/flight_date={row['flight_date']}")
    want = best.where((F.col("day_part") == "AM") & (F.col("flight_date") == row["flight_date"]))
    assert folder.count() == want.count()


def test_lookup_by_key_prefix_ignores_repeats_and_absent_keys(spark, small_dir):
    best = it.run_best_legs(spark, small_dir)
    some = best.select("origin", "flight_date").limit(3)
    keys = some.unionByName(some).unionByName(
        spark.createDataFrame([("QQQ9", dt.date(2008, 3, 1))], "origin string, flight_date date"))
    got = lookup(best, keys)
    assert got.columns == best.columns
    assert rows_of(got) == rows_of(best.join(some.distinct(), ["origin", "flight_date"], "left_semi").select(*best.columns))


def test_wide_column_put_replaces_cells_and_scans_in_key_order(spark):
    path = fresh(spark, "cells")
    cells = spark.createDataFrame([("h2", "identity", "mac", "m2"), ("h1", "identity", "mac", "m1"),
                                   ("h1", "tenancy", "count", "1")], "row_key string, family string, qualifier string, value string")
    put_cells(spark, path, cells)
    stored = put_cells(spark, path, spark.createDataFrame([("h1", "identity", "mac", "m1b")], cells.schema))
    assert [tuple(r) for r in scan_column(stored, "identity", "mac").collect()] == [("h1", "m1b"), ("h2", "m2")]


def test_keyed_upsert_and_column_upsert_match_expected_sql(spark, data_dirs):
    for d in data_dirs:
        fl = {"flights": os.path.join(d, "flights.parquet")}
        assert rows_of(tb.run_keyed_upsert(spark, d)) == duck_rows(tb.KEYED_UPSERT_SQL, fl)
        assert rows_of(tb.run_column_upsert(spark, d)) == duck_rows(tb.COLUMN_UPSERT_SQL, fl)


@pytest.mark.parametrize("month_of", [None, "d"])
def test_newest_batch_wins_repeats_are_harmless_and_filters_prune(spark, month_of):
    schema = "k string, d date, v int"
    table = BatchTable(spark, fresh(spark, "batches"), ["k", "d"], schema, month_of)
    d1, d2 = dt.date(2008, 1, 1), dt.date(2008, 2, 2)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([("a", d1, 1), ("b", d2, 1)], schema), 0)
    for _ in range(2):
        table.write(spark.createDataFrame([("a", d1, None)], schema), 1)
    table.write(spark.createDataFrame([], schema), 2)
    assert rows_of(table.read()) == [("a", d1, None), ("b", d2, 1)]
    assert rows_of(table.read(F.col("d") == d2)) == [("b", d2, 1)]
    assert rows_of(table.read(before=1)) == [("a", d1, 1), ("b", d2, 1)]
    if month_of:
        filtered = table.read(F.col("month") == dt.date(2008, 2, 1))
        assert rows_of(filtered) == [("b", d2, 1)]
        assert "PartitionFilters: [isnotnull(month" in filtered._jdf.queryExecution().toString()


def test_airport_profile_writers_own_their_columns(spark, small_dir):
    from cairn.plans import flights as fl

    path = fresh(spark, "profile")
    stored = fl.run_airport_profile(spark, small_dir, path)
    assert rows_of(stored.select("code", "popularity", "top_carriers", "top_dest")) == rows_of(
        fl.run_airport_profile(spark, small_dir))
    before = rows_of(stored.select("code", "popularity", "top_dest"))
    again = fl.run_airport_carrier_rankings(spark, small_dir, path)
    assert again.count() > 0
    after = KeyedTable(spark, path, ["code"]).read()
    assert rows_of(after.select("code", "popularity", "top_dest")) == before
