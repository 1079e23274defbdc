"""Delay forecasts on later flights, and flights published as messages and decoded again."""

from __future__ import annotations

import datetime as dt
from statistics import mean, median

from pyspark.sql import functions as F

from cairn.plans.forecast import KNOWN, arrival_delay_forecast, run_arrival_delay_forecast
from cairn.plans.publish import FLIGHT_FEED_PUBLISH_SQL, flight_messages, publish_flights
from cairn.sources.records import DECODED_COLUMNS, LAYOUTS, decode_messages
from cairn.sources.tables import read_flights
from tests.conftest import duck_rows, rows_of


def test_forecasts_beat_the_median(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    rows = run_arrival_delay_forecast(spark, medium_dir).collect()
    since = dt.date(2008, 10, 1)
    assert len(rows) == flights.where((F.col("flight_date") >= since) & F.col("dep_delay_minutes").isNotNull()).count()
    assert all(r["forecast"] is not None and r["forecast"] == r["forecast"] for r in rows)
    usual = median(r[0] for r in flights.where((F.col("flight_date") < since) & F.col("arr_delay").isNotNull()).select("arr_delay").collect())
    known = [r for r in rows if r["arr_delay"] is not None]
    assert mean(abs(r["forecast"] - r["arr_delay"]) for r in known) <= 0.6 * mean(abs(usual - r["arr_delay"]) for r in known)
    seen = {}
    assert all(seen.setdefault(tuple(r[c] for c in KNOWN), r["forecast"]) == r["forecast"] for r in rows)


def test_new_codes_and_no_past(spark, small_dir):
    late = read_flights(spark, small_dir).where("flight_date >= '2008-10-01'").limit(50)
    assert arrival_delay_forecast(late).where("forecast <> dep_delay_minutes").count() == 0
    new = late.withColumns({c: F.lit("new") for c in ("origin", "dest", "carrier")})
    past = read_flights(spark, small_dir).where("flight_date < '2008-10-01'")
    got = arrival_delay_forecast(past.union(new))
    assert got.count() == new.where("dep_delay_minutes IS NOT NULL").count() and got.where("forecast IS NULL").count() == 0


def test_messages(spark, data_dirs):
    for folder in data_dirs:
        want = duck_rows(FLIGHT_FEED_PUBLISH_SQL, {"flights": f"{folder}/flights.parquet"})
        assert rows_of(flight_messages(read_flights(spark, folder))) == want


def test_numbers_in_messages(spark):
    row = [("A", "B", "C", None, dt.date(2008, 1, 2), 7, None, 0.125, -0.001, None, 1.0)]
    flights = spark.createDataFrame(row, "origin string, dest string, carrier string, airline_id string, flight_date date, "
                                         "flight_num int, dep_time int, dep_delay_minutes double, arr_delay double, carrier_delay double, cancelled double")
    got = dict(map(tuple, flight_messages(flights).collect()))
    assert got == {"endpoints": "A,B", "airline": ",0.00,1.00", "carrier": "A,C,0.13,,1.00", "departure": "A,0.13,B",
                   "route": "A,B,0.00", "leg": "A,B,2008-01-02,7,,0.00,1.00", "arrival": "A,B,C,0.00,1.00"}


def test_published_messages_decode_to_the_flights(spark, small_dir, tmp_path):
    flights = read_flights(spark, small_dir)
    publish_flights(flights, str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    assert feed.select("topic", "partition_id", "offset_no").distinct().count() == 7 * flights.count()
    decoded = decode_messages(feed)
    for topic, layout in LAYOUTS.items():
        assert set(layout) <= set(DECODED_COLUMNS)
        assert rows_of(decoded.where(F.col("topic") == topic).select(*layout)) == rows_of(flights.select(*layout))


def test_forecast_leaves_flights_where_they_are(spark, medium_dir):
    """The means of the codes are sent to the flights, also where the flights are too many to be sent."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = run_arrival_delay_forecast(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 4 and "hashpartitioning" not in plan
