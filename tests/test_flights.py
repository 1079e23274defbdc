"""Flight reports: fixture cases for every on-time policy and quirk, plus expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import flights as fl
from cairn.plans import itineraries as it
from cairn.sources.tables import FLIGHT_COLUMNS
from tests.conftest import duck_rows, rows_of

SCHEMA = (
    "origin string, dest string, carrier string, airline_id string, flight_date date, flight_num int, "
    "dep_time int, dep_delay_minutes double, arr_delay double, carrier_delay double, cancelled double"
)


def flights_df(spark, rows):
    """Build a flights table from partial dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


D = dt.date(2008, 1, 1)


def test_endpoint_counts_fixture(spark):
    df = flights_df(spark, [
        {"origin": "OSL", "dest": "WRO"}, {"origin": "WRO", "dest": "OSL"}, {"origin": "WRO", "dest": "NYC"},
        {"origin": " ", "dest": ""}, {"origin": "wro", "dest": "NYC"},
    ])
    got = dict(fl.airport_popularity(df).collect())
    assert got == {"WRO": 3, "OSL": 2, "NYC": 2, "wro": 1}


def test_top_airports_keeps_ties_and_orders_best_first(spark):
    rows = [{"origin": "AAA", "dest": "BBB"}] * 5 + [{"origin": "CCC", "dest": "DDD"}] * 5 + [{"origin": "EEE", "dest": "FFF"}]
    got = [tuple(r) for r in fl.top_airports(flights_df(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, "AAA", 5), (2, "BBB", 5), (3, "CCC", 5)]


def _flag(spark, policy, rows):
    df = flights_df(spark, rows)
    return [r[0] for r in fl.on_time_flags(df).select(policy).collect()]


def test_arrival_batch_fixture(spark):
    rows = [{"arr_delay": 1451.0, "cancelled": 0.0}, {"arr_delay": None, "cancelled": 1.0},
            {"arr_delay": -2136.0, "cancelled": 0.0}, {"arr_delay": 0.0, "cancelled": 0.0},
            {"arr_delay": None, "cancelled": None}]
    assert _flag(spark, "arrival_batch", rows) == [0, 0, 1, 1, 1]


def test_carrier_batch_fixture(spark):
    rows = [{"carrier_delay": 23.0, "cancelled": 0.0}, {"carrier_delay": 0.0, "cancelled": 1.0},
            {"carrier_delay": 0.0, "cancelled": 0.0}, {"carrier_delay": -10.0, "cancelled": 0.0},
            {"carrier_delay": None, "cancelled": 0.0}, {"carrier_delay": None, "cancelled": None}]
    assert _flag(spark, "carrier_batch", rows) == [0, None, 1, 1, 1, None]


def test_departure_policies_fixture(spark):
    rows = [{"dep_delay_minutes": -1.0}, {"dep_delay_minutes": None}, {"dep_delay_minutes": 1.0}]
    assert _flag(spark, "departure_batch", rows) == [1, 0, 0]
    assert _flag(spark, "departure_stream", rows) == [1, None, 0]


def test_stream_policies(spark):
    rows = [{"airline_id": "1", "arr_delay": None, "cancelled": 0.0}, {"airline_id": " ", "arr_delay": -1.0, "cancelled": 0.0},
            {"airline_id": "1", "arr_delay": -1.0, "cancelled": None}, {"airline_id": "1", "arr_delay": 0.0, "cancelled": 0.0}]
    assert _flag(spark, "arrival_stream", rows) == [0, None, None, 1]
    rows = [{"carrier_delay": None, "cancelled": 0.0}, {"carrier_delay": 0.0, "cancelled": 0.0},
            {"carrier_delay": 2.0, "cancelled": 0.0}, {"carrier_delay": 0.0, "cancelled": 1.0}]
    assert _flag(spark, "carrier_stream", rows) == [None, 1, 0, None]


def test_carrier_rankings_fixture(spark):
    rows = [
        {"origin": "HOU", "carrier": "WN", "carrier_delay": -10.0, "cancelled": 0.0},
        {"origin": "HOU", "carrier": "AA", "carrier_delay": 0.0, "cancelled": 0.0},
        {"origin": "HOU", "carrier": "BB", "carrier_delay": 1.0, "cancelled": 0.0},
        {"origin": "BUF", "carrier": "PI", "carrier_delay": None, "cancelled": None},
    ]
    got = [tuple(r) for r in fl.airport_carrier_rankings(flights_df(spark, rows)).orderBy("origin", "rank").collect()]
    assert got == [("HOU", 1, "AA", 100.0), ("HOU", 2, "WN", 100.0), ("HOU", 3, "BB", 0.0)]


def test_destination_rate_batch_counts_null_as_late(spark):
    rows = [{"origin": "HOU", "dest": "LIT", "dep_delay_minutes": 0.0}] * 4 + [
        {"origin": "HOU", "dest": "LIT", "dep_delay_minutes": None}, {"origin": "HOU", "dest": "AAA", "dep_delay_minutes": 1.0}]
    got = {r["dest"]: r["pct"] for r in fl.route_on_time(flights_df(spark, rows)).collect()}
    assert got == {"LIT": 80.0, "AAA": 0.0}


def test_percentage_divides_first(spark):
    rows = [{"airline_id": "1", "arr_delay": -1.0, "cancelled": 0.0}] * 40 + [{"airline_id": "1", "arr_delay": 5.0, "cancelled": 0.0}] * 60
    assert fl.airline_on_time(flights_df(spark, rows)).collect()[0]["pct"] == (40 / 100) * 100


def test_mean_delay_truncates_toward_zero_and_lateness_floors(spark):
    rows = [{"origin": "A", "dest": "B", "arr_delay": -3.9}, {"origin": "A", "dest": "B", "arr_delay": -4.2},
            {"origin": "C", "dest": "D", "arr_delay": -1.0}, {"origin": "C", "dest": "D", "arr_delay": None},
            {"origin": "E", "dest": "F", "arr_delay": 16.0}, {"origin": "E", "dest": "F", "arr_delay": 3.5}]
    delay = {(r["origin"], r["dest"]): (r["n"], r["mean"]) for r in fl.route_mean_delay(flights_df(spark, rows)).collect()}
    assert delay == {("A", "B"): (2, -3), ("C", "D"): (1, -1), ("E", "F"): (2, 9)}
    late = {(r["origin"], r["dest"]): r["mean"] for r in fl.route_mean_lateness(flights_df(spark, rows)).collect()}
    assert late == {("A", "B"): 0, ("C", "D"): 0, ("E", "F"): 9}


def test_day_parts_noon_is_afternoon_and_year_is_a_date_test(spark):
    rows = [{"flight_date": D, "dep_time": 2321}, {"flight_date": D, "dep_time": 1200}, {"flight_date": D, "dep_time": 1159},
            {"flight_date": D, "dep_time": None}, {"flight_date": dt.date(2007, 12, 31), "dep_time": 2008, "flight_num": 2008}]
    got = [r["day_part"] for r in fl.day_parts(flights_df(spark, rows), 2008).collect()]
    assert got == ["PM", "PM", "AM", None]


def test_weekday_ranks_share_ties(spark):
    mon, tue, wed = dt.date(2008, 1, 7), dt.date(2008, 1, 8), dt.date(2008, 1, 9)
    rows = [{"flight_date": mon, "arr_delay": 0.0}, {"flight_date": tue, "arr_delay": 0.0},
            {"flight_date": wed, "arr_delay": 9.0}]
    got = sorted(tuple(r) for r in fl.weekday_on_time(flights_df(spark, rows)).collect())
    assert got == [(1, 1, 100.0, 1), (2, 1, 100.0, 1), (3, 1, 0.0, 3)]


def _leg(o, d, day, num, dep, arr, cancelled=0.0):
    return {"origin": o, "dest": d, "flight_date": day, "flight_num": num, "dep_time": dep, "arr_delay": arr, "cancelled": cancelled}


def test_itinerary_fixture_picks_best_afternoon_leg_with_noon_as_pm(spark):
    d1, d3 = dt.date(2008, 1, 1), dt.date(2008, 1, 3)
    rows = [_leg("NYC", "HOU", d1, 4, 1111, 5.0), _leg("HOU", "LIT", d3, 1, 1311, 16.0), _leg("HOU", "LIT", d3, 3, 1200, -10.0),
            _leg("HOU", "LIT", d3, 2, 2222, 10.0), _leg("HOU", "LIT", d3, 5, None, -50.0), _leg("HOU", "LIT", d3, 6, 1300, -60.0, 1.0)]
    got = [tuple(r) for r in it.two_leg_itineraries(flights_df(spark, rows)).collect()]
    assert got == [("NYC", "HOU", "LIT", d1, 1111, d3, 1200, 4, 3)]


def test_itineraries_airports_distinct_ignoring_case_and_year_end(spark):
    dec31, jan2 = dt.date(2008, 12, 31), dt.date(2009, 1, 2)
    rows = [_leg("WAW", "WRO", dec31, 1, 900, 0.0), _leg("WRO", "waw", jan2, 2, 1500, 0.0), _leg("WRO", "NYC", jan2, 3, 1500, 0.0),
            _leg("WRO", "WRO", dec31, 4, 900, 0.0), _leg("WAW", "WRO", dt.date(2007, 12, 31), 5, 900, 0.0),
            _leg("WRO", "NYC", dt.date(2008, 1, 2), 6, 1500, 0.0)]
    got = sorted(tuple(r) for r in it.two_leg_itineraries(flights_df(spark, rows)).collect())
    assert got == [("WAW", "WRO", "NYC", dec31, 900, jan2, 1500, 1, 3)]
    with_round = it.two_leg_itineraries(flights_df(spark, rows), round_trips=True)
    # Round trips skip the distinctness test entirely, so WRO->WRO also pairs twice.
    assert with_round.count() == 4


def test_best_leg_tie_breaks(spark):
    rows = [_leg("A", "B", D, 9, 800, -5.0), _leg("A", "B", D, 3, 800, -5.0), _leg("A", "B", D, 1, 900, -5.0),
            _leg("A", "B", D, 1, 900, -5.0)]
    got = [tuple(r) for r in it.best_legs(flights_df(spark, rows)).collect()]
    assert got == [("A", "B", D, "AM", 800, 3, -5.0)]


def test_distinct_legs_treats_null_as_equal(spark):
    rows = [_leg("A", "B", D, 1, None, None), _leg("A", "B", D, 1, None, None), _leg("a", "B", D, 1, None, None)]
    assert it.distinct_legs(flights_df(spark, rows)).count() == 2


def test_route_scorecard_columns_follow_their_reports(spark):
    rows = [{"origin": "A", "dest": "B", "carrier": "XX", "dep_delay_minutes": 0.0, "arr_delay": -7.0, "cancelled": 0.0},
            {"origin": "A", "dest": "B", "carrier": "YY", "dep_delay_minutes": 5.0, "arr_delay": 0.0, "cancelled": 0.0},
            {"origin": "A", "dest": "C", "carrier": "XX", "dep_delay_minutes": None, "arr_delay": None, "cancelled": 1.0}]
    got = sorted(tuple(r) for r in fl.route_scorecard(flights_df(spark, rows)).collect())
    assert got == [("A", "B", 2, 50.0, -3, 0, "XX"), ("A", "C", 1, 0.0, None, None, "XX")]


EXPECTED_SQL = [
    (fl.run_airport_popularity, fl.AIRPORT_POPULARITY_SQL), (fl.run_top_airports, fl.TOP_AIRPORTS_SQL),
    (fl.run_airline_on_time, fl.AIRLINE_ON_TIME_SQL), (fl.run_top_airlines, fl.TOP_AIRLINES_SQL),
    (fl.run_carrier_on_time, fl.CARRIER_ON_TIME_SQL), (fl.run_airport_carrier_rankings, fl.AIRPORT_CARRIER_RANKINGS_SQL),
    (fl.run_route_on_time, fl.ROUTE_ON_TIME_SQL), (fl.run_airport_destination_rankings, fl.AIRPORT_DESTINATION_RANKINGS_SQL),
    (fl.run_route_mean_lateness, fl.ROUTE_MEAN_LATENESS_SQL), (fl.run_route_mean_delay, fl.ROUTE_MEAN_DELAY_SQL),
    (fl.run_popularity_distribution, fl.POPULARITY_DISTRIBUTION_SQL), (fl.run_usable_flights, fl.USABLE_FLIGHTS_SQL),
    (fl.run_on_time_flags, fl.ON_TIME_FLAGS_SQL), (fl.run_day_parts, fl.DAY_PARTS_SQL),
    (fl.run_top_carriers_per_route, fl.TOP_CARRIERS_PER_ROUTE_SQL), (fl.run_weekday_on_time, fl.WEEKDAY_ON_TIME_SQL),
    (fl.run_on_time_policy_matrix, fl.ON_TIME_POLICY_MATRIX_SQL), (fl.run_route_scorecard, fl.ROUTE_SCORECARD_SQL),
    (fl.run_airport_profile, fl.AIRPORT_PROFILE_SQL), (it.run_best_legs, it.BEST_LEGS_SQL),
    (it.run_distinct_legs, it.DISTINCT_LEGS_SQL), (it.run_two_leg_itineraries, it.TWO_LEG_ITINERARIES_SQL),
]


@pytest.mark.parametrize("run,sql", EXPECTED_SQL, ids=[r.__name__ for r, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, data_dirs, run, sql):
    for d in data_dirs:
        assert rows_of(run(spark, d)) == duck_rows(sql, {"flights": os.path.join(d, "flights.parquet")}), d


def test_popularity_sums_to_twice_the_rows_minus_blanks(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "flights.parquet"))
    blanks = df.select(F.sum(F.col("origin").rlike("^\\s*$").cast("int") + F.col("dest").rlike("^\\s*$").cast("int"))).first()[0]
    total = fl.airport_popularity(df).agg(F.sum("n")).first()[0]
    assert total == 2 * df.count() - blanks
