"""Property checks: the on-time flags against a plain statement of the rules, and results
that do not depend on how the input is partitioned."""

from __future__ import annotations

import random

from cairn.plans import flights as fl
from tests.conftest import rows_of
from tests.test_flights import flights_df


def python_flags(r):
    def blank(x):
        return x is None or x.strip() == ""

    c, arr, car, dep = r["cancelled"], r["arr_delay"], r["carrier_delay"], r["dep_delay_minutes"]
    flew = c == 0.0
    return (
        0 if (c == 1.0 or (arr is not None and arr > 0)) else 1,
        (1 if (arr is not None and arr <= 0) else 0) if flew and not blank(r["airline_id"]) else None,
        (0 if (car is not None and car > 0) else 1) if flew else None,
        (1 if (car <= 0) else 0) if flew and car is not None else None,
        1 if (dep is not None and dep <= 0) else 0,
        (1 if dep <= 0 else 0) if dep is not None else None,
    )


def test_flags_follow_the_rules_on_random_rows(spark):
    rng = random.Random(11)

    def maybe(values):
        return rng.choice(values + [None])

    rows = [
        {"origin": "A", "dest": "B", "carrier": "C", "airline_id": maybe(["1", "", " ", "22"]),
         "cancelled": maybe([0.0, 1.0]), "arr_delay": maybe([-5.0, 0.0, 3.0]),
         "carrier_delay": maybe([-1.0, 0.0, 7.0]), "dep_delay_minutes": maybe([0.0, 2.0])}
        for _ in range(400)
    ]
    got = [tuple(r)[5:] for r in fl.on_time_flags(flights_df(spark, rows)).collect()]
    assert got == [python_flags(r) for r in rows]


def test_rankings_do_not_depend_on_partitioning(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/flights.parquet")
    one = rows_of(fl.airport_carrier_rankings(df.repartition(1)))
    many = rows_of(fl.airport_carrier_rankings(df.repartition(13, "carrier")))
    assert one == many
    assert rows_of(fl.top_airports(df.repartition(1))) == rows_of(fl.top_airports(df.repartition(9)))
