"""Forecasts of arrival delays from what is known when a flight departs (Spark ML)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import StepTables
from cairn.sources.tables import read_flights

KNOWN = ["origin", "dest", "carrier", "airline_id", "flight_date", "flight_num", "dep_time", "dep_delay_minutes"]
CODES = ["origin", "dest", "carrier", "hour"]
#: So many flights at the overall mean are added to each code's own, so that rare codes stay near it.
PRIOR = 50


def arrival_delay_forecast(flights: DataFrame, since: dt.date = dt.date(2008, 10, 1)) -> DataFrame:
    """The flights from `since` on whose departure delay is known, without what is only known later but
    arr_delay, plus forecast: how many minutes late each will arrive, negative when early.

    A linear regression learns from the earlier flights with an arrival delay. Besides the departure delay it
    reads how much time flights of the same origin, destination, carrier and hour made up or lost on average;
    a code that was not seen before counts as average. Without earlier flights the forecast is the departure delay.
    """
    hour = F.coalesce(F.floor(F.col("dep_time") / 100).cast("string"), F.lit("none"))
    rows = flights.where("dep_delay_minutes IS NOT NULL").withColumn("hour", hour)
    past = rows.where((F.col("flight_date") < F.lit(since)) & F.col("arr_delay").isNotNull())
    lost = F.col("arr_delay") - F.col("dep_delay_minutes")
    overall = past.agg(F.avg(lost)).first()[0]
    asked = rows.where(F.col("flight_date") >= F.lit(since))
    if overall is None:
        return asked.select(*KNOWN, "arr_delay", F.col("dep_delay_minutes").alias("forecast"))
    steps = StepTables(flights.sparkSession, "means")
    for code in CODES:
        own = (F.sum(lost) + PRIOR * overall) / (F.count(F.lit(1)) + PRIOR)
        # Read back with its known, small size, it is sent to the flights, which stay where they are.
        means = steps.keep(past.groupBy(code).agg(own.alias(f"lost_{code}")))
        rows = rows.join(means, code, "left").fillna(overall, [f"lost_{code}"])
    ready = VectorAssembler(inputCols=["dep_delay_minutes", *[f"lost_{c}" for c in CODES]], outputCol="features").transform(rows)
    train = ready.where((F.col("flight_date") < F.lit(since)) & F.col("arr_delay").isNotNull())
    model = LinearRegression(labelCol="arr_delay", predictionCol="forecast", regParam=1e-3, solver="normal").fit(train)
    return model.transform(ready.where(F.col("flight_date") >= F.lit(since))).select(*KNOWN, "arr_delay", "forecast")


def run_arrival_delay_forecast(spark, data_dir, output=None):
    result = arrival_delay_forecast(read_flights(spark, data_dir))
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result
