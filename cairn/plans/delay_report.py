"""Punctuality by carrier, origin and month with all subtotals, and exact percentiles of the delays.

Delays are whole minutes, so a group has few different ones. Flights are first counted for each delay; subtotals
and percentiles come from these counts, and no group's delays are ever gathered or sorted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_flights

GROUP = ["carrier", "origin", "month"]


def delay_report(flights: DataFrame) -> DataFrame:
    """(carrier, origin, month, flights, cancelled, median_delay, p90_delay), NULL in the first three meaning all.

    A percentile is the least arrival delay that the share of flights with one stays within; NULL without any.
    """
    counted = flights.groupBy("carrier", "origin", F.trunc("flight_date", "month").alias("month"), "arr_delay").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cancelled") == 1.0).alias("c"))
    # Each count belongs to its own group and to the subtotals that leave out some of the columns.
    kept = [F.array(*[F.lit(bool(mask >> i & 1)) for i in range(3)]) for mask in range(8)]
    parts = counted.withColumn("kept", F.explode(F.array(*kept))).groupBy(
        "kept", *[F.when(F.col("kept")[i], F.col(c)).alias(c) for i, c in enumerate(GROUP)], "arr_delay").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"))
    known = F.when(F.col("arr_delay").isNotNull(), F.col("n"))
    group = Window.partitionBy("kept", *GROUP)
    placed = parts.withColumns({"within": F.sum(known).over(group.orderBy("arr_delay")), "all": F.sum(known).over(group)})
    least = lambda tenths: F.min(F.when(F.col("within") * 10 >= F.col("all") * tenths, F.col("arr_delay")))
    return placed.groupBy("kept", *GROUP).agg(
        F.sum("n").alias("flights"), F.sum("c").alias("cancelled"), least(5).alias("median_delay"), least(9).alias("p90_delay")).drop("kept")


def run_delay_report(spark, data_dir, output=None):
    return delay_report(read_flights(spark, data_dir))


# Expected-result SQL (DuckDB) over a view ``flights``.

DELAY_REPORT_SQL = """
SELECT carrier, origin, month, n AS flights, c AS cancelled, d[(len(d) + 1) // 2] AS median_delay, d[(9 * len(d) + 9) // 10] AS p90_delay
FROM (SELECT carrier, origin, month, count(*)::BIGINT AS n, count(*) FILTER (cancelled = 1.0)::BIGINT AS c,
             list_sort(list(arr_delay) FILTER (arr_delay IS NOT NULL)) AS d
      FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month FROM flights)
      GROUP BY CUBE (carrier, origin, month))
"""
