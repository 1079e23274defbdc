"""Flight records as messages of the feed that the streaming jobs read.

One scan of the flights gives the messages of all topics. They go to a folder of Parquet files with the
feed's columns, or to Kafka topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.sources.records import FIELD_TYPES, LAYOUTS
from cairn.sources.tables import read_flights


def field_text(name: str) -> Column:
    """A column as the text of a message field: delays with two decimals, NULL as an empty field."""
    value = F.col(name)
    if FIELD_TYPES[name] == "double":
        value = value.try_cast("decimal(38,2)")  # rounds halves away from zero and has no negative zero
    elif FIELD_TYPES[name] == "date":
        value = F.date_format(value, "yyyy-MM-dd")
    return F.coalesce(value.cast("string"), F.lit(""))


def flight_messages(flights: DataFrame, topics: Sequence[str] = tuple(LAYOUTS)) -> DataFrame:
    """(topic, msg_value): a message of every flight for each of `topics`, fields in the topic's order."""
    value = lambda topic: F.array_join(F.array(*[field_text(f) for f in LAYOUTS[topic]]), ",")
    each = [F.struct(F.lit(t).alias("topic"), value(t).alias("msg_value")) for t in topics]
    return flights.select(F.explode(F.array(*each)).alias("m")).select("m.*")


def publish_flights(flights: DataFrame, target: str, topics: Sequence[str] = tuple(LAYOUTS), target_format: str = "parquet") -> None:
    """Publish the flights' messages: to a new folder, or to the Kafka servers `target` with format kafka.

    In a folder, a message's partition is that of the task that wrote it, where offsets rise.
    """
    messages = flight_messages(flights, topics)
    if target_format == "kafka":
        messages.select("topic", F.col("msg_value").alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", target).save()
        return
    place = F.monotonically_increasing_id()
    messages.select(
        "topic", F.shiftright(place, 33).cast("int").alias("partition_id"), place.bitwiseAND((1 << 33) - 1).alias("offset_no"),
        F.current_timestamp().alias("event_ts"), F.lit(None).cast("string").alias("msg_key"), "msg_value",
    ).write.mode("errorifexists").parquet(target)


def run_flight_feed_publish(spark, data_dir, output=None, topics=tuple(LAYOUTS), target_format="parquet"):
    """Publish the flights table; returns the published messages (topic, msg_value)."""
    target = output or scratch_path(spark, "feed")
    publish_flights(read_flights(spark, data_dir), target, topics, target_format)
    return spark.read.parquet(target).select("topic", "msg_value") if target_format == "parquet" else None


# Expected-result SQL (DuckDB) over a view ``flights``.


def _field_sql(name: str) -> str:
    kind = FIELD_TYPES[name]
    value = f"CAST({name} AS DECIMAL(38, 2))" if kind == "double" else name
    return f"coalesce(CAST({value} AS VARCHAR), '')"


FLIGHT_FEED_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, {" || ',' || ".join(map(_field_sql, layout))} AS msg_value FROM flights"
    for topic, layout in LAYOUTS.items())
