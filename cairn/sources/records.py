"""Positional comma-separated flight records and broker messages.

A record is accepted when splitting on commas, keeping trailing empty fields,
gives exactly its layout's field count; otherwise it is quarantined with its text.
Text fields are kept as stored; numbers, integers and dates that do not parse
become NULL (a blank field is missing, not an error). The schema is fixed by the
layout - nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.numbers import parse_double, parse_int, parse_iso_date

# Field layouts of the feed topics, in field order.
LAYOUTS: dict[str, list[str]] = {
    "endpoints": ["origin", "dest"],
    "airline": ["airline_id", "arr_delay", "cancelled"],
    "carrier": ["origin", "carrier", "dep_delay_minutes", "carrier_delay", "cancelled"],
    "departure": ["origin", "dep_delay_minutes", "dest"],
    "route": ["origin", "dest", "arr_delay"],
    "leg": ["origin", "dest", "flight_date", "flight_num", "dep_time", "arr_delay", "cancelled"],
    "arrival": ["origin", "dest", "carrier", "arr_delay", "cancelled"],
}

FIELD_TYPES: dict[str, str] = {
    "origin": "string",
    "dest": "string",
    "carrier": "string",
    "airline_id": "string",
    "flight_date": "date",
    "flight_num": "int",
    "dep_time": "int",
    "dep_delay_minutes": "double",
    "arr_delay": "double",
    "carrier_delay": "double",
    "cancelled": "double",
}

DECODED_COLUMNS = list(FIELD_TYPES)
FEED_ID = ["topic", "partition_id", "offset_no"]


def typed(field: Column, name: str) -> Column:
    """One text field converted to the fixed type of column ``name``."""
    t = FIELD_TYPES[name]
    if t == "string":
        return field
    if t == "double":
        return parse_double(field)
    if t == "int":
        return parse_int(field)
    if t == "date":
        return parse_iso_date(field)
    raise ValueError(t)


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def parse_records(lines: DataFrame, layout: Sequence[str], value_col: str = "value") -> DataFrame:
    """Typed rows of the accepted lines, columns in ``layout`` order."""
    f = _fields(F.col(value_col))
    ok = lines.select(f.alias("_f")).where(F.size("_f") == len(layout))
    return ok.select(*[typed(F.col("_f")[i], name).cast(FIELD_TYPES[name]).alias(name) for i, name in enumerate(layout)])


def record_rejects(lines: DataFrame, layout: Sequence[str], value_col: str = "value") -> DataFrame:
    """(line, fields): lines whose field count differs from the layout, text unchanged."""
    n = F.size(_fields(F.col(value_col)))
    return lines.where(n != len(layout)).select(F.col(value_col).alias("line"), n.cast("int").alias("fields"))


def expected_fields(topic: Column) -> Column:
    """The field count of a topic's layout; NULL for an unknown topic."""
    expr = None
    for name, layout in LAYOUTS.items():
        expr = (F.when(topic == name, F.lit(len(layout))) if expr is None else expr.when(topic == name, F.lit(len(layout))))
    return expr


def decode_messages(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Decode accepted messages of any topic into the union of all layout columns.

    Columns absent from a message's layout are NULL. Message identity and
    ``event_ts`` are kept. Redeliveries are not removed here (see the callers).
    """
    src = feed if topics is None else feed.where(F.col("topic").isin(list(topics)))
    f = _fields(F.col("msg_value"))
    staged = src.select(*FEED_ID, "event_ts", f.alias("_f")).where(
        F.size("_f") == expected_fields(F.col("topic"))
    )
    cols = []
    for name in DECODED_COLUMNS:
        expr = None
        for topic, layout in LAYOUTS.items():
            if topics is not None and topic not in topics:
                continue
            if name in layout:
                v = typed(F.col("_f")[layout.index(name)], name)
                expr = F.when(F.col("topic") == topic, v) if expr is None else expr.when(F.col("topic") == topic, v)
        cols.append((expr if expr is not None else F.lit(None)).cast(FIELD_TYPES[name]).alias(name))
    return staged.select(
        F.col("topic"), F.col("partition_id").cast("int"), F.col("offset_no").cast("long"), "event_ts", *cols
    )


def message_rejects(feed: DataFrame) -> DataFrame:
    """(topic, partition_id, offset_no, msg_value, fields, expected) of messages that cannot be decoded."""
    n = F.size(_fields(F.col("msg_value"))).cast("int")
    exp = expected_fields(F.col("topic")).cast("int")
    return feed.select(*FEED_ID, "msg_value", n.alias("fields"), exp.alias("expected")).where(
        F.col("expected").isNull() | (F.col("fields") != F.col("expected"))
    )


# ----------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over a view ``flight_feed``: every unique accepted message decoded.
# ----------------------------------------------------------------------------------


def _typed_sql(field: str, name: str) -> str:
    t = FIELD_TYPES[name]
    if t == "string":
        return field
    if t == "double":
        return (f"CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({field} AS DOUBLE) END")
    if t == "int":
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS INTEGER) END"
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({field} AS DATE) END"


def _decoded_sql(table: str = "flight_feed") -> str:
    expected = "CASE topic " + " ".join(f"WHEN '{t}' THEN {len(l)}" for t, l in LAYOUTS.items()) + " END"
    cols = []
    for name in DECODED_COLUMNS:
        arms = [f"WHEN '{t}' THEN {_typed_sql(f'f[{l.index(name) + 1}]', name)}" for t, l in LAYOUTS.items() if name in l]
        cols.append(f"(CASE topic {' '.join(arms)} END)::{FIELD_TYPES[name].upper()} AS {name}")
    return f"""
SELECT topic, partition_id, offset_no, event_ts, {', '.join(cols)}
FROM (SELECT DISTINCT topic, partition_id, offset_no, event_ts, msg_value, string_split(msg_value, ',') AS f
      FROM {table})
WHERE len(f) = {expected}
"""


DECODED_FEED_SQL = _decoded_sql()
DECODED_ARRIVALS_SQL = _decoded_sql("arrival_feed")


def read_records(spark, path: str, layout: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of headerless positional text files under ``path`` (split only at newlines)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_records(lines, layout), record_rejects(lines, layout)
