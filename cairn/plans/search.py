"""A word index of titles, stored as a table, and searches that read only the index.

The rows of a word lie together in one of `SLOTS` folders, sorted by word, so that a search opens the folders of
its words and skips most of their row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import delimiter_token_array
from cairn.plans.text import drop_stop_words, stop_list
from cairn.sources.tables import read_table

SLOTS = 256


def title_index(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(word, title_id, positions, titles): where each word stands in each title, and how many titles hold it.

    Tokens are numbered from 1. Stop words have no rows, but the tokens after them keep their numbers.
    """
    tokens = titles.select("title_id", F.posexplode(delimiter_token_array("title")).alias("at", "word"))
    kept = drop_stop_words(tokens.withColumn("at", F.col("at") + 1), stop_words, "word")
    places = kept.groupBy("word", "title_id").agg(F.sort_array(F.collect_list("at")).alias("positions"))
    held = places.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    return places.join(held, "word").select("word", "title_id", "positions", "titles")


def _slot(word: str | Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def write_title_index(index: DataFrame, stop_words: DataFrame, path: str) -> None:
    """Write an index and its stop words to `path`, which must not exist.

    The rows of a frequent word are spread over as many tasks as its titles need.
    """
    spread = F.pmod(F.xxhash64("title_id"), F.ceil(F.col("titles") / 1_000_000))
    laid_out = index.withColumn("slot", _slot("word")).repartition("slot", spread).sortWithinPartitions("slot", "word", "title_id")
    stop_list(stop_words).write.parquet(f"{path}/stops")
    laid_out.write.partitionBy("slot").parquet(f"{path}/words")


def _query_words(spark: SparkSession, path: str, text: str) -> dict[str, list[int]]:
    """The places of each word of a query, without the index's stop words."""
    query = spark.range(1).select(F.posexplode(delimiter_token_array(F.lit(text))).alias("at", "word"))
    places: dict[str, list[int]] = {}
    for row in query.join(spark.read.parquet(f"{path}/stops"), "word", "left_anti").collect():
        places.setdefault(row["word"], []).append(row["at"])
    return places


def _rows_of(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    slots = [r[0] for r in spark.createDataFrame([(w,) for w in words], "word string").select(_slot("word")).distinct().collect()]
    return spark.read.parquet(f"{path}/words").where(F.col("slot").isin(slots) & F.col("word").isin(words))


def titles_with_words(spark: SparkSession, path: str, text: str) -> DataFrame:
    """(title_id) of the titles that hold every word of `text`, in any order.

    Stop words are not looked for. A text without other words finds nothing.
    """
    words = list(_query_words(spark, path, text))
    found = _rows_of(spark, path, words).groupBy("title_id").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == len(words)).select("title_id")


def titles_with_phrase(spark: SparkSession, path: str, text: str) -> DataFrame:
    """(title_id) of the titles in which the words of `text` follow each other.

    A stop word between others stands for any one word. A text without other words finds nothing.
    """
    places = _query_words(spark, path, text)
    if not places:
        return titles_with_words(spark, path, text)
    offsets = F.create_map(*[c for w, at in places.items() for c in (F.lit(w), F.array(*[F.lit(a) for a in at]))])
    starts = F.flatten(F.transform(offsets[F.col("word")], lambda at: F.transform("positions", lambda p: p - at)))
    matches = _rows_of(spark, path, list(places)).select("title_id", F.explode(starts).alias("start"))
    complete = matches.groupBy("title_id", "start").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") == sum(map(len, places.values())))
    return complete.select("title_id").distinct()


def run_title_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the word index of all titles; with `output`, write it there for searches."""
    stops = read_table(spark, data_dir, "stop_words", ["word"])
    index = title_index(read_table(spark, data_dir, "titles", ["title_id", "title"]), stops)
    if output:
        write_title_index(index, stops, output)
    return index


# Expected-result SQL (DuckDB) over views ``titles`` and ``stop_words``.

TITLE_INDEX_SQL = r"""
WITH pieces AS (
  SELECT title_id, list_filter(list_transform(
           regexp_split_to_array(title, '[ \t\n,;.?!\-:@\[\](){}_*/]'),
           lambda p: regexp_replace(lower(p), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda p: p <> '') AS words
  FROM titles),
tokens AS (SELECT title_id, unnest(words) AS word, unnest(range(1, len(words) + 1))::INT AS place FROM pieces),
places AS (
  SELECT word, title_id, list(place ORDER BY place) AS positions FROM tokens
  WHERE word NOT IN (SELECT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FROM stop_words)
  GROUP BY word, title_id)
SELECT word, title_id, positions, count(*) OVER (PARTITION BY word) AS titles FROM places
"""
