"""Running word counts over lines read as a stream of text files.

Counts are streaming state updated once per batch (update mode); each batch
writes the words it changed, and a word's newest row is its count. The running top-n is exact and incremental:
counts only grow, so a word that did not change in a batch can only enter the
top-n if it was already there - the new top-n is the best n among the previous
top-n and the words this batch changed, never a scan of the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import sentence_token_array
from cairn.operators.ranking import top_k
from cairn.plans.text import stop_list
from cairn.sources.keyed import KeyedTable
from cairn.streaming.batches import BatchTable
from cairn.streaming.runner import RunLimits, run
from cairn.streaming.sources import line_stream


def stream_file_lines(spark: SparkSession, source: str, output: str, max_files_per_trigger: int = 2,
                      limits: RunLimits = RunLimits(), checkpoint: str | None = None) -> DataFrame:
    """Copy every line of the files under ``source`` once to a Parquet folder; the file
    sink's commit log makes each line appear exactly once however often a batch runs."""
    lines = line_stream(spark, source, max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", f"{output}/lines").outputMode("append")
    run(writer, checkpoint or f"{output}/_checkpoint", limits)
    return spark.read.parquet(f"{output}/lines")


def _words(lines: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    words = lines.select(F.explode(sentence_token_array("line")).alias("word"))
    if stop_words is None:
        return words
    stops = stop_list(stop_words)
    return words.select(F.lower("word").alias("word")).join(stops, "word", "left_anti")


def _counts(lines: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    return _words(lines, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def stream_word_count(spark: SparkSession, source: str, output: str, stop_words: DataFrame | None = None,
                      max_files_per_trigger: int = 2, limits: RunLimits = RunLimits(False, "5 seconds"),
                      checkpoint: str | None = None) -> DataFrame:
    """Running word counts (case kept); with ``stop_words``, lower-cased and stop words removed."""
    counts = _counts(line_stream(spark, source, max_files_per_trigger), stop_words)
    table = BatchTable(spark, f"{output}/counts", ["word"], "word string, n bigint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint or f"{output}/_checkpoint", limits)
    return table.read()


def stream_top_words(spark: SparkSession, source: str, output: str, stop_words: DataFrame, n: int = 10,
                     max_files_per_trigger: int = 2, limits: RunLimits = RunLimits(False, "20 milliseconds"),
                     checkpoint: str | None = None) -> DataFrame:
    """Running exact top-n of the normalised word counts, republished after every batch."""
    counts = _counts(line_stream(spark, source, max_files_per_trigger), stop_words)
    table = KeyedTable(spark, f"{output}/ranking", ["rank"])
    table.create_if_absent(spark.createDataFrame([], "rank int, word string, n bigint").schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = table.read().select("word", "n")
        candidates = batch.unionByName(previous.join(batch.select("word"), "word", "left_anti"))
        table.replace(top_k(candidates, [F.desc("n"), F.asc("word")], n).select("rank", "word", "n"))

    run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint or f"{output}/_checkpoint", limits)
    return table.read()



# Expected-result SQL (DuckDB) over views ``titles`` and ``stop_words``: the final result of each stream.

STREAM_FILE_LINES_SQL = "SELECT title AS line FROM titles"

_SENTENCE_WORDS = r"""
SELECT token AS word FROM (
  SELECT unnest(regexp_split_to_array(title, '[ \t\n\r\f\v0-9~`!@#$%^&*()+=_:;''",.<>?/\\\[\]{}]+')) AS token FROM titles)
WHERE token <> ''
"""

STREAM_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({_SENTENCE_WORDS}) GROUP BY word"

STREAM_NORMALIZED_WORD_COUNT_SQL = rf"""
SELECT lower(word) AS word, count(*)::BIGINT AS n FROM ({_SENTENCE_WORDS})
WHERE lower(word) NOT IN (SELECT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FROM stop_words)
GROUP BY lower(word)
"""

STREAM_TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM ({STREAM_NORMALIZED_WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 10
"""
