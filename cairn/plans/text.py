"""Word statistics over a corpus of titles.

Tokens are produced with ``split`` + higher-order array functions + ``explode`` -
all JVM expressions - and counted with a partial aggregation, so the handful of
dominant (Zipf) words are pre-counted in every task. The stop list is a side
table; the planner broadcasts it when its measured size is under the broadcast
threshold and falls back to a shuffled anti-join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import delimiter_token_array, normalised_stop_word, sentence_token_array
from cairn.operators.positions import with_positions
from cairn.operators.ranking import top_k
from cairn.sources.kvtext import write_kv_text
from cairn.sources.tables import read_table


def delimiter_tokens(titles: DataFrame, id_col: str = "title_id", text_col: str = "title") -> DataFrame:
    """(title_id, token): lower-case tokens split at the title delimiters."""
    return titles.select(id_col, F.explode(delimiter_token_array(text_col)).alias("token"))


def sentence_tokens(titles: DataFrame, id_col: str = "title_id", text_col: str = "title") -> DataFrame:
    """(title_id, token): case-preserving words between runs of separators."""
    return titles.select(id_col, F.explode(sentence_token_array(text_col)).alias("token"))


def stop_list(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """(word): distinct normalised, non-empty stop-list entries."""
    w = normalised_stop_word(col).alias("word")
    return stop_words.select(w).where(F.col("word") != "").distinct()


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame, token_col: str = "token") -> DataFrame:
    """Token rows whose token equals no stop word."""
    stops = stop_list(stop_words).withColumnRenamed("word", token_col)
    return tokens.join(stops, token_col, "left_anti").select(*tokens.columns)


def word_count(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """(word, n) over all token rows."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def title_word_count(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    return word_count(drop_stop_words(delimiter_tokens(titles), stop_words))


def top_title_words(titles: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """(rank, word, n): the n most frequent words; on a tie the larger word wins."""
    counts = title_word_count(titles, stop_words)
    return top_k(counts, [F.desc("n"), F.desc("word")], n).select("rank", "word", "n")


def top_word_stats(top: DataFrame, n: int = 10) -> DataFrame:
    """(mean, sum, min, max, var) of the counts of a top-n list, in integer arithmetic.

    ``mean = sum div n`` and ``var = sum((c - mean)^2) div n`` with that integer mean;
    n is the parameter even when the list is shorter. The squared deviations are
    expanded (sum c^2 - 2 mean sum c + len mean^2) so one aggregation suffices.
    """
    s = top.agg(
        F.sum("n").alias("s"),
        F.sum(F.col("n") * F.col("n")).alias("s2"),
        F.count(F.lit(1)).alias("len"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
    )
    base = s.select(
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("sum"),
        F.coalesce(F.col("s2"), F.lit(0)).cast("long").alias("s2"),
        F.col("len"),
        F.col("min").cast("long").alias("min"),
        F.col("max").cast("long").alias("max"),
    ).withColumn("mean", F.expr(f"sum div {n}"))
    var = F.expr(f"(s2 - 2 * mean * sum + len * mean * mean) div {n}")
    return base.select("mean", "sum", "min", "max", var.alias("var"))


MAX_SENT_DRAWS = 1_000_000


def normalise_seed(seed: str) -> str:
    return seed.strip().lower()


def seeded_sample(titles: DataFrame, seed: str, n: int = 10000, id_col: str = "title_id") -> DataFrame:
    """(draw, title_id, title): exactly n draws with replacement, reproducible from ``seed``.

    Draw j takes the title at 0-based position h mod N in ascending ``id_col`` order,
    where h is the first 15 hex digits of md5(seed + ':' + j). Only the ids, which must be
    unique, are put in order; the texts are then read for the drawn ids.
    """
    spark = titles.sparkSession
    seed = normalise_seed(seed)
    positioned = with_positions(titles.select(id_col), id_col, "pos")
    total = positioned.count()
    if total == 0:
        return spark.createDataFrame([], "draw int, title_id bigint, title string")
    h = F.conv(F.substring(F.md5(F.concat(F.lit(seed + ":"), F.col("id").cast("string"))), 1, 15), 16, 10).cast(
        "long"
    )
    draws = spark.range(n).select(F.col("id").cast("int").alias("draw"), F.pmod(h, F.lit(total)).alias("pos"))
    drawn = draws.join(positioned, "pos").select("draw", id_col)
    # A row for each draw: small enough to send to every task unless very many are asked for.
    return titles.join(F.broadcast(drawn) if n <= MAX_SENT_DRAWS else drawn, id_col).select("draw", id_col, "title")


def sampled_top_words(titles: DataFrame, stop_words: DataFrame, seed: str, n: int = 10000, k: int = 20) -> DataFrame:
    """(rank, word, n): the k most frequent non-stop words of a seeded sample of titles."""
    sample = seeded_sample(titles, seed, n)
    counts = word_count(drop_stop_words(delimiter_tokens(sample, "draw"), stop_words))
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


# ----------------------------------------------------------------------------------
# Entry points
# ----------------------------------------------------------------------------------

SAMPLE_SEED = " Sample Seed "


def _titles(spark, data_dir):
    return read_table(spark, data_dir, "titles", ["title_id", "title"])


def _stops(spark, data_dir):
    return read_table(spark, data_dir, "stop_words", ["word"])


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """(title_id, title) from text files, one title per line (split only at newlines)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("title_id"), F.col("value").alias("title"))


def run_delimiter_tokens(spark, data_dir, output=None):
    return delimiter_tokens(_titles(spark, data_dir))


def run_sentence_tokens(spark, data_dir, output=None):
    return sentence_tokens(_titles(spark, data_dir))


def run_drop_stop_words(spark, data_dir, output=None):
    return drop_stop_words(delimiter_tokens(_titles(spark, data_dir)), _stops(spark, data_dir))


def run_title_word_count(spark, data_dir, output=None):
    return title_word_count(_titles(spark, data_dir), _stops(spark, data_dir))


def run_title_word_count_text(spark, corpus_path, stop_path, output=None):
    """Word counts with the corpus and the stop list read as text lines."""
    stops = spark.read.option("lineSep", "\n").text(stop_path).withColumnRenamed("value", "word")
    result = title_word_count(read_corpus_lines(spark, corpus_path), stops)
    if output:
        write_kv_text(result, output, "word", "n")
    return result


def run_top_title_words(spark, data_dir, output=None, n=10):
    result = top_title_words(_titles(spark, data_dir), _stops(spark, data_dir), n)
    if output:
        write_kv_text(result.orderBy("rank"), output, "word", "n", single_file=True)
    return result


def run_top_title_word_stats(spark, data_dir, output=None, n=10):
    result = top_word_stats(top_title_words(_titles(spark, data_dir), _stops(spark, data_dir), n), n)
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result


def run_seeded_sample(spark, data_dir, output=None, seed=SAMPLE_SEED, n=10000):
    return seeded_sample(_titles(spark, data_dir), seed, n)


def run_sampled_top_words(spark, data_dir, output=None, seed=SAMPLE_SEED, n=10000, k=20):
    return sampled_top_words(_titles(spark, data_dir), _stops(spark, data_dir), seed, n, k)


# ----------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over views ``titles`` and ``stop_words``.
# ----------------------------------------------------------------------------------

DELIMITER_TOKENS_SQL = r"""
SELECT title_id, token FROM (
  SELECT title_id, regexp_replace(lower(raw), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
  FROM (SELECT title_id, unnest(regexp_split_to_array(title, '[ \t\n,;.?!\-:@\[\](){}_*/]')) AS raw FROM titles))
WHERE token <> ''
"""

SENTENCE_TOKENS_SQL = r"""
SELECT title_id, token FROM (
  SELECT title_id, unnest(regexp_split_to_array(title, '[ \t\n\r\f\v0-9~`!@#$%^&*()+=_:;''",.<>?/\\\[\]{}]+')) AS token
  FROM titles)
WHERE token <> ''
"""

_STOPS = r"""SELECT DISTINCT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
FROM stop_words"""

DROP_STOP_WORDS_SQL = f"""
SELECT title_id, token FROM ({DELIMITER_TOKENS_SQL}) WHERE token NOT IN (SELECT word FROM ({_STOPS}))
"""

TITLE_WORD_COUNT_SQL = f"SELECT token AS word, count(*)::BIGINT AS n FROM ({DROP_STOP_WORDS_SQL}) GROUP BY token"

TOP_TITLE_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INT AS rank, word, n
FROM ({TITLE_WORD_COUNT_SQL}) ORDER BY n DESC, word DESC LIMIT 10
"""

TOP_TITLE_WORD_STATS_SQL = f"""
WITH t AS ({TOP_TITLE_WORDS_SQL}), s AS (SELECT sum(n)::BIGINT AS total, min(n) AS lo, max(n) AS hi FROM t)
SELECT total // 10 AS mean, total AS sum, lo AS min, hi AS max,
       (SELECT sum((n - total // 10) * (n - total // 10)) FROM t)::BIGINT // 10 AS var
FROM s
"""

SEEDED_SAMPLE_SQL = """
WITH pos AS (SELECT title_id, title, row_number() OVER (ORDER BY title_id) - 1 AS p FROM titles),
     n AS (SELECT count(*) AS total FROM titles),
     draws AS (SELECT range AS j FROM range(10000))
SELECT j::INT AS draw, title_id, title
FROM draws, n, pos
WHERE pos.p = ('0x' || substr(md5('sample seed:' || j::VARCHAR), 1, 15))::BIGINT % n.total
"""
