"""Tokenisers, stop words, word counts, integer statistics and seeded sampling."""

from __future__ import annotations

import hashlib
import os

import pytest

from cairn.plans import text as tx
from tests.conftest import duck_rows, rows_of


def titles_df(spark, titles):
    return spark.createDataFrame(list(enumerate(titles)), "title_id bigint, title string")


def tokens(df):
    return [r["token"] for r in df.orderBy("title_id").collect()]


def test_delimiter_tokens(spark):
    df = titles_df(spark, ["Hello, World!", "it's 2008:Top_Ten/list", "  [A]b{c}  ", "", "naïve-Élan\x0b"])
    assert sorted(tokens(tx.delimiter_tokens(df))) == sorted(
        ["hello", "world", "it's", "2008", "top", "ten", "list", "a", "b", "c", "naïve", "élan"]
    )


def test_sentence_tokens_keep_case_and_hyphens(spark):
    df = titles_df(spark, [" The cow-jumped over the moon7times", "'quoted' and|pipe"])
    assert tokens(tx.sentence_tokens(df)) == ["The", "cow-jumped", "over", "the", "moon", "times", "quoted", "and|pipe"]


def test_stop_words_ignore_case_padding_and_blanks(spark):
    df = titles_df(spark, ["the Cat and the hat", "AND"])
    stops = spark.createDataFrame([(" The ",), ("AND",), ("",), ("and",)], "word string")
    assert tokens(tx.drop_stop_words(tx.delimiter_tokens(df), stops)) == ["cat", "hat"]


def test_top_words_tie_goes_to_larger_word(spark):
    df = titles_df(spark, ["b a c", "b a c", "d"])
    stops = spark.createDataFrame([], "word string")
    got = [tuple(r) for r in tx.top_title_words(df, stops, n=2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "b", 2)]


def test_integer_statistics_fixture(spark):
    top = spark.createDataFrame([(1, "a", 5), (2, "b", 3), (3, "c", 2)], "rank int, word string, n bigint")
    assert tuple(tx.top_word_stats(top, n=3).first()) == (3, 10, 2, 5, 1)
    # N stays the parameter when the list is shorter.
    assert tuple(tx.top_word_stats(top, n=10).first()) == (1, 10, 2, 5, (16 + 4 + 1 + 7 * 1) // 10)


def test_seeded_sample_matches_a_direct_computation(spark):
    titles = ["t%d" % i for i in range(37)]
    df = spark.createDataFrame([(i * 3 + 100, t) for i, t in enumerate(titles)], "title_id bigint, title string")
    got = {r["draw"]: (r["title_id"], r["title"]) for r in tx.seeded_sample(df, " Sample Seed ", n=250).collect()}
    assert len(got) == 250
    for j in range(250):
        h = int(hashlib.md5(f"sample seed:{j}".encode()).hexdigest()[:15], 16)
        pos = h % len(titles)
        assert got[j] == (pos * 3 + 100, titles[pos])


EXPECTED_SQL = [
    (tx.run_delimiter_tokens, tx.DELIMITER_TOKENS_SQL), (tx.run_sentence_tokens, tx.SENTENCE_TOKENS_SQL),
    (tx.run_drop_stop_words, tx.DROP_STOP_WORDS_SQL), (tx.run_title_word_count, tx.TITLE_WORD_COUNT_SQL),
    (tx.run_top_title_words, tx.TOP_TITLE_WORDS_SQL), (tx.run_top_title_word_stats, tx.TOP_TITLE_WORD_STATS_SQL),
    (tx.run_seeded_sample, tx.SEEDED_SAMPLE_SQL),
]


@pytest.mark.parametrize("run,sql", EXPECTED_SQL, ids=[r.__name__ for r, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, data_dirs, run, sql):
    for d in data_dirs:
        tables = {t: os.path.join(d, f"{t}.parquet") for t in ("titles", "stop_words")}
        assert rows_of(run(spark, d)) == duck_rows(sql, tables), d


def test_sampled_top_words_counts_repeated_draws(spark, small_dir):
    top = tx.run_sampled_top_words(spark, small_dir)
    rows = top.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((a["n"], b["word"]) >= (b["n"], a["word"]) or a["n"] > b["n"] for a, b in zip(rows, rows[1:]))
