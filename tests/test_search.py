"""The word index of titles: its rows, and searches that read only the stored index."""

from __future__ import annotations

from cairn.plans import search
from cairn.session import scratch_path
from tests.conftest import duck_rows, rows_of


def test_index_equals_its_sql(spark, data_dirs):
    for d in data_dirs:
        tables = {t: f"{d}/{t}.parquet" for t in ("titles", "stop_words")}
        assert rows_of(search.run_title_index(spark, d)) == duck_rows(search.TITLE_INDEX_SQL, tables)


def test_searches_read_the_stored_index(spark):
    titles = spark.createDataFrame([
        (1, "New York, New York"), (2, "York is new"), (3, "Lord of the Rings"), (4, "rings: the LORD"),
        (5, ""), (6, None), (7, "new new york"), (8, "the"),
    ], "title_id long, title string")
    stops = spark.createDataFrame([("The ",), ("of",), ("is",), (None,)], "word string")
    path = scratch_path(spark, "index")
    search.write_title_index(search.title_index(titles, stops), stops, path)
    ids = lambda found: sorted(r["title_id"] for r in found.collect())
    words = lambda text: ids(search.titles_with_words(spark, path, text))
    phrase = lambda text: ids(search.titles_with_phrase(spark, path, text))
    assert words("york NEW") == [1, 2, 7]
    assert words("the rings lord") == [3, 4]
    assert words("the") == words("") == words("absent new") == []
    assert phrase("new york") == [1, 7]
    assert phrase("New York New") == [1]
    assert phrase("new new york") == [7]
    assert phrase("lord of the rings") == [3]
    assert phrase("lord rings") == phrase("of the") == []


def test_a_search_opens_only_the_folders_of_its_words(spark, small_dir):
    path = scratch_path(spark, "index")
    index = search.run_title_index(spark, small_dir, path)
    word = index.orderBy("titles", "word").first()["word"]
    found = search.titles_with_words(spark, path, word)
    assert rows_of(found) == rows_of(index.where(index.word == word).select("title_id"))
    assert "PartitionFilters: [isnotnull(slot" in found._jdf.queryExecution().toString()
