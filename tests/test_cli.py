"""Command-line entry points write their results where they are told."""

from __future__ import annotations

import uuid

from cairn.cli import main
from cairn.streaming.routes import carrier_lists
from cairn.plans import flights as fl
from tests.conftest import rows_of


def test_top_airports_writes_key_value_lines(spark, small_dir, tmp_path):
    out = tmp_path / "top"
    assert main(["top_airports", "--input", small_dir, "--output", str(out)]) == 0
    lines = "".join(p.read_text() for p in sorted(out.glob("part-*"))).splitlines()
    want = [(r["airport"], r["n"]) for r in fl.run_top_airports(spark, small_dir).orderBy("rank").collect()]
    assert [tuple(x.split("\t")) for x in lines] == [(a, str(n)) for a, n in want]


def test_jobs_returning_tables_are_written_to_output(spark, small_dir, tmp_path):
    out = tmp_path / "delay"
    assert main(["route_mean_delay", "--input", small_dir, "--output", str(out)]) == 0
    assert rows_of(spark.read.parquet(str(out))) == rows_of(fl.run_route_mean_delay(spark, small_dir))


def test_word_count_from_text_files(spark, tmp_path):
    # Made-up corpus and stop list for the test.
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    (corpus / "a.txt").write_text("The cat, the hat\nA cat\n")
    (tmp_path / "stops.txt").write_text("the\nA \n")
    out = tmp_path / "wc"
    assert main(["title_word_count", "--corpus", str(corpus), "--stop-list", str(tmp_path / "stops.txt"),
                 "--output", str(out)]) == 0
    lines = sorted("".join(p.read_text() for p in out.glob("part-*")).splitlines())
    assert lines == ["cat\t2", "hat\t1"]


def test_publish_then_rank_routes(spark, small_dir, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "routes")
    assert main(["flight_feed_publish", "--input", small_dir, "--output", feed, "--topics", "arrival"]) == 0
    assert main(["stream_top_carriers_per_route", "--source", feed, "--output", out, "--available-now"]) == 0
    assert carrier_lists(spark, out).count() > 100
