"""Encoding each distinct word once gives what the tokenizer library gives for whole texts."""

from __future__ import annotations

import os

import tiktoken
from pyspark.sql import functions as F

from cairn.llm import byte_pieces
from cairn.llm.byte_pieces import SPLIT, decoder, encoded, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    "The quick brown fox doesn't jump; it's  12345 metres\n\n\taway. ", "", None, " ", "\r\n \n", "Größe für 東京 и мир 😀👩‍👩‍👧",
    "<|endoftext|> is text", "a" * 5000, "  x\x1c\x85y", "'s'S''ll", "word " * 20_000,
]


def check(spark, texts):
    ranks = read_ranks(PATH)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i % 9, t, 0) for i, t in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    stored = docs.checkpoint()  # the rows are read twice
    got = encoded(stored, PATH).withColumn("back", decoder(spark, PATH)("ids")).collect()
    want = sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted((r["doc_id"], r["ids"], bytes(r["back"])) for r in got) == want


def test_equals_the_library_and_decodes(spark):
    check(spark, TEXTS + TEXTS[:4])


def test_small_chunks_change_nothing(spark, small_dir, monkeypatch):
    monkeypatch.setattr(byte_pieces, "CHUNK", 1000)
    texts = [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(60).collect()]
    check(spark, texts)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encoded(none, PATH).where(F.size("ids") >= 0).count() == 0


def test_words_are_put_together_in_parts(spark, monkeypatch):
    monkeypatch.setattr(byte_pieces, "ASSEMBLED", 7)
    check(spark, TEXTS)
