"""A text corpus prepared for language-model training, in five stages.

Low-quality documents go, near copies are reduced to one document each, personal data is replaced by
its kind, sources are mixed to target weights, and what is left is written as subword pieces. Each
stage's result is written as Parquet and is the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import mixing, near_copies, personal_data, quality, sampled_pieces
from cairn.session import scratch_path
from cairn.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels table, does not reject."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with [EMAIL], [IP], [CARD] and [PHONE] in place of personal data."""
    clean = personal_data.redactor(personal_data.fit_field(docs))
    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the training words asks for, in training order."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_pieces, pieces) of each document, with the model in the folder TOKENIZER_DIR."""
    return sampled_pieces.sampled_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("subword pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table; intermediate tables go to the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
