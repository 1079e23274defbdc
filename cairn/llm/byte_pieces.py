"""Byte-level BPE tokens of whole texts, with every distinct word of the corpus encoded once.

Texts are split into words, which are encoded apart from each other. Documents are handled in chunks:
a chunk's distinct words are numbered, and its texts become sequences of numbers, the words' positions. The
words are shuffled by their hash, so that all equal ones meet in one task and are encoded once; their ids go
back to the chunks that hold them, where the texts are put together by position. A word travels once for
each chunk that has it, however often it occurs there, and the words that a chunk sends to one task
travel as one row.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import groups
from cairn.sources.tables import read_table

#: How texts are split into words, for the vocabularies that this module reads.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 1 << 24
#: Words of a chunk that are put together at once.
ASSEMBLED = 1 << 19
#: Distinct words that a task remembers; then its memory is emptied and fills anew.
REMEMBERED = 1_000_000
BETWEEN = b"\xff"  # never part of a text in UTF-8


def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes of each token and its id, from a file with a Base64 string and a number in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed: first their lowest bytes, then the next ones."""
    planes = np.asarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


@dataclass
class Chunk:
    """Some texts as positions: numbers of distinct words, which are numbered as they first occur."""

    key: int
    ids: pa.Array
    words: list[bytes]
    counts: list[int]  # words in each text
    positions: np.ndarray

    def places(self, tasks: int) -> np.ndarray:
        """The task that encodes each word."""
        return np.fromiter(map(zlib.crc32, self.words), dtype=np.int64, count=len(self.words)) % tasks


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    split = regex.compile(SPLIT).findall
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for low, high in groups(texts, CHUNK):
            digest, number = hashlib.blake2b(repr(ids[low].as_py()).encode(), digest_size=8), defaultdict()
            number.default_factory = number.__len__
            counts, positions = [], []
            for text in texts.slice(low, high - low):
                digest.update(text.as_buffer())
                found = split(text.as_py())
                counts.append(len(found))
                positions.append(np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found)))
            yield Chunk(int.from_bytes(digest.digest(), "big", signed=True), ids.slice(low, high - low),
                        [w.encode() for w in number], counts, np.concatenate(positions))


def without_first(positions: np.ndarray) -> np.ndarray:
    """Positions with 0 for the first occurrence of each word, which says its number, and others one higher."""
    before = np.concatenate([[-1], np.maximum.accumulate(positions)[:-1]]) if len(positions) else positions
    return np.where(positions > before, 0, positions + 1)


def with_first(coded: np.ndarray) -> np.ndarray:
    positions, first = coded.astype(np.int64) - 1, coded == 0
    positions[first] = np.arange(first.sum())
    return positions


def list_of(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def assemble(layouts: pa.Table, encoded: pa.Table) -> pa.Table:
    """(doc_id, ids) of the documents in a chunk, from the ids of its words."""
    packs = {place: at for at, place in enumerate(encoded["place"].to_pylist())}
    parts = [packs[place] for place in sorted(packs)]
    none = [np.zeros(0, dtype=np.uint32)]
    ids = np.concatenate(none + [unpack(encoded["ids"][at].as_py()) for at in parts])
    lengths = np.concatenate(none + [unpack(encoded["lengths"][at].as_py()) for at in parts]).astype(np.int64)
    out = [pa.table({"doc_id": pa.array([], layouts["doc_ids"].type.value_type), "ids": pa.array([], pa.list_(pa.int32()))})]
    for row in range(len(layouts)):
        order = np.argsort(unpack(layouts["places"][row].as_py()), kind="stable")
        if len(order) != len(lengths):
            raise RuntimeError("the documents were not the same when they were read again; store them first")
        size, start = np.zeros_like(lengths), np.zeros_like(lengths)
        size[order], start[order] = lengths, np.cumsum(lengths) - lengths
        words = with_first(unpack(layouts["positions"][row].as_py()))
        ends = np.concatenate([[0], np.cumsum(layouts["counts"][row].values.to_numpy())])
        low = 0
        while low < len(ends) - 1:
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + ASSEMBLED, side="right")) - 1)
            own = words[ends[low] : ends[high]]
            after = np.concatenate([[0], np.cumsum(size[own])])
            place = np.repeat(start[own] - after[:-1], size[own]) + np.arange(after[-1])
            of_text = pa.array(after[ends[low : high + 1] - ends[low]], pa.int32())
            out.append(pa.table({"doc_id": layouts["doc_ids"][row].values.slice(low, high - low),
                                 "ids": pa.ListArray.from_arrays(of_text, pa.array(ids[place], pa.int32()))}))
            low = high
    return pa.concat_tables(out)


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text): the token ids of the whole text, in order.

    NULL and empty texts have no tokens. Repeated rows are encoded each, other columns are ignored. Strings
    that name special tokens are ordinary text. The rows of `docs` are read twice and must come in the
    same order, as they do from stored tables; if they do not, the job fails.
    """
    import tiktoken

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            places = chunk.places(tasks)
            order = np.argsort(places, kind="stable")
            own, first = np.unique(places[order], return_index=True)
            words = [BETWEEN.join(map(chunk.words.__getitem__, part)) for part in np.split(order, first[1:]) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array(np.full(len(own), chunk.key)), pa.array([len(w) for w in words], pa.int32()),
                 pa.array([pa.compress(w, "zstd", asbytes=True) for w in words], pa.binary())],
                names=["place", "chunk", "size", "words"])

    def layout_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.key]), list_of(chunk.ids), list_of(pa.array(chunk.counts, pa.int32())),
                 pa.array([pack(chunk.places(tasks))]), pa.array([pack(without_first(chunk.positions))])],
                names=["chunk", "doc_ids", "counts", "places", "positions"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            lengths, ids = [], []
            for size, packed in zip(batch.column("size").to_pylist(), batch.column("words").to_pylist()):
                words = pa.decompress(packed, size, "zstd", asbytes=True).split(BETWEEN)
                if len(known) > REMEMBERED:
                    known.clear()
                known.update((w, encode_word(w.decode())) for w in words if w not in known)
                found = [known[w] for w in words]
                lengths.append(pack(np.fromiter(map(len, found), dtype=np.uint32, count=len(found))))
                ids.append(pack(np.fromiter(chain.from_iterable(found), dtype=np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk"), batch.column("place"), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                names=["chunk", "place", "lengths", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(word_rows, "place int, chunk long, size int, words binary")
    found = words.repartitionById(tasks, F.col("place")).mapInArrow(encode, "chunk long, place int, lengths binary, ids binary")
    layouts = texts.mapInArrow(layout_rows, f"chunk long, doc_ids array<{kind}>, counts array<int>, places binary, positions binary")
    return layouts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(assemble, f"doc_id {kind}, ids array<int>")


def decoder(spark: SparkSession, ranks_path: str):
    """A function of a column of token ids that gives the text's bytes in UTF-8.

    Each id is joined to its bytes in the token table, which every task gets; NULL gives NULL.
    """
    shared = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})

    def decode(ids: pa.Array) -> pa.Array:
        table = shared.value
        texts = (b"".join(map(table.__getitem__, i.values.to_numpy().tolist())) if i.is_valid else None for i in ids)
        return pa.array(texts, pa.binary())

    return F.arrow_udf(decode, "binary")


def ids_digest(ids: Column) -> Column:
    """SHA-256 in hexadecimal of token ids as little-endian unsigned 32-bit numbers."""

    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(i.values.to_numpy().astype("<u4").tobytes()).hexdigest() for i in ids])

    return F.arrow_udf(digest, "string")(ids)


def run_byte_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of the documents table, encoded and decoded again
    with the ranks in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = encoded(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                         F.sha2(decoder(spark, path)("ids"), 256).alias("decoded_sha256"))
