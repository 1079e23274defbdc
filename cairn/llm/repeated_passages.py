"""Removal of word sequences that occur more than once in a corpus.

Every window of 35 words that also starts elsewhere is removed, from all its places. Windows are too
many to group them all, so a count-min sketch comes first. It counts anchors: of the 8-word runs in a
window, those with the least hash. Equal windows have equal anchors at equal places, so an anchor
occurs at least as often as its windows, and neighbouring windows mostly share one. Each partition
counts its own anchors; the sums of these sketches overestimate, so a window whose anchor seems to
occur once is surely unique. The others are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import Words, groups, mix, runs
from cairn.sources.tables import read_table

WINDOW = 35
ANCHOR = 8  # words of an anchor
#: Each of the sketch's rows has 2**CELL_BITS cells; the executors get one bit for each, 8 MB a row.
CELL_BITS, ROWS = 26, 2
#: Anchors that a task gathers before it adds them up.
GATHERED = 4_000_000
BITMAP_BITS = 8 * 4096  # of one of Spark's bitmaps


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (np.minimum) or greatest (np.maximum) of each `width` neighbouring values."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """The windows of `size` words within the texts of a group.

    at: index of each one's first word in the group; hashes: of the window; least: of its anchor;
    anchors: the hashes of all anchors, one for each place where one occurs.
    """

    def __init__(self, words: Words, size: int):
        hashes, length = words.hashes(), min(ANCHOR, size)
        width = size - length + 1  # anchors to choose from in a window
        self.at = np.zeros(0, dtype=np.int64)
        self.hashes = self.least = self.anchors = np.zeros(0, dtype=np.uint64)
        if len(hashes) < size:
            return
        left = np.repeat(words.first[1:], words.counts()) - np.arange(len(hashes))  # words up to the text's end
        whole = left[: len(hashes) - size + 1] >= size
        short = runs(hashes, length)
        least = sliding(np.minimum, short, width)
        self.at = np.flatnonzero(whole)
        self.hashes, self.least = runs(hashes, size)[self.at], least[self.at]
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen = sliding(np.maximum, np.concatenate([edge, np.where(whole, least, 0).astype(np.uint64), edge]), width)
        self.anchors = short[(short == chosen) & (short > 0)]


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The anchors' cells in a row of the sketch, numbered through all rows."""
    own = mix(anchors + np.uint64(row)) >> np.uint64(64 - CELL_BITS)
    return own.astype(np.int64) + (row << CELL_BITS)


def repeated_cells(docs: DataFrame, window: int) -> bytes:
    """One bit for each cell of the merged sketch: whether it counts two anchors or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            texts = batch.column(0)
            for low, high in groups(texts):
                held.append(Windows(Words(texts.slice(low, high - low)), window).anchors)
                n += len(held[-1])
                if n >= GATHERED:
                    yield from added(held)
                    held, n = [], 0
        if held:
            yield from added(held)

    def added(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = np.concatenate(held)
        for row in range(ROWS):
            cell, n = np.unique(cells(anchors, row), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(n.astype(np.int32))], names=["cell", "n"])

    merged = docs.select("text").mapInArrow(sketch, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    place = F.col("cell").cast("long") + 1  # Spark numbers a bitmap's values from 1
    maps = merged.where("n >= 2").groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = bytearray((ROWS << CELL_BITS) // 8)
    for m in maps:
        start = (m["bucket"] - 1) * BITMAP_BITS // 8
        bits[start : start + BITMAP_BITS // 8] = m["bits"]
    return bytes(bits)


def maybe_repeated(windows: Windows, bits: bytes) -> np.ndarray:
    """Which windows the sketch does not prove unique."""
    flags = np.frombuffer(bits, dtype=np.uint8)
    out = np.ones(len(windows.least), dtype=bool)
    for row in range(ROWS):
        cell = cells(windows.least, row)
        out &= (flags[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
    return out


def row_key():
    return F.xxhash64("doc_id", "text")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of `docs` (doc_id, text).

    kept has the words outside all repeated windows, joined by one space. Windows are compared as
    they are in the input, by a 64-bit hash; one that starts at two places of the same text is
    repeated too. Repeated rows repeat each other, so texts of at least `window` words lose all of
    them. NULL and empty texts have no words. Other columns of `docs` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text"), batch.column("key").to_numpy()
            for low, high in groups(texts):
                words = Words(texts.slice(low, high - low))
                found = Windows(words, window)
                left = maybe_repeated(found, shared.value)
                at = found.at[left]
                text = np.searchsorted(words.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.hashes[left].view(np.int64)), pa.array(keys[low:high][text]),
                    pa.array((at - words.first[text]).astype(np.int32))], names=["hash", "key", "start"])

    # Of a window that occurs once the least key and start are its own, so nothing has to be looked up again.
    counted = docs.select("text", row_key().alias("key")).mapInArrow(candidates, "hash long, key long, start int").groupBy(
        "hash").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("start").alias("start"))
    unique = counted.where("n = 1").groupBy("key").agg(F.collect_list("start").alias("unique"))

    def cut(texts: pa.Array, unique: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for low, high in groups(texts):
            part = texts.slice(low, high - low)
            words = Words(part)
            gone = removed_words(words, unique.slice(low, high - low), window, shared.value)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            for i, text in enumerate(part.cast(pa.binary())):
                own = (text.as_py() or b"").split()
                if removed[i]:
                    own = compress(own, ~gone[words.first[i] : words.first[i + 1]])
                kept.append(b" ".join(own))
            n_words.append(words.counts())
            n_removed.append(removed)
        none = [np.zeros(0, dtype=np.int64)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(none + n_words)), pa.array(np.concatenate(none + n_removed)),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept"])

    cut_udf = F.arrow_udf(cut, "n_words long, n_removed long, kept string")
    joined = docs.select("doc_id", "text", row_key().alias("key")).join(unique, "key", "left")
    return joined.select("doc_id", cut_udf("text", "unique").alias("cut")).select("doc_id", "cut.*")


def removed_words(words: Words, unique: pa.Array, window: int, bits: bytes) -> np.ndarray:
    """Which words of a group lie in a repeated window; unique: the starts of each text's unique ones."""
    found = Windows(words, window)
    repeated = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
    repeated[found.at[maybe_repeated(found, bits)]] = 1
    per_text = unique.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = unique.flatten().to_numpy(zero_copy_only=False)
    repeated[np.repeat(words.first[:-1], per_text) + starts] = 0
    covered = repeated.copy()
    covered[window:] -= repeated[:-window]
    return np.cumsum(covered)[: len(words.starts)] > 0


def run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without their repeated passages, as counts and a digest of what is kept."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
