"""Locality-sensitive document fingerprints: a digest of bucket quartiles.

Byte triplets are hashed into buckets and counted. For each bucket the digest keeps in two bits
which quartile of all counts its own falls into, and the length of the text on a logarithmic scale.
Similar texts get similar digests; the likeness of two digests is between 0 and 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

BUCKETS = 1024
LENGTH_SHARE = 0.05  # of the difference score that the lengths can make up
GROUP_BYTES = 1 << 20
LAST = (1 << 63) - 1


def digests(texts: list[bytes]) -> np.ndarray:
    """One row of bytes per text: the length's logarithm, then four buckets to a byte."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    quarters = np.zeros((len(texts), BUCKETS), dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = at + 1
        while to < len(texts) and to - at < 500 and sizes[at : to + 1].sum() <= GROUP_BYTES:
            to += 1
        quarters[at:to] = bucket_quartiles(texts[at:to], sizes[at:to])
        at = to
    length = np.minimum(np.round(8 * np.log2(sizes + 1.0)), 255).astype(np.uint8)
    packed = quarters.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    return np.column_stack([length, packed.astype(np.uint8)])


def bucket_quartiles(texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros((len(texts), BUCKETS), dtype=np.int64)
    if len(data) >= 3:
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), sizes)[:-2]
        inside = np.arange(len(data) - 2) + 2 < ends[owner]
        triplet = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
        bucket = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        cell = owner * BUCKETS + bucket
        counts = np.bincount(cell[inside], minlength=counts.size).reshape(counts.shape)
    ordered = np.sort(counts, axis=1)
    return sum((counts > ordered[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))


#: How far two packed bytes are apart: the sum of the steps between their four quartiles.
_quarter = np.arange(256)[:, None] >> np.array([6, 4, 2, 0]) & 3
STEPS = np.abs(_quarter[:, None] - _quarter[None]).sum(axis=2).astype(np.int32)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for the most different ones; row by row."""
    buckets = STEPS[a[:, 1:], b[:, 1:]].sum(axis=1) / (3 * BUCKETS)
    length = np.abs(a[:, 0].astype(float) - b[:, 0]) / 255
    return 1 - ((1 - LENGTH_SHARE) * buckets + LENGTH_SHARE * length)


def hexadecimal(digest: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in digest]


def fingerprint(texts: pa.Array) -> pa.Array:
    """Digests of a text column in hexadecimal; NULL counts as empty. For use as an Arrow UDF."""
    return pa.array(hexadecimal(digests(texts.fill_null("").cast(pa.binary()).to_pylist())), pa.string())


def in_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part, guest): the rows in ranges of ascending id, one range a partition.

    Each range ends with guest rows, copies of the next range's lowest id (after the last range
    those of the first), so that every row meets its successor within its own partition. The range
    bounds are quantiles of the ids; their number is that of the shuffle partitions. Rows of one id
    are in order of their texts; NULL ids come last.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(LAST)).alias("at"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("at")
    bounds = sorted(set(ids.select(F.col("at").cast("double")).approxQuantile("at", [i / n for i in range(1, n)], 0.2 / n)))
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("at").cast("double")))
    heads = ids.withColumn("part", part).groupBy("part").agg(F.min("at").alias("head"))
    order = Window.orderBy("part")  # one row for each range
    before = heads.select("head", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("before"))
    placed = rows.withColumn("part", part).join(F.broadcast(before), F.col("at") == F.col("head"), "left")
    places = F.array_compact(F.array(
        F.struct(F.col("part"), F.lit(False).alias("guest")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))))
    return (
        placed.select("doc_id", "text", "at", F.explode(places).alias("place"))
        .select("doc_id", "text", "at", "place.part", "place.guest")
        .repartitionById(max(len(bounds) + 1, 1), F.col("part"))
        .sortWithinPartitions("part", "guest", "at", "text")
    )


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How far the fingerprint of each row of `docs` moves when half of its text is replaced.

    The edited text has the text's last floor(n_chars / 2) code points replaced by as many from the
    start of the next document's text, or all it has; the last document is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness
    to the edited text) and near_next (likeness to the next text). NULL texts count as empty. Equal
    ids are ordered by text and a NULL id comes last; a table of one row is followed by itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last row, until its successor comes
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                ids, texts = rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()
                guests = rows.column("guest").to_pylist()
                all_rows = ([held] if held else []) + list(zip(ids, texts, guests))
                held = all_rows[-1]
                if len(all_rows) > 1 and not all_rows[0][2]:
                    yield compared(all_rows)

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[1] for r in rows]
        n = next((i for i, r in enumerate(rows) if r[2]), len(rows) - 1)  # rows with a successor here
        raw = [t.encode() for t in texts[: n + 1]]
        edited = [(t[: len(t) - len(t) // 2] + after[: len(t) // 2]).encode() for t, after in zip(texts[:n], texts[1:])]
        own, changed = digests(raw), digests(edited)
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows[:n]], pa.int64()),
            pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
            pa.array(hexadecimal(own[:n]), pa.string()),
            pa.array(hexadecimal(changed), pa.string()),
            pa.array(likeness(own[:n], changed)),
            pa.array(likeness(own[:n], own[1:])),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return in_order(docs).select("doc_id", "text", "guest").mapInArrow(compare, FINGERPRINTS)


def run_edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
