"""The best documents for each query text, by the weights of the terms they share.

The queries' terms are few beside the corpus, so they are sent to every task in blocks. A task counts
them in its documents and keeps, for each term, which documents hold it. For one query the bits of its
terms form a mask for each document: which of the query's terms it has. All documents of a mask have
the same highest possible score, so masks are taken in descending order of it and documents are scored
exactly until no mask that is left can reach the worst of the k best. What a task has found so far
holds for its next documents too, so most of them are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import Words, groups
from cairn.operators.ranking import top_k_per_group
from cairn.sources.tables import read_table

#: Terms of the queries that are searched together; a query with more is searched alone.
BLOCK_TERMS = 1 << 16
#: Numbers in the table of terms and documents that a task works on.
TABLE = 1 << 23
#: The tasks' results of one query are first merged in so many parts.
PARTS = 64

#: Terms consist of ASCII letters and digits and of all bytes of other characters.
NOT_IN_TERMS = np.arange(256) < 0x80
for _first, _last in (b"09", b"AZ", b"az"):
    NOT_IN_TERMS[_first : _last + 1] = False


@dataclass
class Queries:
    """Queries with their terms' hashes in order; a query has places in `terms` and how often each occurs."""

    ids: list = field(default_factory=list)
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    places: list[np.ndarray] = field(default_factory=list)
    repeats: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, texts: list[tuple[int | None, np.ndarray]]) -> Queries:
        terms = np.unique(np.concatenate([t for _, t in texts]))
        counted = [np.unique(np.searchsorted(terms, t), return_counts=True) for _, t in texts]
        return cls([i for i, _ in texts], terms, [c[0] for c in counted], [c[1].astype(np.int64) for c in counted])


def blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of a bounded number of terms; the driver holds one block at a time."""
    block, size = [], 0
    for item in items.toLocalIterator():
        terms = Words(pa.array([item["text"]], pa.string()), NOT_IN_TERMS).hashes(lower=True)
        if block and size + len(terms) > BLOCK_TERMS:
            yield Queries.of(block)
            block, size = [], 0
        if len(terms):
            block.append((item["item_id"], terms))
            size += len(terms)
    if block:
        yield Queries.of(block)


def occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' numbers of terms, and (text, place in `terms`, times) of each of `terms` that a text holds."""
    words = Words(texts, NOT_IN_TERMS)
    hashes, n = words.hashes(lower=True), words.counts().astype(np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[at] == hashes
    pairs, times = np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(terms) + at[hit], return_counts=True)
    return n, pairs // len(terms), pairs % len(terms), times.astype(np.int64)


def statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have together, and how many hold each of `terms`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text")
            for low, high in groups(texts):
                n, _, place, _ = occurrences(texts.slice(low, high - low), terms)
                out[:-2] += np.bincount(place, minlength=len(terms))
                out[-2:] += (n > 0).sum(), n.sum()
        place = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(out[place])], names=["place", "n"])

    found = np.zeros(len(terms) + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        found[row["place"]] = row["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def by_mask(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the columns of a table of bits: one column of each kind, and each column's group."""
    kind = np.zeros(present.shape[1], dtype=np.int64)
    for low in range(0, len(present), 64):
        bits = np.zeros((8, present.shape[1]), dtype=np.uint8)
        packed = np.packbits(present[low : low + 64], axis=0)
        bits[: len(packed)] = packed
        masks = np.ascontiguousarray(bits.T).view(np.uint64).ravel()
        own, part = np.unique(masks, return_inverse=True)
        kind = np.unique(kind * len(own) + part, return_inverse=True)[1]
    return np.unique(kind, return_index=True)[1], kind


class Best:
    """The k best documents so far for each query of a block: by score, then by smaller id."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.weights = [weights[p] * r for p, r in zip(queries.places, queries.repeats)]
        self.ids = [np.zeros(0, dtype=np.int64) for _ in queries.ids]
        self.scores = [np.zeros(0, dtype=np.int64) for _ in queries.ids]

    def meet(self, ids: np.ndarray, impact: np.ndarray) -> None:
        """Compare all queries with documents; `impact` has a row for each term and a column for each document."""
        present, highest = impact > 0, impact.max(axis=1).astype(np.int64)
        for i, places in enumerate(self.queries.places):
            held = present[places]
            one, kind = by_mask(held)
            most = (self.weights[i] * highest[places]) @ held[:, one]
            order = np.argsort(-most, kind="stable")
            at, step = 0, self.k
            while at < len(order) and most[order[at]] >= self.least(i):
                chosen = np.zeros(len(most), dtype=bool)
                chosen[order[at : at + step]] = True
                columns = np.flatnonzero(chosen[kind])
                self.add(i, ids[columns], self.weights[i] @ impact[np.ix_(places, columns)].astype(np.int64))
                at, step = at + step, step * 2

    def least(self, i: int) -> int:
        """What a further document has to reach."""
        return int(self.scores[i][-1]) if len(self.scores[i]) == self.k else 1

    def add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least(i)
        ids, scores = np.concatenate([self.ids[i], ids[enough]]), np.concatenate([self.scores[i], scores[enough]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[i], self.scores[i] = ids[order], scores[order]

    def rows(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.ids])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.queries.ids, pa.int64()).take(pa.array(item)), pa.array(np.concatenate(self.ids)),
             pa.array(np.concatenate(self.scores))], names=["item_id", "doc_id", "score"])


def found_in(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every task for each of the queries."""
    with_terms, length, holders = statistics(docs, queries.terms)
    weights = np.floor(1000 * np.log((2 * with_terms + 2) / (2 * holders + 1))).astype(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best, width = Best(queries, weights, k), max(64, TABLE // len(queries.terms))
        ids, impact, used = np.zeros(width, dtype=np.int64), np.zeros((len(queries.terms), width), dtype=np.int32), 0
        for batch in batches:
            texts, own = batch.column("text"), batch.column("doc_id").to_numpy()
            for low, high in groups(texts):
                n, row, place, times = occurrences(texts.slice(low, high - low), queries.terms)
                norm = 75 + 25 * n * with_terms // length
                value = 1_000_000_000 * times // (1000 * times + 12 * norm[row])
                for first in range(0, high - low, width):
                    size = min(width, high - low - first)
                    if used + size > width:
                        best.meet(ids[:used], impact[:, :used])
                        impact[:], used = 0, 0
                    of = slice(*np.searchsorted(row, (first, first + size)))
                    impact[place[of], used + row[of] - first] = value[of]
                    ids[used : used + size] = own[low + first : low + first + size]
                    used += size
        if used:
            best.meet(ids[:used], impact[:, :used])
        yield best.rows()

    return docs.mapInArrow(search, "item_id long, doc_id long, score long") if length else docs.sparkSession.createDataFrame(
        [], "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of `docs` (doc_id, text) with the highest score
    above 0 for each of `items` (item_id, text); ties go to the smaller doc_id.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. With N
    documents that have terms, of which df hold the term, the weight is floor(1000 * ln((2N + 2) / (2df + 1))).
    A term that occurs tf times in a document of n terms adds, for each time it stands in the item,
    weight * (10^9 tf div (1000 tf + 12 m)), where m = 75 + 25 n N div (terms of all documents).

    NULL and empty texts have no terms: such documents match nothing, such items have no rows. Documents
    without an id are left out everywhere; each of several rows of one id counts as a document. Of
    several items of one id the greatest text counts. Terms are compared by 64-bit hashes.

    Every block of items reads the documents twice, once for the counts and once for the scores.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.groupBy("item_id").agg(F.max("text").alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in blocks(asked):
        found = found.union(found_in(docs, queries, k))
    order = [F.desc("score"), "doc_id"]
    parts = top_k_per_group(found.withColumn("part", F.spark_partition_id() % PARTS), ["item_id", "part"], order, k)
    return top_k_per_group(parts, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")


def run_best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for every item of the benchmark table."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
