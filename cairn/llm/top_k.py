"""Exact nearest vectors by inner product, with bounds from segment statistics.

Vectors become whole numbers. A vector's dimensions are cut into segments, of which only the sum and
the deviation from the mean are kept. From these follows a lower bound of the distance of two
vectors, and so an upper bound of their inner product: sum over segments of n * (mean * mean' +
deviation * deviation'). Bounds are computed with few segments first and with more for what is left;
exact products are computed only for pairs that can still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

QUERIES = 16_384  # queries that one task holds
BLOCK = 1024  # queries, and candidates, whose bounds are computed at once
LEVELS = (4, 16)  # segments of the coarse and of the fine bounds


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it is not NULL and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """For each row the segments' means and deviations, scaled so that the product of two rows is
    an upper bound of the inner product of the vectors."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    out = [np.zeros(len(x))]
    for low, high in zip(edges[:-1], edges[1:]):
        part = x[:, low:high].astype(float)
        mean = part.mean(axis=1)
        out += [mean * np.sqrt(high - low), np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1))]
    return np.column_stack(out)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


class Best:
    """The k best candidates so far of each of some queries: by product, then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors, n) for n in LEVELS]
        self.query = self.found = self.score = np.zeros(0, dtype=np.int64)

    def least(self) -> np.ndarray:
        """What a further candidate has to reach for each query."""
        out = np.full(len(self.ids), -np.inf)
        rank = np.arange(len(self.query)) - np.searchsorted(self.query, self.query)
        last = rank == self.k - 1
        out[self.query[last]] = self.score[last]
        return out

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query, found, score = (np.concatenate(x) for x in ((self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
        query, found, score = query[new], found[new], score[new]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        self.query, self.found, self.score = query[top], found[top], score[top]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with a block of candidates, coarse bounds first."""
        coarse, fine = (segment_statistics(vectors, n) for n in LEVELS)
        for low in range(0, len(self.ids), BLOCK):
            own = slice(low, low + BLOCK)
            bound = self.statistics[0][own] @ coarse.T
            bound += 1e-9 * np.abs(bound) + 1e-6  # what rounding may have taken
            bound[self.ids[own, None] == ids[None]] = -np.inf
            # The candidates with the highest bounds go first, since their products raise what others must reach.
            top = np.argpartition(-bound, min(self.k, len(ids)) - 1, axis=1)[:, : self.k]
            self.exact(low + np.repeat(np.arange(len(bound)), top.shape[1]), top.ravel(), ids, vectors)
            least = self.least()
            query, at = np.nonzero((bound >= least[own, None]) & (bound > -np.inf))
            query += low
            for part in range(0, len(query), 1 << 16):
                q, c = query[part : part + (1 << 16)], at[part : part + (1 << 16)]
                near = products(self.statistics[1][q], fine[c])
                left = near + 1e-9 * np.abs(near) + 1e-6 >= least[q]
                self.exact(q[left], c[left], ids, vectors)

    def exact(self, query: np.ndarray, at: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        other = self.ids[query] != ids[at]
        query, at = query[other], at[other]
        self.add(query, ids[at], products(self.vectors[query], vectors[at]))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, the shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width)[None] < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product to each query.

    `vectors` has vec_id and embedding, an array of numbers x that count as floor(256 * x). Queries
    are the rows where `is_query` holds; every row of another id is a candidate. Ties go to the
    smaller vec_id. Rows without an id, or whose vector is NULL or holds a NULL or a number that is
    not finite, take no part; of several rows of one id the greatest vector counts. A shorter
    vector counts as if it ended in zeros. Products must fit a 64-bit number.

    Queries form groups of about QUERIES; each group meets every candidate, spread over several
    tasks. A task holds its queries and reads the candidates in a stream.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"), is_query.alias("asks"))
    sizes = rows.agg(F.count_if("asks").alias("n"), F.max(F.size("v")).alias("width")).first()
    groups, width = -(-sizes["n"] // QUERIES) or 1, max(sizes["width"] or 0, 1)
    stripes = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups)
    group, stripe = F.pmod(F.xxhash64("vec_id"), F.lit(groups)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")
    queries = rows.where("asks").select("vec_id", "v", "asks", every(stripes)).withColumn("task", group * stripes + F.col("i"))
    candidates = rows.select("vec_id", "v", F.lit(False).alias("asks"), every(groups)).withColumn("task", F.col("i") * stripes + stripe)
    met = queries.unionByName(candidates).repartitionById(groups * stripes, F.col("task").cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, best = [], [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            own, v = batch.column("vec_id").to_numpy(), matrix(batch.column("v"), width)
            n = int(asks.sum())  # queries come first
            if n:
                ids.append(own[:n])
                held.append(v[:n])
            if n < len(own) and held:
                best = best or Best(np.concatenate(ids), np.concatenate(held), k)
                for low in range(n, len(own), BLOCK):
                    best.meet(own[low : low + BLOCK], v[low : low + BLOCK])
        if best:
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[best.query]), pa.array(best.found), pa.array(best.score)],
                names=["query_id", "vec_id", "score"])

    found = met.sortWithinPartitions(F.desc("asks")).select("vec_id", "v", "asks").mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
