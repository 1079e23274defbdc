"""Document quality by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its whole text, transformed to be roughly normal.
Both classes are normal densities whose covariances are shrunk towards the pooled one and towards
its diagonal; a score is the logistic of the difference of log densities, each a Mahalanobis
distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import Words, groups
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

FEATURES = (
    "words", "word_length", "word_length_spread", "upper", "digits", "symbols", "stops",
    "bare_marks", "repeats", "variety", "lines",
)


def byte_class(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(chars)] = True
    return flags


UPPER = byte_class(bytes(range(65, 91)))
LOWER = byte_class(bytes(range(97, 123)))
DIGITS = byte_class(b"0123456789")
STOPS = byte_class(b".,;:?")
SYMBOLS = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalnum())) & ~STOPS
LETTERS = UPPER | LOWER | DIGITS | (np.arange(256) >= 128)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text. A text without words has zeros for all shares."""
    out = np.zeros((len(texts), len(FEATURES)))
    for low, high in groups(texts):
        part = Words(texts.slice(low, high - low))
        out[low:high] = group_statistics(part)
    return out


def group_statistics(w: Words) -> np.ndarray:
    n = w.counts().astype(float)
    some = np.maximum(n, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
        return total[w.first[1:]] - total[w.first[:-1]]

    def in_words(flags: np.ndarray) -> np.ndarray:
        """Bytes of the class in each word."""
        total = np.concatenate([[0], np.cumsum(flags[w.data], dtype=np.int64)])
        return total[w.ends] - total[w.starts]

    length = (w.ends - w.starts).astype(float)
    size = np.maximum(per_text(length), 1)
    upper, lower, hashes = per_text(in_words(UPPER)), per_text(in_words(LOWER)), w.hashes(lower=True)
    same = np.zeros(len(hashes))
    same[1:] = hashes[1:] == hashes[:-1]
    text_of = np.repeat(np.arange(len(n)), w.counts())
    same[w.first[:-1][n > 0]] = 0
    order = np.lexsort((hashes, text_of))
    new = np.ones(len(hashes))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    mean = per_text(length) / some
    breaks = np.concatenate([[0], np.cumsum(w.data == 10)])
    lines = per_text(np.diff(breaks[w.starts], prepend=0) > 0) if len(hashes) else n
    share = lambda part, whole: np.sqrt(part / whole)
    return np.column_stack([
        np.log1p(n),
        np.log1p(mean),
        np.sqrt(np.maximum(per_text(length**2) / some - mean**2, 0)) / np.maximum(mean, 1),
        share(upper, np.maximum(upper + lower, 1)),
        share(per_text(in_words(DIGITS)), size),
        share(per_text(in_words(SYMBOLS)), size),
        share(per_text(in_words(STOPS)), size),
        share(per_text(in_words(LETTERS) == 0), some),
        share(per_text(same), some),
        np.log((per_text(new) + 1) / (n + 1)),
        share(lines, some),
    ])


@dataclass
class QuadraticDiscriminant:
    """Two normal classes: means, inverse Cholesky factors, and constants of the log densities.

    centre and scale standardise the statistics first.
    """

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    @classmethod
    def fit(cls, n: list[float], sums: list[np.ndarray], squares: list[np.ndarray], shrink: float, ridge: float):
        """From the count, the sum and the sum of outer products of each class's statistics.

        A class without rows takes the pooled moments. shrink is the weight of the pooled
        covariance in each class's own, ridge that of the identity in both.
        """
        total = max(sum(n), 1.0)
        centre = sum(sums) / total
        spread = np.diag(sum(squares)) / total - centre**2
        scale = np.sqrt(np.maximum(spread, 1e-6))
        size = len(centre)
        means, covariances = [], []
        for k, s, q in zip(n, sums, squares):
            mean = s / k if k else centre
            moment = q / k if k else sum(squares) / total
            means.append((mean - centre) / scale)
            covariances.append((moment - np.outer(mean, mean)) / np.outer(scale, scale))
        pooled = sum(k * c for k, c in zip(n, covariances)) / total if sum(n) else np.eye(size)
        factors, constants = [], []
        for k, c in zip(n, covariances):
            mixed = (1 - ridge) * ((1 - shrink) * c + shrink * pooled) + ridge * np.eye(size)
            factor = np.linalg.cholesky(mixed)
            factors.append(np.linalg.inv(factor))
            constants.append(float(np.log((k + 1) / (total + 2)) - np.log(np.diag(factor)).sum()))
        return cls(centre, scale, means, factors, constants)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        z = (x - self.centre) / self.scale
        logs = [c - 0.5 * (((z - m) @ f.T) ** 2).sum(axis=1)
                for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def statistics_of():
    """A function of a text column that gives its FEATURES as an array; NULL counts as empty."""

    def statistics(texts: pa.Array) -> pa.Array:
        x = text_statistics(texts.fill_null(""))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], type=pa.int32()), x.ravel())

    return F.arrow_udf(statistics, "array<double>")


def fit_quality(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Fit on rows of (statistics, quality), quality being 0 or 1; other rows are ignored.

    Executors add up each class's moments; the driver gets one small matrix per task and class.
    """
    width = len(FEATURES)

    def moments(batches):
        n, s, q = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
        for b in batches:
            if b.num_rows:
                x = b.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                y = b.column("quality").to_numpy(zero_copy_only=False)
                for k in (0, 1):
                    own = x[y == k]
                    n[k] += len(own)
                    s[k] += own.sum(axis=0)
                    q[k] += own.T @ own
        flat = np.concatenate([n[:, None], s, q.reshape(2, -1)], axis=1).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(flat)], names=["i", "v"])

    rows = labelled.where(F.col("quality").isin(0, 1)).select("statistics", F.col("quality").cast("int"))
    total = rows.mapInArrow(moments, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(2 * (1 + width + width * width))
    for r in total:
        flat[r["i"]] = r["v"]
    flat = flat.reshape(2, -1)
    return QuadraticDiscriminant.fit(
        list(flat[:, 0]), list(flat[:, 1 : 1 + width]), [m.reshape(width, width) for m in flat[:, 1 + width :]],
        shrink, ridge)


def training_row(doc_id):
    """Whether a document's label may be learnt from: four of five, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 0


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs`.

    The classifier learns from the labels (doc_id, quality) of documents that are not held out;
    labels that are NULL or not 0 or 1 are ignored, and of several for one id the lowest counts.
    score is the probability of quality 1 (also of empty and NULL texts), predicted is 1 from
    `threshold` on. Without any labels every score is 0.5. Repeated rows are scored each.
    """
    described = cut_lineage(docs.select("doc_id", statistics_of()("text").alias("statistics")))
    model = fit_quality(labelled_rows(described, labels))
    score = quality_score(model)
    return described.select(
        "doc_id",
        (~training_row(F.col("doc_id"))).alias("held_out"),
        score("statistics").alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs`, all columns, whose score is at least `threshold`; see `quality_scores`."""
    statistics = statistics_of()
    model = fit_quality(labelled_rows(docs.select("doc_id", statistics("text").alias("statistics")), labels))
    return docs.where(quality_score(model)(statistics("text")) >= threshold)


def labelled_rows(described: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where(training_row(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return described.select("doc_id", "statistics").join(known, "doc_id")


def quality_score(model: QuadraticDiscriminant):
    """The model as a function of a statistics column."""

    def score(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        return pa.array(model.scores(rows) if len(x) else [], type=pa.float64())

    return F.arrow_udf(score, "double")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
