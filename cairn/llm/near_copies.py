"""Near copies of documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its shingles, runs of five words by default. Its signature has 60 symbols,
the low byte of the least hash under each of 60 hash functions; two sets of similarity s differ in about (1 - s) * 60 symbols.
The signature is split into 10 chunks of 6. If two differ in at most 19 symbols, some chunk has at
most one difference, so both have an equal key among those that leave out one symbol of a chunk: all
such pairs meet. Of more different pairs at the required similarity, about two in 100,000 do not.

All links are confirmed on full shingle sets, and pairs never become rows. Each set is first tested
against one other, the key leader with which it shares most keys; this links most of a large group of
near copies. Of each key whose sets are still in several components, the most frequent component is
the hub; the other sets of the key are compared with all that meet there. A hub's sets are dealt into tiles,
and a task compares two tiles: the sizes of all intersections are one matrix product. It returns which
components are linked, so never more rows than it got.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import Words, groups, mix, runs
from cairn.operators.graph import connected_components
from cairn.session import StepTables
from cairn.sources.tables import read_table

SHINGLE = 5  # words
CHUNKS, CHUNK = 10, 6
SYMBOLS = CHUNKS * CHUNK
FUNCTIONS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
TILE_SETS, TILE_SHINGLES = 2048, 1 << 21  # about how many sets, and shingles of all its sets, a tile has
RARE = 8  # shingles of at most so many sets are counted pair by pair, others by matrix products
COLUMNS = 2048  # shingles in one matrix product


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles, A-Z taken as a-z.

    A text of fewer words has one shingle of them all, a text without words none.
    """
    for low, high in groups(texts):
        words = Words(texts.slice(low, high - low))
        hashes = words.hashes(lower=True)
        shingles = runs(hashes, size)
        for start, end in zip(words.first[:-1], words.first[1:]):
            if end - start >= size:
                yield np.unique(shingles[start : end - size + 1])
            elif end > start:
                yield runs(hashes[start:end], int(end - start)) + np.uint64(end - start)
            else:
                yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for low in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[low : low + 4096, None] * FUNCTIONS).min(axis=0))
    return (mix(least) & np.uint64(0xFF)).astype(np.uint8).tobytes()


def described(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row, n_shingles, set_id, signature); equal sets have equal ids, NULL if empty.

    row is a hash of the id and the text, by which a text is found again.
    """

    def describe(texts: pa.Array) -> pa.Array:
        n, ids, signatures = [], [], []
        for s in shingle_sets(texts, size):
            n.append(len(s))
            ids.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True) if len(s) else None)
            signatures.append(signature(s) if len(s) else None)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())],
                                          names=["n_shingles", "set_id", "signature"])

    udf = F.arrow_udf(describe, "n_shingles long, set_id long, signature binary")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), udf("text").alias("d")).select("doc_id", "row", "d.*")


def chunk_keys(signature: Column) -> Column:
    """A key for each chunk and each of its symbols that is left out."""
    keys = []
    for i in range(SYMBOLS):
        start, left_out = i - i % CHUNK + 1, i % CHUNK
        rest = F.concat(F.substring(signature, start, left_out), F.substring(signature, start + left_out + 1, CHUNK - 1 - left_out))
        keys.append(F.xxhash64(F.lit(i), rest))
    return F.array(*keys)


def similar(percent: int):
    """Whether two sorted sets share at least this percentage of their union."""

    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
            both = 0
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(test, "boolean")


def intersections(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets at `left` shares with each of those at `right`.

    No place may stand twice in `left` or in `right`.
    """
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    of, shingle = of[order], shingle[order]
    row, column = np.full(len(sets), -1), np.full(len(sets), -1)
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    itself = left[column[left] >= 0]
    out[row[itself], column[itself]] = [len(sets[i]) for i in itself]

    rare = times[shingle] <= RARE
    of_rare, rare = of[rare], shingle[rare]
    for step in range(1, RARE):  # the sets of a shingle stand side by side
        same = np.flatnonzero(rare[step:] == rare[:-step])
        for a, b in ((of_rare[same], of_rare[same + step]), (of_rare[same + step], of_rare[same])):
            wanted = (row[a] >= 0) & (column[b] >= 0)
            place, n = np.unique(row[a[wanted]] * len(right) + column[b[wanted]], return_counts=True)
            out.ravel()[place] += n

    frequent = np.flatnonzero(times > RARE)
    for low in range(0, len(frequent), COLUMNS):
        own = frequent[low : low + COLUMNS]
        part = slice(*np.searchsorted(shingle, (own[0], own[-1] + 1)))
        known = times[shingle[part]] > RARE
        holds = np.zeros((len(sets), len(own)), dtype=np.float32)
        holds[of[part][known], np.searchsorted(own, shingle[part][known])] = 1
        product = holds[left] @ holds[right].T
        product[row[itself], column[itself]] = 0
        out += product
    return out


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least label that links between the labels in `a` and `b` lead to, for each label."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[labels]
        if (new == labels).all():
            return labels
        labels = new


def tile_linker(percent: int):
    """A function of the sets in two tiles that gives (src, dst), linked components."""

    def link(tiles: pa.Table) -> pa.Table:
        _, first, place = np.unique(tiles["set_id"].to_numpy(), return_index=True, return_inverse=True)
        asks = tiles["asks"].to_numpy().astype(bool)
        left, right = np.unique(place[asks]), np.unique(place[~asks])
        src = dst = np.zeros(0, dtype=np.int64)
        if len(left) and len(right):
            names, component = np.unique(tiles["of"].to_numpy()[first], return_inverse=True)
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in tiles["shingles"].take(pa.array(first))]
            size = np.array([len(s) for s in sets])
            both = intersections(sets, left, right).astype(np.int64)
            a, b = np.nonzero((100 + percent) * both >= percent * (size[left][:, None] + size[right][None]))
            labels = merged(np.arange(len(names)), component[left[a]], component[right[b]])
            moved = np.flatnonzero(labels != np.arange(len(names)))
            src, dst = names[moved], names[labels[moved]]
        return pa.table({"src": src, "dst": dst})

    return link


def hub_members(met: DataFrame, labels: DataFrame, steps: StepTables) -> DataFrame:
    """(hub, set_id, of) of the sets at keys whose sets are in several components; the hub is the most frequent one."""
    placed = steps.keep(met.join(labels, "set_id", "left").select("key", "set_id", F.coalesce("of", "set_id").alias("of")))
    parts = placed.groupBy("key", "of").agg(F.count(F.lit(1)).alias("n"))
    hubs = parts.groupBy("key").agg(F.max(F.struct("n", "of"))["of"].alias("hub"), F.count(F.lit(1)).alias("parts"))
    members = steps.keep(placed.join(hubs.where("parts > 1").select("key", "hub"), "key").select("hub", "set_id", "of").distinct())
    steps.drop(placed)
    return members


def tile_links(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(src, dst): components that a link joins, among `members` (hub, set_id, of) of each hub.

    The sets outside the hub's component ask, all sets answer. Both are dealt into tiles by their ids, and
    every tile that asks meets every one that answers.
    """
    asks, n, size = F.col("of") != F.col("hub"), F.count(F.lit(1)), F.sum(F.octet_length("shingles") / 8)
    rows = members.join(shingles, "set_id")
    tiles = lambda n, size: F.greatest(F.ceil(n / TILE_SETS), F.ceil(size / TILE_SHINGLES), F.lit(1))
    counted = rows.groupBy("hub").agg(
        tiles(n, size).alias("answering"),
        tiles(F.count_if(asks), F.sum(F.when(asks, F.octet_length("shingles") / 8))).alias("asking"))
    dealt = rows.join(counted, "hub")
    tile = lambda of: F.pmod(F.xxhash64("set_id"), F.col(of))
    each = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    columns = ["set_id", "of", "shingles"]
    asking = dealt.where(asks).select("hub", tile("asking").alias("i"), each("answering").alias("j"), F.lit(1).alias("asks"), *columns)
    answering = dealt.select("hub", each("asking").alias("i"), tile("answering").alias("j"), F.lit(0).alias("asks"), *columns)
    met = asking.union(answering).repartition("hub", "i", "j")  # else all tiles of a hub would stay in one task
    return met.groupBy("hub", "i", "j").applyInArrow(tile_linker(percent), "src long, dst long")


def near_copies(docs: DataFrame, percent: int = 80, size: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked if their sets of shingles of `size` words share at least `percent` of their
    union; the signature is made for 80 and more. component_id is the least doc_id that links lead to, kept
    whether the row has it itself. A NULL text or one without words has no shingles and stands alone.
    Repeated rows are exact copies of each other, so all of them have the same component; rows that
    share an id but not the text are different documents.
    """
    steps = StepTables(docs.sparkSession, "near-copies")
    placed = components(docs, percent, size)
    least = steps.keep(placed.where("of IS NOT NULL").groupBy("of").agg(F.min("doc_id").alias("least")))
    return placed.join(least, "of", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame, percent: int = 80, size: int = SHINGLE) -> DataFrame:
    """The rows of `docs`, all columns, without near copies: of each component the least id stays.

    Of rows with equal id and text one stays. Texts without words are copies of nothing else.
    """
    placed = components(docs, percent, size)
    alone = placed.where("of IS NULL").select("row")
    chosen = placed.where("of IS NOT NULL").groupBy("of").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    wanted = StepTables(docs.sparkSession, "near-copies").keep(alone.union(chosen.select("least.row")).distinct())
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), whole)
    return rows.join(wanted, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def components(docs: DataFrame, percent: int, size: int = SHINGLE) -> DataFrame:
    """(doc_id, row, n_shingles, of): `of` names the component of each row, NULL without shingles."""
    steps = StepTables(docs.sparkSession, "near-copies")
    rows = steps.keep(described(docs, size))
    sets = steps.keep(rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("row").alias("row"), F.min("signature").alias("signature")))
    keyed = sets.select("set_id", F.explode(chunk_keys(F.col("signature"))).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where(
        "leader <> last").select("key", "leader")
    met = steps.keep(keyed.join(leaders, "key"))

    # The full sets of all that meet another one, each from one text.
    full = F.arrow_udf(lambda texts: pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary()), "binary")
    chosen = met.select("set_id").distinct().join(sets, "set_id").select("set_id", "row")
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row")).join(chosen, "row")
    shingles = steps.keep(texts.dropDuplicates(["set_id"]).select("set_id", full("text").alias("shingles")))

    shared = met.where("set_id <> leader").groupBy("set_id", "leader").agg(F.count(F.lit(1)).alias("n"))
    closest = shared.groupBy("set_id").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
    leading = shingles.select(F.col("set_id").alias("leader"), F.col("shingles").alias("others"))
    led = steps.keep(closest.join(shingles, "set_id").join(leading, "leader").where(similar(percent)("shingles", "others")).select(
        F.col("set_id").alias("src"), F.col("leader").alias("dst")))
    labels = lambda links: steps.keep(connected_components(links).select(F.col("id").alias("set_id"), F.col("component").alias("of")))
    first = labels(led)
    members = hub_members(met, first, steps)
    links = steps.keep(tile_links(members, shingles, percent))
    second = labels(links)
    joined = second.select(F.col("set_id").alias("of"), F.col("of").alias("merged"))
    own = rows.join(first, "set_id", "left").withColumn("of", F.coalesce("of", "set_id"))
    placed = steps.keep(own.join(joined, "of", "left").select("doc_id", "row", "n_shingles", F.coalesce("merged", "of").alias("of")))
    steps.drop(rows, sets, met, shingles, led, first, members, links, second)
    return placed


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies in the documents table by shingles of four words."""
    return near_copies(read_table(spark, data_dir, "documents"), size=4)
