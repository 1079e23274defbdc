"""Sampled subword segmentations with a SentencePiece vocabulary.

A text has many segmentations into pieces of the vocabulary. Each has a probability, the product of
those of its pieces. Forward filtering sums the probabilities of all segmentations up to every
character of a word; backward sampling then draws one from the end to the start. The random numbers
come from the row's key and the place in its text, so that every run draws the same pieces wherever
the row lies. Decoding gives back the exact text.

A vocabulary of merges has ranks instead of probabilities; a piece of rank r counts as 1 / (r + 2),
as word frequencies roughly do. `sharpness` above 1 favours frequent, and so longer, pieces.

Everything runs on arrays: the distinct words of a group of texts are filtered together, and then
all their occurrences are drawn together. A word here has all spaces before it, which pieces may
join. A long one is divided where no piece reaches across, which changes no segmentation; if what is
left is still long, it is filtered by itself.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import BASE, INVERSE, groups, mix, powers
from cairn.sources.tables import read_table

GROUP_BYTES = 1 << 20
LONGEST_WORD = 48  # characters; longer words are divided or filtered by themselves
BLOCK = 1 << 16  # characters of long words that are looked up at once
WIDTHS = (*range(2, 17), 20, 24, 32, LONGEST_WORD)  # words up to each length are filtered together
SPACE_MARK = "▁"
UNKNOWN = 1e-5  # weight of a character that has no piece of its own and is written as bytes


class Lattice:
    """The vocabulary, looked up by hashes of character runs."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        names = [vocabulary.id_to_piece(i) for i in range(n)]
        bytes_, pieces = {}, {}
        for i, name in enumerate(names):
            if vocabulary.is_byte(i):
                bytes_[int(name[3:5], 16)] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                pieces[name.replace(SPACE_MARK, " ")] = i
        self.byte_ids = np.array([bytes_[b] for b in range(256)], dtype=np.int32)
        self.texts = [b""] * n
        for text, i in [*((t.encode(), i) for t, i in pieces.items()), *((bytes([b]), i) for b, i in bytes_.items())]:
            self.texts[i] = text
        own = [(t, i) for t, i in pieces.items() if " " not in t.lstrip(" ")]  # spaces only ever start a word
        self.longest = max(len(t) for t, _ in own)
        rank = {i: r for r, (_, i) in enumerate(sorted(own, key=lambda p: (-vocabulary.get_score(p[1]), p[1])))}
        padded = code_points("".join(t.ljust(self.longest, "\0") for t, _ in own)).reshape(len(own), -1).T
        runs = np.stack([h[0] for h in run_hashes(padded, self.longest)])
        hashes = runs[[len(t) - 1 for t, _ in own], np.arange(len(own))]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i in own], dtype=np.int32)[order]
        weights = np.array([1.0 / (rank[i] + 2.0) for _, i in own])[order] ** sharpness
        self.weights = weights / weights.sum()
        # Where the hashes begin that share their first 20 bits with a given one, and how many do at most.
        prefix = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.first = np.full(1 << 20, -1, dtype=np.int32)
        self.first[prefix[::-1]] = np.arange(len(prefix), dtype=np.int32)[::-1]
        self.shared = int(np.bincount(prefix).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(id, weight) of the piece with each hash; -1 and 0 where there is none."""
        ids, weights = np.full(len(hashes), -1, dtype=np.int32), np.zeros(len(hashes), dtype=np.float32)
        place = self.first[hashes >> np.uint64(44)]
        at = np.flatnonzero(place >= 0)
        place, wanted = place[at], hashes[at]
        for _ in range(self.shared):
            same = self.hashes[place] == wanted
            hit, found = at[same], place[same]
            ids[hit], weights[hit] = self.ids[found], self.weights[found]
            at, wanted = at[~same], wanted[~same]
            place = np.minimum(place[~same] + 1, len(self.hashes) - 1)
        return ids, weights

    def forward(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of up to equal width (columns of code points): for each word, end and length of
        the last piece its id, and the probability that it is at most this long, given all before."""
        width, n = chars.shape
        longest = min(self.longest, width)
        ids = np.full((width, longest, n), -1, dtype=np.int32)
        weights = np.zeros((width, longest, n), dtype=np.float32)
        for k, hashes in enumerate(run_hashes(chars, longest)):
            found = self.find(hashes.ravel())
            ids[k:, k], weights[k:, k] = (x.reshape(-1, n) for x in found)
        weights[:, 0][ids[:, 0] < 0] = UNKNOWN
        total = [np.ones(n)]
        for end in range(width):
            sums = [weights[end, 0] * total[end]]
            for k in range(1, min(end + 1, longest)):
                sums.append(sums[-1] + weights[end, k] * total[end - k])
            total.append(sums[-1])
            for k, s in enumerate(sums):
                weights[end, k] = s / total[-1]
            weights[end, len(sums) - 1 :] = 1
        return np.ascontiguousarray(ids.transpose(2, 0, 1)), np.ascontiguousarray(weights.transpose(2, 0, 1))

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all texts, number of them in each text); a key seeds the draws of its text."""
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], dtype=np.int64)
        chars = code_points("".join(" " + t for t in texts if t))
        first = np.concatenate([[0], np.cumsum(lengths)])
        drawn = np.full(len(chars), -1, dtype=np.int32)  # at the last character of each drawn piece
        if len(chars):
            begins = chars == 32
            begins[1:] &= chars[:-1] != 32
            begins[first[:-1][lengths > 0]] = True
            starts = np.flatnonzero(begins)
            size = np.diff(np.append(starts, len(chars)))
            if size.max() > LONGEST_WORD:
                long = size > LONGEST_WORD
                starts = np.sort(np.concatenate([starts, self._divisions(chars, starts[long], size[long])]))
                size = np.diff(np.append(starts, len(chars)))
            seeds = np.repeat(keys, lengths)
            place = (np.arange(len(chars)) - np.repeat(first[:-1], lengths)).astype(np.uint64)
            total = np.zeros(len(chars) + 1, dtype=np.uint64)
            np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(chars)), out=total[1:])
            words = (total[starts + size] - total[starts]) * powers(INVERSE, len(chars))[starts]
            low = 0
            for width in WIDTHS:
                own = np.flatnonzero((size > low) & (size <= width))
                low = width
                if len(own):
                    self._draw(chars, words[own], starts[own], size[own], width, seeds, place, drawn)
            for i in np.flatnonzero(size > LONGEST_WORD):
                part = slice(starts[i], starts[i] + size[i])
                self._draw_long(chars[part], chances(seeds[part], place[part]), drawn[part])
        return self._written(chars, drawn, first)

    def _divisions(self, chars, starts, size) -> np.ndarray:
        """The places inside the given words that no piece reaches across."""
        offset = np.cumsum(size + 1) - size - 1  # a character that no piece has stands after each word
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        source, target = np.repeat(starts, size) + at, np.repeat(offset, size) + at
        joined = np.zeros(int((size + 1).sum()), dtype=chars.dtype)
        joined[target] = chars[source]
        across = np.zeros(len(joined) + 1, dtype=np.int32)  # pieces that begin to reach across here, less those that end
        for low in range(0, len(joined), BLOCK):
            block = joined[low : low + BLOCK + self.longest - 1]
            for k, hashes in enumerate(run_hashes(block, min(self.longest, len(block)))):
                if k:
                    begin = low + np.flatnonzero(self.find(hashes[:BLOCK])[0] >= 0)
                    across[begin + 1] += 1
                    across[begin + k + 1] -= 1
        return source[(np.cumsum(across)[target] == 0) & (at > 0)]

    def _ending(self, chars, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, weights) of the pieces that end at each place from low to high, by length."""
        before = min(low, self.longest - 1)
        block = chars[low - before : high]
        ids = np.full((len(block), self.longest), -1, dtype=np.int32)
        weights = np.zeros((len(block), self.longest))
        for k, hashes in enumerate(run_hashes(block, min(self.longest, len(block)))):
            ids[k:, k], weights[k:, k] = self.find(hashes)
        weights[:, 0][ids[:, 0] < 0] = UNKNOWN
        return ids[before:], weights[before:]

    def _draw_long(self, chars, chance, drawn) -> None:
        """Filters one word of any length and draws its pieces; only the sums are kept for all of it."""
        logs = np.zeros(len(chars) + 1)  # of the sums, which get too small for a number
        recent = np.zeros(self.longest)  # the last sums, latest first, as shares of the latest
        recent[0] = 1
        for low in range(0, len(chars), BLOCK):
            for end, weights in enumerate(self._ending(chars, low, min(low + BLOCK, len(chars)))[1], low):
                total = float(weights @ recent)
                logs[end + 1] = logs[end] + math.log(total)
                recent[1:] = recent[:-1] / total
                recent[0] = 1
        last = len(chars) - 1
        for low in range((len(chars) - 1) // BLOCK * BLOCK, -1, -BLOCK):
            ids, weights = self._ending(chars, low, min(low + BLOCK, len(chars)))
            while last >= low:
                n = min(last + 1, self.longest)
                upto = np.cumsum(weights[last - low, :n] * np.exp(logs[last + 1 - n : last + 1][::-1] - logs[last + 1]))
                length = int((upto[:-1] <= chance[last] * upto[-1]).sum())
                piece = ids[last - low, length]
                drawn[last] = piece if piece >= 0 else -2
                last -= length + 1

    def _draw(self, chars, words, starts, size, width, seeds, place, drawn) -> None:
        """Filters the distinct words once and draws the pieces of all their occurrences, last ones first."""
        _, one, word = np.unique(words, return_index=True, return_inverse=True)
        place_in_word = np.arange(width)[:, None]
        columns = chars[np.minimum(starts[one] + place_in_word, len(chars) - 1)]
        ids, upto = self.forward(np.where(place_in_word < size[one], columns, 0))
        left = size.copy()
        while len(word):
            last = starts + left - 1
            chance = chances(seeds[last], place[last])
            length = (upto[word, left - 1] <= chance[:, None]).sum(axis=1)
            piece = ids[word, left - 1, length]
            piece[piece < 0] = -2
            drawn[last] = piece
            left = left - length - 1
            more = left > 0
            word, starts, left = word[more], starts[more], left[more]

    def _written(self, chars, drawn, first) -> tuple[np.ndarray, np.ndarray]:
        """The drawn pieces in order; a character without a piece becomes the pieces of its bytes."""
        at = np.flatnonzero(drawn != -1)
        ids, char = drawn[at], chars[at]
        unknown = ids == -2
        n = np.where(unknown, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
        out = np.repeat(ids, n)
        offset = np.concatenate([[0], np.cumsum(n)])
        if unknown.any():
            raw = np.frombuffer(char[unknown].astype("<u4").tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
            out[np.repeat(unknown, n)] = self.byte_ids[raw]
        return out, np.diff(offset[np.searchsorted(at, first)])

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that stands before every text."""
        return b"".join([self.texts[i] for i in ids])[1:].decode()


def chances(seeds: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A random number from 0 to 1 for each place of a text."""
    return (mix(seeds + mix(place)) >> np.uint64(11)).astype(float) / (1 << 53)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def run_hashes(chars: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length up to `longest` a hash of the characters from each place of each column on."""
    values = mix(chars.astype(np.uint64) + np.uint64(1))
    total = np.zeros(chars.shape, dtype=np.uint64)
    for k in range(longest):
        total = total[: len(chars) - k] * np.uint64(BASE) + values[k:]
        yield mix(total)


def piece_sampler(spark: SparkSession, model_path: str, sharpness: float = 1.0):
    """A function of (text, key) columns that gives the ids of sampled pieces as an array.

    The same text and key always give the same pieces. A NULL text gives NULL, an empty one no
    pieces. The model file is read on the driver and sent along.
    """
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = Lattice(shared.value, sharpness)
        for texts, keys in batches:
            seeds = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            ids, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
            filled = texts.fill_null("")
            for low, high in groups(filled, GROUP_BYTES):
                found, n = lattice.sample(filled.slice(low, high - low).to_pylist(), seeds[low:high])
                ids.append(found)
                sizes.append(n)
            offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32), mask=np.append(texts.is_null(), False))
            yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))

    return F.arrow_udf(encode, "array<int>")


def piece_decoder(spark: SparkSession, model_path: str):
    """A function of a column of piece ids that gives their text; NULL stays NULL."""
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(shared.value)
        for batch in batches:
            yield pa.array([lattice.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch], pa.string())

    return F.arrow_udf(decode, "string")


def sampled_pieces(docs: DataFrame, model_path: str, seed: int = 0) -> DataFrame:
    """(doc_id, n_pieces, pieces): a sampled segmentation of every row's whole text.

    Draws are seeded by the id and `seed`: repeated rows get equal pieces, another seed gives
    another segmentation. NULL texts have NULL pieces and 0 of them. Other columns are ignored.
    """
    encode = piece_sampler(docs.sparkSession, model_path)
    pieces = docs.select("doc_id", encode("text", F.xxhash64(F.lit(seed), "doc_id")).alias("pieces"))
    return pieces.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces")


def run_sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of the documents table with the model in the folder TOKENIZER_DIR, decoded again.

    decoded_sha256 is the digest of the text that the pieces give, NULL for a NULL text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decode = piece_decoder(spark, path)
    pieces = sampled_pieces(read_table(spark, data_dir, "documents"), path)
    return pieces.withColumn("decoded_sha256", F.sha2(decode("pieces").cast("binary"), 256))
