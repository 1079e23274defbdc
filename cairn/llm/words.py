"""Words and hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Hashes are 64-bit
polynomials over bytes (for words) or over word hashes (for runs of words), so that a batch of
texts is hashed with a few passes over its buffer instead of a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds a task's working memory.
GROUP_BYTES = 1 << 19

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call of the process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, GROUP_BYTES * 2), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes of text each; a longer text is a range of its own."""
    ends = offsets(texts)
    at, n = 0, len(texts)
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their buffer, one more than there are texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]


class Words:
    """The words of a group of texts.

    starts, ends: byte positions in `data`, in order; first: for each text the index of its first
    word, then the number of all words. A NULL text has no words. `separators` says for each byte
    whether it stands between words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        if texts.null_count:
            texts = texts.fill_null("")
        at = offsets(texts) if len(texts) else np.zeros(1, dtype=np.int32)
        low, high = int(at[0]), int(at[-1])
        buffer = texts.buffers()[2]
        self.data = np.frombuffer(buffer, dtype=np.uint8)[low:high] if high > low else np.zeros(0, dtype=np.uint8)
        at = at.astype(np.int64) - low
        if not len(self.data):
            self.starts = self.ends = np.zeros(0, dtype=np.int64)
            self.first = np.zeros(len(at), dtype=np.int64)
            return
        inside = ~separators[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = at[(at > 0) & (at < len(self.data))]
        begins[edge] = inside[edge]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[edge - 1] = inside[edge - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, at)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; with lower, A-Z count as a-z."""
        n = len(self.data)
        if not n:
            return np.zeros(0, dtype=np.uint64)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((LOWER_VALUES if lower else BYTE_VALUES)[self.data] * powers(BASE, n), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * powers(INVERSE, n)[self.starts])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbouring values; built from runs of 1, 2, 4, ... values."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    out, done = None, 0
    part, width = hashes, 1
    rest = size
    while rest:
        if rest & 1:
            if out is None:
                out = part
            else:
                n = len(hashes) - done - width + 1
                out = out[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[done : done + n]
            done += width
        rest >>= 1
        if rest:
            part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
            width *= 2
    return mix(out[: len(hashes) - size + 1])
