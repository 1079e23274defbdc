"""Approximate semi-join through a Bloom filter that is a table of its own.

All bits of a key lie in one block of 1,024, so the filter is a distributed table of blocks, about a fourth of the
size of the keys, and a row is tested with a single join on its block's number. The planner broadcasts the table
when it is small and shuffles both sides when it is not; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 1024
WORD_BITS = 64
#: Bits that a key sets, each chosen by 10 bits of one hash.
KEY_BITS = 6


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _positions(key: str) -> list[Column]:
    """The places of a key's bits in its block."""
    bits = F.xxhash64(key, F.lit(1))
    return [F.shiftrightunsigned(bits, 10 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int") for i in range(KEY_BITS)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """(block, words): the bits of every block that a key falls into, as 64-bit words."""
    bits = keys.select(_block(key, blocks).alias("block"), F.explode(F.array(*_positions(key))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % WORD_BITS)
    of_word = lambda i: F.bit_or(F.when(F.floor(F.col("at") / WORD_BITS) == i, bit).otherwise(F.lit(0).cast("long")))
    return bits.groupBy("block").agg(F.array(*[of_word(i) for i in range(BLOCK_BITS // WORD_BITS)]).alias("words"))


def bloom_semi_join(probe: DataFrame, probe_col: str, build: DataFrame, build_col: str, bits_per_key: int = 16) -> DataFrame:
    """Rows of `probe` whose key may be among the keys of `build`.

    Every row with such a key is kept; of the others about 1 in 1,000 with 16 bits for each key. NULL keys match
    nothing.
    """
    keys = build.select(F.col(build_col).alias("key")).where("key IS NOT NULL").distinct()
    blocks = -(-max(keys.count(), 1) * bits_per_key // BLOCK_BITS)
    words = bloom_filter(keys, "key", blocks)
    is_set = lambda at: F.call_function("shiftright", F.get("words", F.floor(at / WORD_BITS).cast("int")), at % WORD_BITS).bitwiseAND(F.lit(1)) == 1
    match = F.col("block") == _block(probe_col, blocks)
    for at in _positions(probe_col):
        match &= is_set(at)
    return probe.where(F.col(probe_col).isNotNull()).join(words, match, "left_semi")
