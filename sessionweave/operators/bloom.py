"""Bloom filter that excludes rows with no possible match from a join's shuffle.

The filter only affects which rows are shuffled. It has no false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.scratch import is_small_input

# The filter is a table of 64-bit words with three bits set per key. This caps the number of words broadcast.
_MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, with its bit array in ``words`` and its membership join condition in ``admits``."""

    words: DataFrame
    admits: Column

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(F.broadcast(self.words), self.admits, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(F.broadcast(self.words), self.admits, "left_anti")


def build_bloom_filter(
    build_side: DataFrame,
    keys: list[str],
    n_keys: int | None = None,
    max_words: int = _MAX_WORDS,
) -> BloomFilter | None:
    """Build a null-safe Bloom filter on the ``keys`` of ``build_side``. Probe rows must have the same key types.

    If ``n_keys`` is omitted, one scan estimates the distinct key count. Returns None above about 25 million keys
    by default, where the false positive rate is too high to justify the broadcast.
    """
    key_hash = F.xxhash64(*keys)
    if n_keys is None:
        n_keys = build_side.select(F.approx_count_distinct(key_hash, 0.1)).first()[0]
    if n_keys > max_words * _MAX_KEYS_PER_WORD:
        return None
    word_index = F.shiftrightunsigned(key_hash, 32) % min(
        math.ceil(n_keys / _KEYS_PER_WORD) or 1, max_words
    )
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = build_side.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    has_all_bits = F.bit_count(mask.bitwiseAND(F.bitwise_not("bits"))) == 0
    return BloomFilter(words, (word_index == F.col("word")) & has_all_bits)


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``build_side`` on ``keys`` and those that definitely do not.

    Both inputs are scanned more than once, so they should be read directly from tables. Small inputs are not split.
    """
    bloom = None if is_small_input(rows) else build_bloom_filter(build_side, keys)
    return (
        (bloom.passed(rows), bloom.stopped(rows))
        if bloom
        else (rows, rows.filter(F.lit(False)))
    )
