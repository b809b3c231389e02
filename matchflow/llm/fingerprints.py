"""Fingerprints of runs of words, from numpy prefix polynomials.

Every word has two independent 64-bit values.  With ``total[i]`` as the sum of
``value[j] * BASE**j`` over the words before ``i``, all modulo 2**64, the run of ``n``
words at ``i`` has the fingerprint ``(total[i + n] - total[i]) / BASE**i``, so one
pass gives the fingerprints of all runs of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Odd, so that dividing by its powers is multiplying by those of its inverse.
BASE = 0x9E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, end to end, and each text's number."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    return words.filter(real), np.bincount(owner.filter(real), minlength=len(texts))


def word_values(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit values of every word.  Each different word is hashed once."""
    coded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, coded.dictionary.to_pylist()))
    pairs = np.frombuffer(digests, "<u8").reshape(-1, 2)
    index = coded.indices.to_numpy(zero_copy_only=False)
    return pairs[index, 0], pairs[index, 1]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2 ** 64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Prefixes:
    """Prefix polynomials of a sequence of word values."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, len(values)), out=self.total[1:])
        self.shift = _powers(pow(BASE, -1, 2 ** 64), len(values) + 1)

    def runs(self, n: int) -> np.ndarray:
        """Fingerprints of the runs of ``n`` words, by their first word."""
        if n >= len(self.total):
            return np.zeros(0, np.uint64)
        return (self.total[n:] - self.total[:len(self.total) - n]) * self.shift[:len(self.total) - n]


class BitTable:
    """Which fingerprints may be in a set: one bit each, with room for false alarms only."""

    def __init__(self, prints: DataFrame, column: str, most_bits: int = 27):
        """``prints`` is read twice.  The table grows with it up to ``2**most_bits`` bits,
        which bounds what passes through the driver."""
        self.bits = min(max((16 * prints.count()).bit_length(), 10), most_bits)
        slot = F.shiftrightunsigned(column, 64 - self.bits)
        words = (prints.select(slot.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("at"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("word")).toPandas())
        self.words = np.zeros(2 ** self.bits // 64, np.uint64)
        self.words[words["at"].to_numpy(np.int64)] = words["word"].to_numpy(np.int64).view(np.uint64)

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Whether each value may be in the set."""
        slot = values >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
