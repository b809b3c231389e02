"""Packing token sequences into training sequences of several permitted lengths.

Texts longer than the longest permitted length are cut into pieces of it.  The
pieces, longest first, each go into the open bin they fill best.  If none has
room, a new bin opens.  Its length is the one that the pieces still to be packed can fill at
the least cost per token, where cost grows with the square of the length
(attention) beside a fixed part for every bin.  At the end each bin shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import keep

LENGTHS = (512, 1024, 2048, 4096)


def bin_cost(length: int, fixed: float = 256.0, quadratic: float = 1 / 16_384) -> float:
    """Relative cost of training on one sequence of ``length`` tokens."""
    return fixed + length + quadratic * length * length


def _filled(length: int, size: int, left: Counter, sizes: list[int]) -> int:
    """Tokens in a bin of ``length`` that holds a piece of ``size`` and then, again and again, the
    largest piece that fits among those ``left``; ``sizes`` are their different sizes, sorted."""
    free, end = length - size, len(sizes)
    while free and (end := bisect_right(sizes, free, 0, end)):
        largest = sizes[end - 1]
        free -= largest * min(left[largest], free // largest)
        end -= 1
    return length - free


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int]]:
    """``(bin of each size, length of each bin)``; ``sizes`` lie between 1 and the longest length."""
    lengths = sorted(lengths)
    where, room, used = [0] * len(sizes), [], []  # room: sorted (free tokens, bin)
    left = Counter(sizes)
    different = sorted(left)

    def cost_per_token(length: int, size: int) -> float:
        filled = _filled(length, size, left, different)
        return bin_cost(lengths[bisect_left(lengths, filled)]) / filled

    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[k]
        left[size] -= 1
        if not left[size]:
            different.pop()  # the largest one
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (cost_per_token(n, size), n))
            target = len(used)
            used.append(0)
        where[k] = target
        used[target] += size
        if free > size:
            insort(room, (free - size, target))
    return where, [lengths[bisect_left(lengths, n)] for n in used]


def pack_rows(df: DataFrame, size_column: str, lengths: Sequence[int] = LENGTHS,
              id_column: str = "doc_id", rows_per_group: int = 50_000) -> DataFrame:
    """One row per piece: the id, ``piece`` (from 0), ``first_token``, ``n_tokens``,
    ``bin_id``, ``bin_length`` and ``bin_offset``, the piece's place in its bin.

    Rows are packed in groups of about ``rows_per_group``, dealt out by a hash of the
    id, so no task holds more and the result does not depend on how the
    input is stored.  Rows with a NULL or zero size have nothing to pack and
    give no piece.
    """
    longest = max(lengths)
    sizes = keep(df.select(F.col(id_column).alias("id"), F.col(size_column).cast("bigint").alias("size")))
    groups = max(1, -(-sizes.count() // rows_per_group))
    pieces = (sizes.filter("size > 0")
              .select("id", "size", F.posexplode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(longest)))
                      .alias("piece", "first_token"))
              .select("id", "piece", "first_token",
                      F.least(F.lit(longest), F.col("size") - F.col("first_token")).alias("n_tokens"),
                      F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("pack_group")))

    def one(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece"], ignore_index=True)
        where, bins = pack(group["n_tokens"].tolist(), lengths)
        group["bin"] = where
        group["bin_id"] = group["pack_group"].astype(str) + "-" + group["bin"].astype(str)
        group["bin_length"] = [bins[k] for k in where]
        group["bin_offset"] = group.groupby("bin")["n_tokens"].cumsum() - group["n_tokens"]
        return group[["id", "piece", "first_token", "n_tokens", "bin_id", "bin_length", "bin_offset"]]

    id_type = df.schema[id_column].dataType.simpleString()
    return pieces.groupBy("pack_group").applyInPandas(
        one, f"id {id_type}, piece int, first_token bigint, n_tokens bigint, bin_id string, "
             "bin_length int, bin_offset bigint").withColumnRenamed("id", id_column)
