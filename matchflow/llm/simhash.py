"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in
at most three bits, at most one segment has more than one of them, so some two
segments have at most one error each.  The perfect (23, 12) Golay code turns
"at most one error" into equality: every 23-bit word lies within three bits of
exactly one codeword, and flipping one bit of a word leads to at most six
codewords.  Each fingerprint is stored under its own codewords and looked up under
all the nearby ones, for each pair of segments; matches are then verified
on the full fingerprints.

Equal fingerprints are merged first, so exact copies cost one row however many
there are.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import components, keep
from matchflow.llm.memo import map_batches

# Generator of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
# First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 3


def fingerprint(text: str, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split()  # on bytes, only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else \
        map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)).tobytes(), "big")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """``(remainders, near)``: the remainder of each byte in each of three byte
    positions, and for each remainder the flips that lead to nearby codewords,
    the nearest first, padded by repeats."""
    def remainder(word: int) -> int:
        for bit in range(23, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    remainders = np.array([[remainder(b << 8 * k) for b in range(256)] for k in range(3)], np.int64)
    single = [remainder(1 << k) for k in range(23)]
    error = [0] * 2048
    for size in (3, 2, 1):
        for bits in combinations(range(23), size):
            at = 0
            for b in bits:
                at ^= single[b]
            error[at] = sum(1 << b for b in bits)
    near = []
    for at in range(2048):
        flips = dict.fromkeys([error[at], *(1 << k ^ error[at ^ single[k]] for k in range(23))])
        near.append((list(flips) * 6)[:6])
    return remainders, np.array(near, np.int64)


def codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the 12-bit indices of its codewords, the nearest first."""
    remainders, near = _golay()
    at = remainders[0][words & 255] ^ remainders[1][words >> 8 & 255] ^ remainders[2][words >> 16]
    return (words[:, None] ^ near[at]) >> 11


def join_keys(prints: np.ndarray, probe: bool) -> list[np.ndarray]:
    """The keys of each fingerprint: three to be stored under, up to 108 to look up."""
    prints = prints.view(np.uint64)
    index = [codewords((prints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64))
             for a, n in SEGMENTS]
    index = index if probe else [x[:, :1] for x in index]
    keys = [(pair << 24 | index[a][:, :, None] << 12 | index[b][:, None, :]).reshape(len(prints), -1)
            for pair, (a, b) in enumerate(combinations(range(3), 2))]
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(x, y)`` of distinct values of ``print`` at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"three segments find distances up to {MAX_DISTANCE} bits, not {max_distance}")

    def keyed(name: str, probe: bool) -> DataFrame:
        def batch(rows: dict) -> dict:
            return rows | {"keys": join_keys(np.array(rows[name], np.int64), probe)}
        found = map_batches(prints.select(F.col("print").alias(name)), batch, f"{name} bigint, keys array<bigint>")
        return found.select(name, F.explode("keys").alias("key"))

    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance
    return (keyed("x", True).join(keyed("y", False), "key")
            .filter((F.col("x") != F.col("y")) & near).select("x", "y").distinct())


def near_duplicates(df: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most ``max_distance`` bits
    reach, the row's own included.

    NULL texts and texts without words have fingerprint zero and are linked
    like any other.  Ids should be unique; a row without an id gets the
    component of its fingerprint.
    """
    def batch(rows: dict) -> dict:
        prints = np.array([fingerprint(t or "", shingle_words) for t in rows["text"]], np.uint64)
        return {"id": rows["id"], "print": prints.view(np.int64)}

    slim = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    rows = keep(map_batches(slim, batch, "id bigint, print bigint"))
    groups = rows.groupBy("print").agg(F.min("id").alias("first"))
    firsts = groups.select(F.col("print").alias("p"), "first")
    pairs = (links(groups, max_distance)
             .join(firsts.select(F.col("p").alias("x"), F.col("first").alias("a")), "x")
             .join(firsts.select(F.col("p").alias("y"), F.col("first").alias("b")), "y")
             .select("a", "b"))
    merged = components(pairs)
    groups = (groups.join(merged, groups["first"] == merged["node"], "left")
              .select("print", F.coalesce("component", "first").alias("component_id")))
    return (rows.join(groups, "print")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(df: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates.

    Rows without an id stay, since nothing tells them apart.  Rows that share an id
    are one document, which stays or goes as a whole.
    """
    found = near_duplicates(df, shingle_words, max_distance, id_column, text_column)
    copies = found.filter(F.col(id_column) != F.col("component_id")).select(id_column)
    return df.join(copies, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])
