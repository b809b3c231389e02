"""Byte-level BPE encoding and decoding by a file of token ranks.

A text is split into pre-tokens by ``SPLIT``, and each pre-token is merged on
its own.  Texts longer than one chunk are cut into overlapping chunks that
separate tasks pre-tokenise.  A match depends only on the text to its right, so
as soon as two neighbouring chunks agree on one boundary inside their overlap
they agree on all later ones, and their boundaries are stitched there.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.memo import Memo, map_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far past its start a match may look before it is sure of its shape.
_LOOKAHEAD = 3


@lru_cache(maxsize=2)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT)


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        # The pattern takes a whole pre-token, since the text is already split.
        merge = tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.pieces = Memo(lambda piece: np.array(merge.encode_ordinary(piece), np.int32).tobytes(),
                           limit=200_000)
        self.token = {rank: token for token, rank in ranks.items()}

    def encode(self, pre_tokens: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pre_tokens)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_bpe(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def boundaries(chunk: str, last: bool) -> list[int]:
    """Starts of the pre-tokens of ``chunk`` that its right edge cannot change."""
    found, edge = [0], len(chunk)
    for match in _splitter().finditer(chunk):
        if not last and (match.start() + _LOOKAHEAD > edge or match.end() == edge):
            break
        found.append(match.end())
    return found


def stitch(chunks: list[str], found: list[np.ndarray], step: int) -> list[str]:
    """The pre-tokens of the text whose overlapping ``chunks`` start ``step``
    characters apart; ``found`` holds each chunk's own boundaries."""
    text = "".join(c[:step] for c in chunks[:-1]) + chunks[-1]
    kept = np.asarray(found[0])
    for k in range(1, len(chunks)):
        own = np.asarray(found[k]) + k * step
        common = np.intersect1d(kept[kept >= k * step], own)
        if not len(common):
            # One pre-token covers the whole overlap: go on from its start.
            at = int(kept[-1])
            kept = np.append(kept, [m.end() for m in _splitter().finditer(text, at)])
            break
        kept = np.append(kept[kept < common[0]], own[own >= common[0]])
    return [text[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist())]


def encode(df: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
           chunk_chars: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """One row per input row: the id and ``token_ids``, an array of int.

    NULL and empty texts give an empty array; repeated rows stay; other
    columns are dropped.  Texts of one chunk are encoded where they lie.
    Only longer ones are dealt out, chunk by chunk, and stitched per text.
    """
    def whole(rows: dict) -> dict:
        bpe = byte_bpe(rank_file)
        ids = [bpe.encode(_splitter().findall(text or "")) for text in rows["text"]]
        bpe.pieces.trim()
        return {"id": rows["id"], "token_ids": ids}

    def split(rows: dict) -> dict:
        return rows | {"found": [boundaries(c, last) for c, last in zip(rows["chunk"], rows["last"])]}

    def join(group: pd.DataFrame) -> pd.DataFrame:
        bpe = byte_bpe(rank_file)
        copies = int((group["part"] == 0).sum())
        one = group.drop_duplicates("part").sort_values("part")
        ids = bpe.encode(stitch(list(one["chunk"]), list(one["found"]), chunk_chars))
        bpe.pieces.trim()
        return pd.DataFrame({"id": group["id"].iloc[:1].repeat(copies), "token_ids": [ids] * copies})

    id_type = df.schema[id_column].dataType.simpleString()
    slim = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {id_type}, token_ids array<int>"
    size = F.coalesce(F.length("text"), F.lit(0))
    short = map_batches(slim.filter(size <= chunk_chars), whole, schema)

    starts = F.sequence(F.lit(0), size - 1, F.lit(chunk_chars))
    chunks = (slim.filter(size > chunk_chars)
              .select("id", F.xxhash64("text").alias("of"), "text", size.alias("size"),
                      F.posexplode(starts).alias("part", "start"))
              .select("id", "of", "part",
                      F.expr(f"substring(text, start + 1, {chunk_chars + overlap})").alias("chunk"),
                      (F.col("start") + chunk_chars >= F.col("size")).alias("last"))
              .repartition("id", "of", "part"))
    found = map_batches(chunks, split, f"id {id_type}, of bigint, part int, chunk string, "
                                       "last boolean, found array<int>")
    long = found.groupBy("id", "of").applyInPandas(join, schema)
    return short.unionByName(long).withColumnRenamed("id", id_column)


def decode(df: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that ``ids_column`` stands for (NULL ids: none)."""
    @F.pandas_udf("binary")
    def join_bytes(ids: pd.Series) -> pd.Series:
        bpe = byte_bpe(rank_file)
        return ids.map(lambda x: b"" if x is None else bpe.decode(np.asarray(x)))

    return df.withColumn("decoded", join_bytes(ids_column))
