"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random hyperplane, and
keeps the strings as a sorted array.  Vectors that share a longer prefix with
the query lie at a smaller angle on average.  A search goes down to the longest
prefix that any tree shares with the query, then up in all trees at once, one
bit at a time, until the prefixes hold enough candidates.  These are scored
exactly.

The rows are dealt out into shards of bounded size, each with a forest of its
own, and the best results of all shards are merged.  The queries are a fixed
share of the table that meets every shard in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    """``candidates`` is the number of tree entries to gather for a query, as a share
    of the shard's rows.  Embeddings without clusters need most of them; a few
    per cent do for clustered ones."""

    trees: int = 24
    bits: int = 32
    candidates: float = 1.2
    rows_per_shard: int = 20_000
    queries_per_block: int = 20_000
    seed: int = 7


class Forest:
    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self.settings = settings
        planes = np.random.default_rng(settings.seed).standard_normal(
            (settings.trees, vectors.shape[1], settings.bits))
        self.planes = planes.astype(np.float32)
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """One integer per tree and vector, its first bit the highest."""
        places = 1 << np.arange(self.settings.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors @ p) > 0) @ places for p in self.planes])

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Rows that share the query's longest prefixes (``hashes``: one per tree)."""
        wanted = self.settings.candidates * self.sorted.shape[1]
        for dropped in range(self.settings.bits + 1):
            low = hashes >> dropped << dropped
            ranges = [(np.searchsorted(s, a), np.searchsorted(s, a + (1 << dropped)))
                      for s, a in zip(self.sorted, low)]
            if sum(b - a for a, b in ranges) >= wanted:
                break
        found = np.zeros(self.sorted.shape[1], bool)
        for order, (a, b) in zip(self.order, ranges):
            found[order[a:b]] = True
        return np.flatnonzero(found)


def _usable(vector: Column) -> Column:
    """Not NULL, no NULL or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(df: DataFrame, is_query: Column, k: int = 5, settings: ForestSettings = ForestSettings(),
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for every row where ``is_query`` holds:
    ``query_id``, ``rank`` from 1, the id and ``score``, the cosine in double precision.

    Ties go to the smaller id.  Vectors that are NULL, zero or hold a NULL or
    non-finite component take no part, and vectors meet only those of their own length.
    """
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []})
        if rows.empty or queries.empty:
            return empty
        rows = rows.sort_values("id", ignore_index=True)
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        length = np.sqrt((vectors * vectors).sum(axis=1))
        unit = (vectors / length[:, None]).astype(np.float32)
        forest = Forest(unit, settings)
        wanted = np.stack(queries["vector"]).astype(np.float64)
        size = np.sqrt((wanted * wanted).sum(axis=1))
        hashes = forest.hash((wanted / size[:, None]).astype(np.float32))
        out = []
        for at, query_id in enumerate(queries["id"]):
            found = forest.candidates(hashes[:, at])
            found = found[ids[found] != query_id]
            rough = unit[found] @ (wanted[at] / size[at]).astype(np.float32)
            if len(found) > k:
                # Single precision picks whatever could be among the best.
                found = found[rough >= np.partition(rough, -k)[-k] - 1e-5]
            score = (vectors[found] * wanted[at]).sum(axis=1) / (length[found] * size[at])
            best = np.lexsort((ids[found], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": ids[found][best], "score": score[best]}))
        return pd.concat(out)

    vectors = (df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("asks"))
               .filter(_usable(F.col("vector"))).withColumn("length", F.size("vector")))
    count, asking = vectors.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards = max(1, -(-count // settings.rows_per_shard))
    blocks = max(1, -(-asking // settings.queries_per_block))
    deal = F.xxhash64("id")
    everyone = F.sequence(F.lit(0), F.lit(blocks - 1))
    rows = vectors.select("id", "vector", "length", F.pmod(deal, F.lit(shards)).cast("int").alias("shard"),
                          F.explode(everyone).alias("block"))
    queries = vectors.filter("asks").select(
        "id", "vector", "length", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(deal, F.lit(blocks)).cast("int").alias("block"))
    key = ["length", "shard", "block"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
