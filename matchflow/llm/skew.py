"""Joins that a few very frequent keys cannot hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more keys than this can each hold a 1/MOST share of the rows, which bounds the broadcast.
MOST = 100_000


def frequent_from(rows: int) -> int:
    """The number of rows from which a key counts as frequent among ``rows`` rows.  At most
    ``MOST`` keys can reach it, and a rarer key is no burden to one task."""
    return max(1_000, rows // MOST)


def join_by_use(rows: DataFrame, facts: DataFrame, keys: list[str], uses: str, limit: int) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which holds one row per key and in ``uses`` the
    number of rows with that key.

    Keys with at least ``limit`` rows (see ``frequent_from``) are broadcast, so their rows
    stay where they are; only the other rows are dealt out by key.
    """
    names = [c for c in facts.columns if c not in keys]
    often = facts.filter(F.col(uses) >= limit).select(*keys, F.struct(*names).alias("fact"))
    marked = rows.join(F.broadcast(often), keys, "left")
    rare = (marked.filter(F.col("fact").isNull()).drop("fact")
            .join(facts.filter(F.col(uses) < limit), keys))
    return marked.filter(F.col("fact").isNotNull()).select(*rows.columns, "fact.*") \
        .unionByName(rare.select(*rows.columns, *names))
