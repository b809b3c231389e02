"""Bringing the sources together: one table of results, one spelling per club."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.readers import PAGE_SPACE

MATCH = ["date", "home_team", "away_team"]
RESULT = [*MATCH, "home_goals", "away_goals"]


def merge_results(**sources: DataFrame) -> DataFrame:
    """One row per distinct result of all ``sources``, tables of typed matches.

    ``<source>_rows`` counts how often each source reports the result, repeats
    included, and ``conflicting`` marks matches that are reported with other scores
    too.  Rows are counted before the shuffle, so repeats cost nothing there.
    """
    reports = None
    for name, matches in sources.items():
        own = matches.select(*RESULT, *[F.lit(int(s == name)).cast("bigint").alias(f"{s}_rows") for s in sources])
        reports = own if reports is None else reports.unionByName(own)
    results = reports.groupBy(*RESULT).agg(*[F.sum(f"{s}_rows").alias(f"{s}_rows") for s in sources])
    scores = F.count(F.lit(1)).over(Window.partitionBy(*MATCH))
    return results.withColumn("conflicting", scores > 1)


def club_names(matches: DataFrame) -> DataFrame:
    """``spelling``: the home and away names of ``matches``, NULL names left out."""
    return matches.select(F.explode(F.array("home_team", "away_team")).alias("spelling")) \
        .filter(F.col("spelling").isNotNull())


def main_spellings(names: DataFrame) -> DataFrame:
    """Each ``spelling`` with its number of ``uses`` and its ``club``.

    Spellings that differ only in case or in white space around them name one club.  The
    one used most stands for it; on a tie the first in code point order.
    """
    uses = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("uses"))
    same = F.lower(F.btrim("spelling", F.lit(PAGE_SPACE)))
    main = Window.partitionBy(same).orderBy(F.desc("uses"), "spelling")
    return uses.select("spelling", F.first("spelling").over(main).alias("club"), "uses")
