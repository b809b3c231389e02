"""Match-ups to predict, from a caller's list or from a stored request table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchflow.schemas import FIXTURE


def fixtures(spark: SparkSession, pairs: Iterable[tuple[str | None, str | None]]) -> DataFrame:
    """A fixture table from ``(home_team, away_team)`` pairs given by the caller."""
    return spark.createDataFrame(list(pairs), FIXTURE)
