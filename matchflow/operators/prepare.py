"""Typing, cleaning and enrichment of raw match rows.

The batch preparation job is ``typed -> clean -> enrich``: scores and dates
are read first (unreadable values become NULL), then rows missing a required
value are dropped, then the derived columns are added.  All of it is one
narrow projection and filter over the scan: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.outcomes import match_result
from matchflow.functions.readers import read_date, read_score
from matchflow.schemas import ENRICHED_COLUMNS, MATCH_COLUMNS, REQUIRED_COLUMNS


def typed(raw: DataFrame) -> DataFrame:
    """Read scores and dates into ``int`` and ``date``; keep every row and column.

    Teams and season are copied exactly.  Unreadable values become NULL.
    """
    return raw.withColumns({
        "date": read_date("date"),
        "home_goals": read_score("home_goals"),
        "away_goals": read_score("away_goals"),
    })


def complete_condition() -> Column:
    """True when a typed row has a date, both teams and both scores."""
    cond = None
    for name in REQUIRED_COLUMNS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def raw_complete_condition() -> Column:
    """The same test as :func:`complete_condition`, evaluated on raw text columns."""
    return (read_date("date").isNotNull() & F.col("home_team").isNotNull()
            & F.col("away_team").isNotNull() & read_score("home_goals").isNotNull()
            & read_score("away_goals").isNotNull())


def clean(typed_rows: DataFrame) -> DataFrame:
    """Drop typed rows missing a required value; season may be NULL.

    Uses ``isNotNull`` filters rather than ``dropna`` so that the predicates
    can be pushed to a typed Parquet scan.
    """
    return typed_rows.filter(complete_condition())


def enrich(matches: DataFrame) -> DataFrame:
    """Add total_goals, goal_difference, result and match_year (calendar year)."""
    # try_add / try_subtract: a sum beyond the integer range is NULL, never a
    # failed job.
    return matches.withColumns({
        "total_goals": F.try_add(F.col("home_goals"), F.col("away_goals")),
        "goal_difference": F.try_subtract(F.col("home_goals"), F.col("away_goals")),
        "result": match_result("home_goals", "away_goals"),
        "match_year": F.year("date"),
    })


def prepare(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw text rows to prepared matches: ``typed``, ``clean`` then ``enrich``.

    The output has the prepared columns, preceded by any ``keep`` columns.
    """
    # A NULL raw value can never be read into a value, so these tests change
    # nothing; they reach the scan as pushed filters, where they can skip data.
    return finish(typed(raw.filter(complete_condition())), keep)


def finish(typed_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed rows to prepared matches: ``clean``, then ``enrich``."""
    return enrich(clean(typed_rows)).select(*(keep or []), *MATCH_COLUMNS, *ENRICHED_COLUMNS)


def rejects(raw: DataFrame) -> DataFrame:
    """The raw rows that :func:`prepare` drops, unchanged."""
    return raw.filter(~raw_complete_condition())


def load_counts(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """Rows read, kept and dropped per source file.

    One hash aggregate with a map-side partial step, so each task ships one
    small row per file it saw, whatever the skew between files.
    """
    kept = F.when(raw_complete_condition(), F.lit(1)).otherwise(F.lit(0))
    return (raw.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows_read"), F.sum(kept).cast("long").alias("rows_kept"))
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept")))


def swap_columns(raw: DataFrame, when: Column, left: str = "away_team",
                 right: str = "away_goals") -> DataFrame:
    """Exchange the values of two columns on the rows where ``when`` holds.

    Recovers files written with two columns in each other's place.
    """
    return raw.withColumns({
        left: F.when(when, F.col(right)).otherwise(F.col(left)),
        right: F.when(when, F.col(left)).otherwise(F.col(right)),
    })


def source_prefix(prefixes: list[str], column: str = "source_file") -> Column:
    """True for rows whose source file starts with one of ``prefixes``."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | F.col(column).startswith(prefix)
    return cond


def summarise(prepared: DataFrame) -> DataFrame:
    """One line of text per match: ``2021-03-09 Alpha 2-1 Beta``."""
    return prepared.select(
        "date", "home_team", "away_team", "home_goals", "away_goals",
        F.format_string("%s %s %d-%d %s", F.date_format("date", "yyyy-MM-dd"),
                        "home_team", "home_goals", "away_goals", "away_team").alias("summary"),
    )


def split_by_date(prepared: DataFrame, holdout_from: str,
                  column: str = "date") -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``holdout_from``) and holdout rows (from it on)."""
    boundary = F.to_date(F.lit(holdout_from))
    return (prepared.filter(F.col(column) < boundary),
            prepared.filter(F.col(column) >= boundary))


def class_balance(prepared: DataFrame, holdout_from: str) -> DataFrame:
    """Matches and share per result in the training and holdout splits.

    The aggregate has at most six rows, so the per-split total is a window
    over that small result, not over the matches.
    """
    split = F.when(F.col("date") < F.to_date(F.lit(holdout_from)), F.lit("train")).otherwise(F.lit("holdout"))
    counts = prepared.groupBy(split.alias("split"), "result").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("matches") / total)

