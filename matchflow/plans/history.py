"""Batch jobs over the raw match history: preparation, validation views,
quarantine, per-file load counts, the swapped-layout repair, text summaries
and the outcome class balance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import prepare as prep
from matchflow.operators.standings import form_before, standings
from matchflow.plans.reports import JobReport, observed, timed
from matchflow.schemas import MATCH_COLUMNS
from matchflow.sources import tables
from matchflow.sources.csv import read_csv_records
from matchflow.sources.results import next_version

# First day of the current season; matches from this day on form the holdout.
HOLDOUT_FROM = "2025-08-01"
# Files written in the layout whose away_team and away_goals hold each other's values.
SWAPPED_LAYOUT_PREFIXES = ["sample/"]


def run_prepare(raw: DataFrame, output: str, keep: list[str] | None = None,
                job: str = "prepare") -> JobReport:
    """Prepare raw rows and replace the Parquet table at ``output``.

    The table is unpartitioned.  Rows read and dropped are observed on the typed
    rows during the write itself, so that every value is read once.
    """
    obs = Observation(job)
    counted = prep.typed(raw).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(prep.complete_condition()).alias("rows_kept"))
    with timed() as elapsed:
        prep.finish(counted, keep).write.mode("overwrite").parquet(output)
    counts = observed(obs)
    counts["rows_dropped"] = counts["rows_read"] - counts["rows_kept"]
    return JobReport(job, output, counts, elapsed[0]).emit()


def run_quarantine(rows: DataFrame, output: str, job: str) -> JobReport:
    """Write rows to a quarantine table, counting them on the way."""
    obs = Observation(job)
    with timed() as elapsed:
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(output)
    return JobReport(job, output, observed(obs), elapsed[0]).emit()


def run_load(spark: SparkSession, paths: list[str], output: str, quarantine: str,
             job: str = "load") -> JobReport:
    """Load job: store the records of match CSV files, and damaged ones as raw text apart.

    Each path holds files of one layout; columns are matched by name.  A damaged record
    keeps its ``source_file`` in ``output``, where ``damaged`` is true and all else NULL.
    The files are read once.
    """
    obs, columns = Observation(job), ["source_file", *MATCH_COLUMNS]
    records = reduce(DataFrame.unionByName, [read_csv_records(spark, path).select(*columns, "damaged_record")
                                             for path in paths])
    broken = F.col("damaged_record").isNotNull()
    with timed() as elapsed:
        records.observe(obs, F.count(F.lit(1)).alias("records"), F.count_if(broken).alias("damaged")).select(
            "source_file", *[F.when(~broken, F.col(c)).alias(c) for c in MATCH_COLUMNS],
            broken.alias("damaged"), "damaged_record").write.mode("overwrite").parquet(output)
        stored = spark.read.parquet(output)
        stored.filter("damaged").select("source_file", "damaged_record").write.mode("overwrite").parquet(quarantine)
    return JobReport(job, output, observed(obs), elapsed[0]).emit()


def prepared_history(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared history as a lazy DataFrame (nothing written)."""
    return prep.prepare(tables.match_history(spark, folder))


def prepare_history(spark: SparkSession, folder: str) -> DataFrame:
    """Batch preparation job: clean and enrich the raw history into Parquet.

    Scores are read as decimal numbers truncated toward zero, dates from ISO
    or dotted days; rows without a date, team or score are dropped.  Returns
    the stored table.
    """
    out = next_version(spark, "prepare_history", folder)
    run_prepare(tables.match_history(spark, folder), out, job="prepare_history")
    return spark.read.parquet(out)


def typed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with typed date and scores; nothing dropped."""
    return prep.typed(tables.match_history(spark, folder)).select(
        "source_file", "season", "date", "home_team", "away_team", "home_goals", "away_goals")


def history_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of the raw rows preparation drops, unchanged."""
    raw = tables.match_history(spark, folder)
    out = next_version(spark, "history_rejects", folder)
    run_quarantine(prep.rejects(raw).select(*raw.columns), out, job="history_rejects")
    return spark.read.parquet(out)


def history_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, kept and dropped for each raw source file."""
    return prep.load_counts(tables.match_history(spark, folder))


def prepare_with_column_map(spark: SparkSession, folder: str,
                            swapped_prefixes: list[str] | None = None) -> DataFrame:
    """Prepare the history after repairing files with swapped away columns.

    Files whose path starts with one of ``swapped_prefixes`` have their
    away_team and away_goals values exchanged before anything else.
    """
    prefixes = SWAPPED_LAYOUT_PREFIXES if swapped_prefixes is None else swapped_prefixes
    raw = prep.swap_columns(tables.match_history(spark, folder), prep.source_prefix(prefixes))
    return prep.prepare(raw, keep=["source_file"])


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared match as one line: date, home team, score, away team."""
    return prep.summarise(prepared_history(spark, folder))


def outcome_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and share per result in the training and holdout splits."""
    return prep.class_balance(prepared_history(spark, folder), HOLDOUT_FROM)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of every season, to check results against published tables."""
    return standings(prepared_history(spark, folder))


def form_before_match(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs beyond team names: both teams' form before every match, and its result."""
    return form_before(prepared_history(spark, folder))
