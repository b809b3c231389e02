"""Extraction jobs over stored results pages: block listing, block dates,
played-match extraction to CSV, per-page counts, and the paths from pages to
prepared rows, to topic messages, and through the stream to windowed goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import extract as ex
from matchflow.operators import messages as msg
from matchflow.operators.prepare import enrich
from matchflow.plans.messages import run_publish
from matchflow.plans.reports import JobReport, observed, timed
from matchflow.plans.streams import StreamRun, TEN_MINUTES, appended_windows, run_windowed_job
from matchflow.session import new_work_folder, work_root
from matchflow.sources import tables
from matchflow.sources.csv import write_match_csv
from matchflow.sources.results import next_version
from matchflow.sources.topic import Topic

BLOCK_COLUMNS = ["page_id", "position", "status", "home_name", "home_goals", "away_name", "away_goals"]


def run_extract(pages: DataFrame, table: str, csv_path: str | None = None,
                rollover_month: int = 8) -> JobReport:
    """Extraction job: store the played matches of ``pages`` once, as a Parquet
    table keyed by (page_id, position), and as one CSV folder if asked.

    Pages are parsed once; the CSV is written from the stored table.
    """
    obs = Observation("extract")
    matches = ex.extract(pages, rollover_month).observe(obs, F.count(F.lit(1)).alias("matches"))
    with timed() as elapsed:
        matches.write.mode("overwrite").parquet(table)
        if csv_path:
            write_match_csv(matches.sparkSession.read.parquet(table), csv_path)
    return JobReport("extract_page_matches", csv_path or table, observed(obs), elapsed[0]).emit()


def page_block_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every match block of every stored page with its five raw field texts."""
    paged = ex.with_blocks(tables.result_pages(spark, folder), keep=["page_id"])
    return ex.explode_blocks(paged, keep=["page_id"]).select(*BLOCK_COLUMNS)


def block_match_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each block's status and the calendar date it names within the page's season."""
    paged = ex.with_blocks(tables.result_pages(spark, folder), keep=["page_id", "season_start"])
    blocks = ex.explode_blocks(paged, keep=["page_id", "season_start"])
    return blocks.select("page_id", "position", "status",
                         ex.block_date(F.col("status"), F.col("season_start")).alias("date"))


def extract_page_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction job: played matches of the stored pages, also written as CSV."""
    table = next_version(spark, "extract_page_matches", folder)
    run_extract(tables.result_pages(spark, folder), table, next_version(spark, "extract_page_matches_csv", folder))
    return spark.read.parquet(table)


def latest_page_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh job: the played matches of only the latest usable fetch of each page.

    Each run replaces the result of the one before for every reader of ``current_result``.
    """
    work_root(spark)
    page = ["url", "page_id", "season", "season_start"]
    # Pages are parsed once: the choice of pages and their matches share the blocks.
    paged = ex.with_blocks(tables.result_pages(spark, folder), keep=[*page, "fetched_at"]).checkpoint()
    matches = ex.played_matches(ex.explode_blocks(ex.current_pages(paged), keep=page),
                                keep=["url", "page_id", "position"])
    out = next_version(spark, "latest_page_matches", folder)
    matches.write.parquet(out)
    return spark.read.parquet(out)


def page_extract_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks found, matches extracted and blocks skipped for every stored page."""
    return ex.page_counts(ex.with_blocks(tables.result_pages(spark, folder),
                                         keep=["page_id", "season_start"]))


def pages_to_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted matches prepared like the history and stored as Parquet."""
    prepared = enrich(ex.extract(tables.result_pages(spark, folder)))
    out = next_version(spark, "pages_to_prepared", folder)
    prepared.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pages_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted matches published as one JSON message each (ISO dates)."""
    base = new_work_folder(spark, "pages-messages")
    run_extract(tables.result_pages(spark, folder), f"{base}/matches")
    encoded = msg.encode_matches(spark.read.parquet(f"{base}/matches"), keep=["page_id", "position"])
    run_publish(encoded, Topic(folder=f"{base}/topic"), job="pages_to_messages")
    return encoded


def pages_to_team_goals(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: pages -> matches -> topic -> stream -> closed 10-minute windows.

    The stored matches are published, since their names may hold line breaks; a
    CSV copy is kept beside them.  The stream reads every message at once and
    appends the windows the final watermark closes.
    """
    base = new_work_folder(spark, "pages-windows")
    run_extract(tables.result_pages(spark, folder), f"{base}/matches", f"{base}/matches_csv")
    topic = Topic(folder=f"{base}/topic")
    run_publish(msg.encode_matches(spark.read.parquet(f"{base}/matches")), topic,
                job="pages_to_team_goals")
    run = StreamRun(f"{base}/windows", f"{base}/checkpoints/append")
    run_windowed_job(spark, topic, run, TEN_MINUTES)
    return appended_windows(spark, run)
