"""Played matches from stored results pages.

The only Python in the job is the HTML pass (``parse_blocks``): an
Arrow UDF that turns each page into an array of its blocks'
five raw field texts.  Everything after it is native: the array keeps one
row per page, so per-page counts are a projection with no shuffle, and the
date and score checks are Column expressions shared by the row-level
extraction and the per-page counts.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from matchflow.functions import html_blocks
from matchflow.functions.html_blocks import FIELDS
from matchflow.functions.readers import day_month_date
from matchflow.operators.partitioning import spread

# The parser travels with the UDF, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(html_blocks)

BLOCK = StructType([StructField(name, StringType()) for name in FIELDS])
DIGITS = r"^[0-9]+$"
# Pages are far larger than common rows, and an Arrow batch can hold all pages of a task.
PAGES_A_TASK = 500


# Each page's match blocks, in document order (an empty array for no page).
parse_blocks = F.arrow_udf(html_blocks.parse_pages, ArrayType(BLOCK))


def with_blocks(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per page: ``keep`` columns plus ``blocks``, the parsed block array."""
    keep = keep or ["page_id", "season", "season_start"]
    tasks = None
    if not pages.isStreaming:
        tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-pages.count() // PAGES_A_TASK))
    return spread(pages.select(*keep, "html"), tasks).select(*keep, parse_blocks("html").alias("blocks"))


def explode_blocks(paged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per block, numbered from 0 in document order within its page."""
    keep = keep or ["page_id", "season", "season_start"]
    # The outer form keeps the optimizer from inferring a filter on the array
    # and pushing it (and with it a second parse) below the spread.
    return paged.select(*keep, F.posexplode_outer("blocks").alias("position", "block")) \
        .filter(F.col("position").isNotNull()) \
        .select(*keep, "position", *[F.col(f"block.{f}").alias(f) for f in FIELDS])


def block_date(status: Column, season_start: Column, rollover_month: int = 8) -> Column:
    """Calendar date of a block; see :func:`matchflow.functions.day_month_date`."""
    return day_month_date(status, season_start, rollover_month)


def is_played(status: Column, home_name: Column, home_goals: Column, away_name: Column,
              away_goals: Column, season_start: Column, rollover_month: int = 8) -> Column:
    """A block yields a match: every field present, a real date, digit-only scores."""
    return (home_name.isNotNull() & away_name.isNotNull()
            & F.coalesce(home_goals.rlike(DIGITS), F.lit(False))
            & F.coalesce(away_goals.rlike(DIGITS), F.lit(False))
            & home_goals.try_cast("int").isNotNull() & away_goals.try_cast("int").isNotNull()
            & block_date(status, season_start, rollover_month).isNotNull())


def played_matches(blocks: DataFrame, rollover_month: int = 8,
                   keep: list[str] | None = None) -> DataFrame:
    """Match records from exploded blocks: season, date, teams and integer scores."""
    keep = ["page_id", "position"] if keep is None else keep
    played = blocks.filter(is_played(F.col("status"), F.col("home_name"), F.col("home_goals"),
                                     F.col("away_name"), F.col("away_goals"),
                                     F.col("season_start"), rollover_month))
    return played.select(
        *keep, "season", block_date(F.col("status"), F.col("season_start"), rollover_month).alias("date"),
        F.col("home_name").alias("home_team"), F.col("away_name").alias("away_team"),
        F.col("home_goals").try_cast("int").alias("home_goals"),
        F.col("away_goals").try_cast("int").alias("away_goals"))


def page_counts(paged: DataFrame, rollover_month: int = 8) -> DataFrame:
    """Blocks found, matches extracted and blocks skipped per page (no shuffle)."""
    start = F.col("season_start")
    played = F.filter("blocks", lambda b: is_played(
        b["status"], b["home_name"], b["home_goals"], b["away_name"], b["away_goals"],
        start, rollover_month))
    return paged.select(
        "page_id",
        F.size("blocks").cast("long").alias("blocks"),
        F.size(played).cast("long").alias("matches"),
    ).withColumn("skipped", F.col("blocks") - F.col("matches"))


def extract(pages: DataFrame, rollover_month: int = 8) -> DataFrame:
    """Stored pages to match records keyed by (page_id, position)."""
    return played_matches(explode_blocks(with_blocks(pages)), rollover_month)


def current_pages(paged: DataFrame) -> DataFrame:
    """The latest fetch of each ``url`` among those with match blocks.

    Of fetches at the same time the greatest ``page_id`` counts.  Failed fetches and
    pages without blocks never replace an earlier page.
    """
    usable = paged.filter(F.size("blocks") > 0)
    latest = usable.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))
    return usable.join(latest.select("latest.page_id"), "page_id", "left_semi")
