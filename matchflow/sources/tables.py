"""The stored input tables, read from a folder that holds one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_HISTORY = "match_history"
MATCH_MESSAGES = "match_messages"
RESULT_PAGES = "result_pages"
FIXTURE_REQUESTS = "fixture_requests"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Spark fails if it is missing."""
    return spark.read.parquet(table_path(folder, name))


def match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Raw match CSV lines: source_file plus six text columns as read."""
    return read_table(spark, folder, MATCH_HISTORY)


def match_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored match-results topic, one row per message."""
    return read_table(spark, folder, MATCH_MESSAGES)


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results web pages, one row per fetch."""
    return read_table(spark, folder, RESULT_PAGES)


def fixture_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Match-ups for which a prediction is asked."""
    return read_table(spark, folder, FIXTURE_REQUESTS)
