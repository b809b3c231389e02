"""Schemas of the tables the jobs read and write.

Columns bind by name everywhere; extra columns pass through untouched.
"""

from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# Match columns in the order the CSV writer uses.
MATCH_COLUMNS = ["season", "date", "home_team", "away_team", "home_goals", "away_goals"]
# Columns a prepared row must have; season may be missing.
REQUIRED_COLUMNS = ["date", "home_team", "away_team", "home_goals", "away_goals"]
# Columns added by enrichment.
ENRICHED_COLUMNS = ["total_goals", "goal_difference", "result", "match_year"]
PREPARED_COLUMNS = MATCH_COLUMNS + ENRICHED_COLUMNS

RAW_MATCH = StructType([
    StructField("source_file", StringType()),
    StructField("season", StringType()),
    StructField("date", StringType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_goals", StringType()),
    StructField("away_goals", StringType()),
])

PREPARED_MATCH = StructType([
    StructField("season", StringType()),
    StructField("date", DateType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_goals", IntegerType()),
    StructField("away_goals", IntegerType()),
    StructField("total_goals", IntegerType()),
    StructField("goal_difference", IntegerType()),
    StructField("result", StringType()),
    StructField("match_year", IntegerType()),
])

# The fixed schema every match message is decoded with; keys in publishing order.
MESSAGE = StructType([
    StructField("date", StringType()),
    StructField("season", StringType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_goals", IntegerType()),
    StructField("away_goals", IntegerType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]

# A topic record as a topic source yields it.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

WINDOW_TOTALS = StructType([
    StructField("start", TimestampType()),
    StructField("end", TimestampType()),
    StructField("team", StringType()),
    StructField("total_goals", LongType()),
])

RESULT_PAGE = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("season", StringType()),
    StructField("season_start", IntegerType()),
    StructField("html", StringType()),
])

FIXTURE = StructType([
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
])
