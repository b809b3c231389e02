"""Jobs around the match-results topic: publishing raw rows, decoding the
stored topic, quarantining unusable messages and storing streamed results
as prepared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import messages as msg
from matchflow.plans.history import run_quarantine
from matchflow.plans.reports import JobReport, timed
from matchflow.session import new_work_folder
from matchflow.sources import tables
from matchflow.sources.results import next_version
from matchflow.sources.topic import Topic, stored_topic


def run_publish(messages: DataFrame, topic: Topic, job: str = "publish") -> JobReport:
    """Publish every message; the report carries the number sent."""
    with timed() as elapsed:
        sent = topic.publish(messages)
    return JobReport(job, topic.servers or topic.folder, {"messages": sent}, elapsed[0]).emit()


def publish_match_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing job: one JSON message per raw history row, bad scores as 0.

    Publishes to a folder-backed topic under the working root and returns
    the messages with the six values each one encodes.
    """
    encoded = msg.encode(tables.match_history(spark, folder))
    topic = Topic(folder=new_work_folder(spark, "topic"))
    run_publish(encoded, topic, job="publish_match_messages")
    return encoded


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode raw history rows as messages and decode them with the stream's schema."""
    encoded = msg.encode(tables.match_history(spark, folder))
    return msg.decode(encoded).drop("event_time")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored topic message decoded into six fields and an event time."""
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    return msg.decode(records, keep=["partition", "offset"])


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of messages without a readable event time."""
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    out = next_version(spark, "undecodable_messages", folder)
    run_quarantine(msg.undecodable(records), out, job="undecodable_messages")
    return spark.read.parquet(out)


def messages_to_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic messages stored as prepared match rows."""
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    prepared = msg.to_prepared(msg.decode(records, keep=["partition", "offset"]),
                               keep=["partition", "offset"])
    out = next_version(spark, "messages_to_prepared", folder)
    prepared.select("partition", "offset", "season", "date", "home_team", "away_team",
                    "home_goals", "away_goals", "total_goals", "goal_difference", "result",
                    "match_year").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
