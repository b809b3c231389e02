"""Streaming jobs on a stored topic that arrives in deliveries, with a stop after each.

The job reads every delivery in one micro-batch and goes on from its checkpoint at the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.lateness import duration_micros
from matchflow.plans.reports import JobReport
from matchflow.plans.streams import TEN_MINUTES, StreamRun, appended_windows, new_stream_run, run_windowed_job
from matchflow.session import new_work_folder
from matchflow.sources import tables
from matchflow.sources.topic import Topic, stored_topic
from matchflow.streaming.jobs import WindowSpec, await_all, start_append, team_goals_stream

RESTART_AT = "2026-01-01 00:00:00 +00:00"


def deliver(records: DataFrame, topic: Topic) -> None:
    """Land records in a folder-backed topic as new files (new offsets)."""
    records.write.mode("append").parquet(topic.folder)


def stream_restart_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows of the ten-minute job when it is stopped at the turn of the year and
    started again on its checkpoint with the messages published since."""
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    cutoff = F.to_timestamp(F.lit(RESTART_AT), "yyyy-MM-dd HH:mm:ss xxx")
    topic = Topic(folder=new_work_folder(spark, "restart-topic"))
    run = new_stream_run(spark, "restart", complete=False)
    for part in (F.col("timestamp") < cutoff, F.col("timestamp") >= cutoff):
        deliver(records.filter(part), topic)
        run_windowed_job(spark, topic, run, TEN_MINUTES)
    return appended_windows(spark, run)


def run_watched(spark: SparkSession, topic: Topic, run: StreamRun, spec: WindowSpec, latest: int | None) -> dict:
    """Process what is new in ``topic`` and count it while it is read: messages, payloads that
    are no JSON object (``unreadable``), objects without an event time (``undated``), messages
    whose window had closed (``late``) and the latest event time, in microseconds.

    ``latest`` is that of all earlier runs on this checkpoint; it sets the watermark.
    """
    size, delay = duration_micros(spec.size), duration_micros(spec.delay)
    time = F.unix_micros("event_time")
    end = (F.floor(time / F.lit(size)) + 1) * F.lit(size)
    late = F.lit(False) if latest is None else F.coalesce(end <= F.lit(latest - delay), F.lit(False))
    watch = {"messages": F.count(F.lit(1)), "unreadable": F.count_if(~F.col("readable")),
             "undated": F.count_if(F.col("readable") & F.col("event_time").isNull()),
             "late": F.count_if(late), "latest": F.max(time)}
    query = start_append(team_goals_stream(spark, topic, spec, watch=watch), run.appended,
                         run.append_checkpoint, available_now=True)
    await_all(query)
    seen = [p.observedMetrics["messages"] for p in query.recentProgress if "messages" in p.observedMetrics]
    counts = {name: sum(row[name] or 0 for row in seen) for name in ("messages", "unreadable", "undated", "late")}
    return counts | {"latest": max((row["latest"] for row in seen if row["latest"] is not None), default=None)}


def stream_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the ten-minute job met while it caught up with the topic, one micro-batch a month.

    Each batch is reported when it ends.  The result has one row per month of the topic.
    """
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    month = F.trunc("timestamp", "month")
    topic = Topic(folder=new_work_folder(spark, "monthly-topic"))
    run = new_stream_run(spark, "monthly", complete=False)
    rows, latest = [], None
    for (start,) in records.select(month.alias("month")).distinct().orderBy("month").collect():
        deliver(records.filter(month == F.lit(start)), topic)
        counts = run_watched(spark, topic, run, TEN_MINUTES, latest)
        reached = counts.pop("latest")
        JobReport(f"stream_batch_report {start:%Y-%m}", run.appended, counts).emit()
        rows.append((start, *counts.values(), latest))
        latest = max((x for x in (latest, reached) if x is not None), default=None)
    found = spark.createDataFrame(rows, "month date, messages bigint, unreadable bigint, undated bigint, "
                                        "late bigint, latest bigint")
    delay = F.lit(duration_micros(TEN_MINUTES.delay))
    return found.withColumn("watermark", F.timestamp_micros(F.col("latest") - delay)).drop("latest")
