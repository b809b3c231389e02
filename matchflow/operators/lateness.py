"""Which messages an append-mode windowed job drops as late.

A message arrives after every message published before it (broker time,
then partition and offset).  The watermark it meets is the latest event time
among those earlier messages minus the delay, and it is dropped when its
window's end is at or before that watermark.  This is the job's behaviour
when every message is its own micro-batch, the finest batching a topic
consumer can have, so it lists every message that can be dropped.

Put differently: a message whose window ends at ``end`` is late exactly when
some earlier message has an event time at or after ``end + delay``.  So for
every window end we need only the *first arrival* among the messages that
close it, and a message is late when that first arrival came before it.

The plan never sorts the messages.  One hash aggregate gives the first arrival
per window and partition of the topic.  Everything after it works on that
small table, up to the join of the messages with the windows' first closers.  A
hot team, hour or window costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.partitioning import running_min
from matchflow.session import work_root


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as ``10 minutes``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * scale * 1_000_000)


def with_windows(decoded: DataFrame, size: str, delay: str) -> DataFrame:
    """Messages with an event time, the index of their window and of the last window they close."""
    size_us, delay_us = duration_micros(size), duration_micros(delay)
    micros = F.unix_micros("event_time")
    return decoded.filter(F.col("event_time").isNotNull()).select(
        "partition", "offset", "timestamp", "event_time", "home_team", "home_goals",
        (F.floor(micros / F.lit(size_us)) + 1).alias("window_index"),
        F.floor((micros - F.lit(delay_us)) / F.lit(size_us)).alias("closes"))


def first_arrivals(timed: DataFrame) -> DataFrame:
    """The first message of each window and closing index in each partition of the topic.

    Offsets rise with broker time within a partition, so the least of each belong
    to the same message and need no comparison of whole arrivals.
    """
    return timed.groupBy("window_index", "closes", "partition").agg(
        F.min("timestamp").alias("timestamp"), F.min("offset").alias("offset"))


def first_closers(timed: DataFrame) -> DataFrame:
    """For each ``window_index`` that occurs, the first arrival among messages whose
    event time closes it (``closes >= window_index``), or NULL if none does.

    Walking the indexes from the top, a running minimum gives at each window the
    first arrival among all higher closing indexes.
    """
    work_root(timed.sparkSession)
    seen = first_arrivals(timed).checkpoint()
    closers = seen.groupBy(F.col("closes").alias("key")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")).withColumn("kind", F.lit(0))
    needed = seen.select(F.col("window_index").alias("key"), F.lit(1).alias("kind")).distinct()
    walked = running_min(closers.unionByName(needed, allowMissingColumns=True),
                         [F.col("key").desc(), F.col("kind").asc()], "first", "closed_by")
    return walked.filter(F.col("kind") == 1).select(F.col("key").alias("window_index"), "closed_by")


def late_messages(decoded: DataFrame, size: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Messages dropped as late, with the first earlier message that closed their window.

    ``decoded`` needs partition, offset, timestamp (broker time), event_time,
    home_team and home_goals.  Messages without an event time never reach a
    window and are not listed here.
    """
    timed = with_windows(decoded, size, delay)
    late = timed.join(first_closers(timed), "window_index").filter(
        F.col("closed_by") < F.struct("timestamp", "partition", "offset"))
    size_us = duration_micros(size)
    return late.select(
        "partition", "offset", "timestamp", "event_time", "home_team", "home_goals",
        F.timestamp_micros((F.col("window_index") - 1) * F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("window_index") * F.lit(size_us)).alias("window_end"),
        F.col("closed_by.timestamp").alias("closed_at"),
        F.col("closed_by.partition").alias("closed_by_partition"),
        F.col("closed_by.offset").alias("closed_by_offset"))
