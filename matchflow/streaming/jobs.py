"""Starting, watching and finishing the streaming queries.

The append query writes each closed window once to a Parquet folder; its
checkpoint keeps source offsets, the watermark and the aggregation state, so
a restarted query resumes without losing or repeating a window.  The
complete query writes the whole aggregate table on every trigger, to the console or
as a new snapshot; readers take the latest whole one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchflow.operators.messages import decode
from matchflow.operators.windows import HOME, goal_events, team_goals_by_window
from matchflow.sources import storage
from matchflow.sources.topic import Topic

SNAPSHOT = "batch-"


@dataclass(frozen=True)
class WindowSpec:
    """Window size, watermark delay, which sides of a match count, and whether
    messages carry dates as raw history files write them."""

    size: str = "10 minutes"
    delay: str = "10 minutes"
    sides: str = HOME
    history_dates: bool = False


def team_goals_stream(spark: SparkSession, topic: Topic, spec: WindowSpec = WindowSpec(),
                      watermark: bool = True, watch: dict[str, Column] | None = None,
                      **read_options) -> DataFrame:
    """The streaming aggregate: topic -> decoded messages -> windowed team goals.

    ``read_options`` go to :meth:`Topic.read_stream` (``min_partitions``,
    ``max_offsets_per_trigger``, ``max_files_per_trigger``).  ``watch`` names counts over the
    decoded messages, ``readable`` included, that each micro-batch reports in its progress
    as ``messages``.
    """
    decoded = decode(topic.read_stream(spark, **read_options), history_dates=spec.history_dates,
                     readable=bool(watch))
    if watch:
        decoded = decoded.observe("messages", *[count.alias(name) for name, count in watch.items()])
    events = goal_events(decoded, spec.sides)
    return team_goals_by_window(events, spec.size, spec.delay if watermark else None)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(totals: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                 interval: str | None = None, name: str | None = None,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each window to Parquet once, when the watermark passes its end.

    Each trigger writes one file per state partition; ``files_per_trigger``
    deals the closed windows out over that many files, for jobs whose state
    needs many more partitions than their output needs files.  Only closed
    windows move; the state keeps its partitions.
    """
    if files_per_trigger:
        totals = totals.repartition(files_per_trigger)
    writer = (totals.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_complete(totals: DataFrame, checkpoint: str, output: str | None = None,
                   available_now: bool = False, interval: str | None = None,
                   name: str | None = None, rows_shown: int = 1000,
                   state_store: str | None = ROCKSDB) -> StreamingQuery:
    """Keep the whole aggregate table, open windows included, on every trigger.

    With ``output`` each trigger writes a snapshot of the table into that folder (see
    ``read_snapshot``); without it the table is shown on the console.  Complete mode never evicts state, so by default its state lives
    in RocksDB (off the JVM heap, checkpointed incrementally) rather than in
    the session's default store; a query keeps the store it first started with.
    """
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if output:
        written: list[str] = []

        def store(batch: DataFrame, number: int) -> None:
            path = f"{output}/{SNAPSHOT}{number:012d}"
            batch.write.mode("overwrite").parquet(path)
            if path not in written:
                written.append(path)
            # A reader may still be on the snapshot before this one.
            while len(written) > 2:
                storage.delete(batch.sparkSession, written.pop(0))
        writer = writer.foreachBatch(store)
    else:
        writer = writer.format("console").option("numRows", str(rows_shown)).option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    return _start_with_store(_trigger(writer, available_now, interval), totals, state_store)


def read_snapshot(spark: SparkSession, output: str, schema: StructType | str) -> DataFrame:
    """The latest whole snapshot in ``output``; no rows if no trigger has finished yet.

    A snapshot counts once its write has been committed, so neither a running
    trigger nor one that broke off is ever seen.
    """
    latest = storage.latest_whole(spark, output, SNAPSHOT)
    return spark.read.schema(schema).parquet(latest) if latest else spark.createDataFrame([], schema)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows and totals in the state of a stopped append query: those it has not written yet.

    Spark's state reader only reads, so the checkpoint stays as it is.
    """
    state = spark.read.format("statestore").option("path", checkpoint).load()
    window, team = (F.col(f"key.`{name}`") for name in state.schema["key"].dataType.names)
    total = F.col(f"value.`{state.schema['value'].dataType.names[0]}`")
    return state.select(window["start"].alias("start"), window["end"].alias("end"), team.alias("team"),
                        total.alias("total_goals"))


def _start_with_store(writer, totals: DataFrame, state_store: str | None) -> StreamingQuery:
    """Start a query with its own state store; the session's setting is restored."""
    if not state_store:
        return writer.start()
    conf = totals.sparkSession.conf
    previous = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, state_store)
    try:
        return writer.start()
    finally:
        if previous is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, previous)


def await_all(*queries: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Wait until every query has finished; the first failure stops the rest.

    Queries are polled in turn, so a query that fails while another one runs
    indefinitely is noticed within ``poll_seconds`` and fails the job.
    """
    pending = list(queries)
    while pending:
        for query in list(pending):
            try:
                finished = query.awaitTermination(poll_seconds)
            except Exception:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise
            if finished:
                error = query.exception()
                if error is not None:
                    for other in queries:
                        if other.isActive:
                            other.stop()
                    raise RuntimeError(f"streaming query {query.name or query.id} failed") from error
                pending.remove(query)
