"""Streaming jobs: windowed goals per team from the match-results topic.

Each job reads the topic from the earliest offset, decodes it, and keeps a
watermarked, windowed aggregate.  Finite runs use the ``availableNow``
trigger: everything present at the start is processed, the watermark moves
to the latest event time minus the delay, and the windows it closes are
appended.  Output, checkpoints and complete-mode snapshots go to fresh
folders under the working root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import messages as msg
from matchflow.operators.lateness import late_messages
from matchflow.operators.windows import BOTH, HOME
from matchflow.plans.messages import run_publish
from matchflow.schemas import WINDOW_TOTALS
from matchflow.session import new_work_folder
from matchflow.sources import tables
from matchflow.sources.topic import Topic, stored_topic
from matchflow.streaming.jobs import (
    WindowSpec, await_all, open_windows, read_snapshot, start_append, start_complete, team_goals_stream,
)

TEN_MINUTES = WindowSpec("10 minutes", "10 minutes", HOME)
MATCHDAYS = WindowSpec("1 day", "1 day", HOME)


@dataclass
class StreamRun:
    """Folders of one run of the windowed job."""

    appended: str
    append_checkpoint: str
    complete: str | None = None
    complete_checkpoint: str | None = None


def new_stream_run(spark: SparkSession, name: str, complete: bool = True) -> StreamRun:
    """Fresh output and checkpoint folders for one run of the windowed job."""
    base = new_work_folder(spark, name)
    return StreamRun(f"{base}/windows", f"{base}/checkpoints/append",
                     f"{base}/complete" if complete else None,
                     f"{base}/checkpoints/complete" if complete else None)


def run_windowed_job(spark: SparkSession, topic: Topic, run: StreamRun,
                     spec: WindowSpec = TEN_MINUTES, available_now: bool = True,
                     interval: str | None = None) -> None:
    """The streaming job: append closed windows, and keep the complete table alongside.

    Both queries read the topic independently; the call fails if either does.
    """
    queries = [start_append(team_goals_stream(spark, topic, spec), run.appended,
                            run.append_checkpoint, available_now, interval)]
    if run.complete:
        queries.append(start_complete(team_goals_stream(spark, topic, spec, watermark=False),
                                      run.complete_checkpoint, run.complete, available_now, interval))
    await_all(*queries)


def run_complete_job(spark: SparkSession, topic: Topic, output: str, checkpoint: str,
                     spec: WindowSpec = TEN_MINUTES) -> None:
    """Complete-mode view only: the whole table, open windows included."""
    query = start_complete(team_goals_stream(spark, topic, spec, watermark=False),
                           checkpoint, output, available_now=True)
    await_all(query)


def appended_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The closed windows that a run has appended so far."""
    return spark.read.schema(WINDOW_TOTALS).parquet(run.appended)


def _run_on_stored_topic(spark: SparkSession, folder: str, spec: WindowSpec,
                         name: str, complete: bool = False) -> StreamRun:
    run = new_stream_run(spark, name, complete=complete)
    run_windowed_job(spark, stored_topic(folder, tables.MATCH_MESSAGES), run, spec)
    return run


def _appended_windows(spark: SparkSession, folder: str, spec: WindowSpec,
                      name: str, complete: bool) -> DataFrame:
    run = _run_on_stored_topic(spark, folder, spec, name, complete)
    return appended_windows(spark, run)


def stream_team_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Home goals per home team in closed 10-minute windows, appended once.

    A complete-mode query of the same aggregate runs alongside.
    """
    return _appended_windows(spark, folder, TEN_MINUTES, "team-goals", complete=True)


def stream_team_goals_both_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per team from both sides of each match, closed 10-minute windows."""
    return _appended_windows(spark, folder, WindowSpec("10 minutes", "10 minutes", BOTH),
                             "team-goals-both", complete=False)


def stream_matchday_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Home goals per home team per UTC match day, one-day watermark delay."""
    return _appended_windows(spark, folder, MATCHDAYS, "matchday-goals", complete=False)


def open_matchday_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What the stopped match-day job holds back: the days still open in its checkpoint,
    with the goals so far.  The job can go on from there as if nobody had looked."""
    run = _run_on_stored_topic(spark, folder, MATCHDAYS, "open-matchdays")
    return open_windows(spark, run.append_checkpoint)


def stream_team_goals_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-mode table: every window and team, open windows included."""
    base = new_work_folder(spark, "team-goals-complete")
    run_complete_job(spark, stored_topic(folder, tables.MATCH_MESSAGES),
                     f"{base}/table", f"{base}/checkpoint")
    return read_snapshot(spark, f"{base}/table", WINDOW_TOTALS)


def history_to_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw history as messages, stream them, keep the complete table."""
    base = new_work_folder(spark, "history-windows")
    topic = Topic(folder=f"{base}/topic")
    run_publish(msg.encode(tables.match_history(spark, folder)), topic,
                job="history_to_window_totals")
    run_complete_job(spark, topic, f"{base}/table", f"{base}/checkpoint", WindowSpec(history_dates=True))
    return read_snapshot(spark, f"{base}/table", WINDOW_TOTALS)


def stream_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the append-mode job drops as late: their 10-minute window had
    closed under the watermark of the messages published before them."""
    records = stored_topic(folder, tables.MATCH_MESSAGES).read(spark)
    decoded = msg.decode(records, keep=["partition", "offset", "timestamp"])
    return late_messages(decoded, TEN_MINUTES.size, TEN_MINUTES.delay)
