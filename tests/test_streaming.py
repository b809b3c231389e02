"""Windowed goals per team: stream results against reference SQL, the
late-data trace, restart from a checkpoint and the late-message listing."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchflow.operators import messages as msg
from matchflow.operators.lateness import first_arrivals, late_messages, with_windows
from matchflow.operators.windows import goal_events, team_goals_by_window
from matchflow.plans import deliveries, streams
from matchflow.plans.streams import StreamRun, TEN_MINUTES, run_windowed_job
from matchflow.schemas import WINDOW_TOTALS
from matchflow.sources.topic import Topic, stored_topic
from matchflow.streaming.jobs import open_windows, read_snapshot

CASES = [
    (streams.stream_team_goals, "closed_home_goal_windows"),
    (streams.stream_team_goals_complete, "home_goal_windows"),
    (streams.stream_team_goals_both_sides, "closed_both_sides_windows"),
    (streams.stream_matchday_goals, "closed_matchday_windows"),
    (streams.history_to_window_totals, "history_goal_windows"),
    (streams.stream_late_drops, "late_messages"),
    (streams.open_matchday_windows, "open_matchdays"),
    (deliveries.stream_restart_resume, "restarted_goal_windows"),
    (deliveries.stream_batch_report, "monthly_batches"),
]


def test_complete_table_equals_batch_aggregate(spark, sf0001):
    batch = team_goals_by_window(goal_events(msg.decode(
        stored_topic(sf0001, "match_messages").read(spark))))
    streamed = streams.stream_team_goals_complete(spark, sf0001)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def _messages(spark, rows):
    # Made-up match messages: (team, time of day on 2024-01-01 or None, goals).
    data = []
    for team, clock, goals in rows:
        date = None if clock is None else f"2024-01-01 {clock}:00"
        data.append((date, team, goals))
    df = spark.createDataFrame(data, "date string, home_team string, home_goals int")
    return df.select(msg.payload("date", F.lit("2023-2024"), "home_team", F.lit("X"),
                                 "home_goals", F.lit(0)).alias("value"))


def _appended(spark, run):
    return {(r.start.strftime("%H:%M"), r.team, r.total_goals)
            for r in spark.read.parquet(run.appended).collect()}


def test_late_rows_follow_the_watermark_across_deliveries(spark, tmp_path):
    topic = Topic(folder=str(tmp_path / "topic"))
    run = StreamRun(str(tmp_path / "out"), str(tmp_path / "ckpt"),
                    str(tmp_path / "complete"), str(tmp_path / "ckpt-complete"))
    steps = [
        [("A", "00:01", 1), ("A", "00:09", 2), ("A", "00:10", 4), ("B", "00:35", 1), ("B", None, 9),
         (None, "00:02", 3)],
        [("A", "00:02", 10), ("C", "00:21", 5)],
        [("Z", "00:50", 0)],
    ]
    expected = [
        {("00:00", "A", 3), ("00:00", None, 3), ("00:10", "A", 4)},
        {("00:00", "A", 3), ("00:00", None, 3), ("00:10", "A", 4)},
        {("00:00", "A", 3), ("00:00", None, 3), ("00:10", "A", 4), ("00:20", "C", 5), ("00:30", "B", 1)},
    ]
    for rows, want in zip(steps, expected):
        topic.publish(_messages(spark, rows))
        run_windowed_job(spark, topic, run, TEN_MINUTES)
        assert _appended(spark, run) == want
    complete = {(r.start.strftime("%H:%M"), r.team, r.total_goals)
                for r in read_snapshot(spark, run.complete, WINDOW_TOTALS).collect()}
    assert complete == {("00:00", "A", 13), ("00:00", None, 3), ("00:10", "A", 4), ("00:20", "C", 5),
                        ("00:30", "B", 1), ("00:50", "Z", 0)}


def test_late_listing_matches_a_running_maximum(spark, sf001):
    records = stored_topic(sf001, "match_messages").read(spark)
    decoded = msg.decode(records, keep=["partition", "offset", "timestamp"])
    ours = {(r.partition, r.offset) for r in late_messages(decoded).collect()}
    frame = decoded.select("partition", "offset", "timestamp", "event_time").toPandas()
    frame = frame[frame.event_time.notna()].sort_values(["timestamp", "partition", "offset"])
    watermark = frame.event_time.cummax().shift(1) - pd.Timedelta(minutes=10)
    end = frame.event_time.dt.floor("10min") + pd.Timedelta(minutes=10)
    late = frame[end <= watermark]
    assert ours == set(zip(late.partition, late.offset))
    assert len(ours) > 0


def test_late_listing_parses_twice_and_never_sorts_messages(spark, sf0001):
    decoded = msg.decode(stored_topic(sf0001, "match_messages").read(spark),
                         keep=["partition", "offset", "timestamp"])
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in
             (first_arrivals(with_windows(decoded, "10 minutes", "10 minutes")), late_messages(decoded))]
    assert [plan.count("from_json(") for plan in plans] == [1, 1]
    assert "Sort" not in plans[0]


def test_late_listing_on_a_trace(spark):
    # Made-up arrivals: (offset, event time); window 10 minutes, delay 10 minutes.
    rows = [(0, "00:35"), (1, "00:24"), (2, "00:25"), (3, "00:50"), (4, "00:05"), (5, "00:39")]
    df = spark.createDataFrame(
        [(0, o, datetime(2024, 1, 2, 0, 0, o), datetime(2024, 1, 1, int(t[:2]), int(t[3:])), "A", 1)
         for o, t in rows],
        "partition int, offset long, timestamp timestamp, event_time timestamp, home_team string, home_goals int")
    late = {r.offset: r.closed_by_offset for r in late_messages(df).collect()}
    # After 00:35 the watermark is 00:25: windows ending 00:20 or earlier are closed.
    # 00:24 and 00:25 end at 00:30 (open); after 00:50 the watermark is 00:40, so 00:05 and
    # 00:39 (window end 00:40) are late, closed first by offset 0 and offset 3.
    assert late == {4: 0, 5: 3}


def test_a_failing_query_fails_the_job_and_stops_the_other(spark, tmp_path):
    from matchflow.streaming.jobs import await_all
    good = spark.readStream.format("rate").option("rowsPerSecond", 5).load() \
        .writeStream.format("noop").start()
    bad_input = spark.readStream.format("rate").option("rowsPerSecond", 5).load() \
        .selectExpr("raise_error('made-up failure') AS boom")
    bad = bad_input.writeStream.format("noop").start()
    with pytest.raises(Exception):
        await_all(good, bad, poll_seconds=0.5)
    assert not good.isActive and not bad.isActive


def test_fewer_output_files_same_windows(spark, sf0001, tmp_path):
    from matchflow.streaming.jobs import start_append, team_goals_stream, await_all
    topic = stored_topic(sf0001, "match_messages")
    query = start_append(team_goals_stream(spark, topic), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                         available_now=True, files_per_trigger=1)
    await_all(query)
    files = list((tmp_path / "out").glob("*.parquet"))
    assert len(files) <= len(query.recentProgress)
    merged = spark.read.parquet(str(tmp_path / "out"))
    assert merged.exceptAll(streams.stream_team_goals(spark, sf0001)).count() == 0


def test_a_stream_fed_week_by_week_drops_exactly_the_late_messages(spark, sf001, tmp_path):
    # The stored topic is delivered one broker-time week per micro-batch; the
    # weeks that hold messages are numbered 0, 1, 2, ... as the micro-batches are.
    records = stored_topic(sf001, "match_messages").read(spark)
    week = F.floor(F.unix_seconds("timestamp") / F.lit(7 * 86400))
    weeks = sorted(r[0] for r in records.select(week).distinct().collect())
    numbering = spark.createDataFrame(list(enumerate(weeks)), "batch long, week long")
    batched = records.withColumn("week", week).join(F.broadcast(numbering), "week")
    topic = Topic(folder=str(tmp_path / "topic"))
    for number in range(len(weeks)):
        batched.filter(F.col("batch") == number).drop("week", "batch").coalesce(1) \
            .write.mode("append").parquet(topic.folder)
    from matchflow.streaming.jobs import start_append, await_all
    stream = team_goals_by_window(goal_events(msg.decode(topic.read_stream(spark, max_files_per_trigger=1))),
                                  "10 minutes", "10 minutes")
    query = start_append(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
    await_all(query)
    assert [p["numInputRows"] for p in query.recentProgress][:len(weeks)] == [
        r[0] for r in batched.groupBy("batch").count().orderBy("batch").select("count").collect()]
    appended = spark.read.parquet(str(tmp_path / "out"))

    decoded = msg.decode(batched, keep=["partition", "offset", "timestamp", "batch"])
    # Spark drops a row if the batches up to two before its own closed its window: the
    # batch in which a window is evicted still counts.
    latest = decoded.groupBy("batch").agg(F.max("event_time").alias("t")).toPandas().sort_values("batch")
    latest["watermark"] = latest.t.cummax().shift(2) - pd.Timedelta(minutes=10)
    marks = spark.createDataFrame(
        [(int(b), None if pd.isna(w) else w.to_pydatetime()) for b, w in zip(latest.batch, latest.watermark)],
        "batch long, watermark timestamp")
    late = decoded.join(F.broadcast(marks), "batch") \
        .filter(F.window("event_time", "10 minutes").getField("end") <= F.col("watermark")) \
        .select("partition", "offset")
    kept = decoded.join(late, ["partition", "offset"], "left_anti")
    totals = team_goals_by_window(goal_events(kept))
    watermark = decoded.agg(F.max("event_time")).first()[0]
    closed = totals.filter(F.col("end") <= F.lit(watermark) - F.expr("INTERVAL 10 minutes"))
    assert late.count() > 0
    assert appended.exceptAll(closed).count() == 0 and closed.exceptAll(appended).count() == 0


def test_a_topic_table_is_read_whether_it_is_a_file_or_a_folder(spark, sf0001, tmp_path):
    file = stored_topic(sf0001, "match_messages")
    file.read(spark).repartition(3).write.parquet(str(tmp_path / "match_messages.parquet"))
    folder = stored_topic(str(tmp_path), "match_messages")
    rows = file.read(spark)
    assert rows.count() == folder.read(spark).count() > 0
    assert rows.exceptAll(folder.read(spark)).isEmpty()
    windows = [streams.stream_team_goals(spark, where) for where in (sf0001, str(tmp_path))]
    assert windows[0].count() == windows[1].count() and windows[0].exceptAll(windows[1]).isEmpty()


def test_readers_of_the_complete_table_see_whole_snapshots_only(spark, tmp_path):
    output, schema = tmp_path / "complete", "team string"
    assert read_snapshot(spark, str(output), schema).count() == 0
    for number, teams in enumerate((["A"], ["A", "B"])):
        spark.createDataFrame([(t,) for t in teams], schema).write.parquet(str(output / f"batch-{number:012d}"))
    (output / "batch-000000000002").mkdir()  # a trigger that is still writing
    assert read_snapshot(spark, str(output), schema).count() == 2


def test_looking_at_open_windows_changes_nothing(spark, tmp_path):
    topic = Topic(folder=str(tmp_path / "topic"))
    run = StreamRun(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    topic.publish(_messages(spark, [("A", "00:01", 1), ("B", "00:35", 2), ("B", "00:36", 3)]))
    run_windowed_job(spark, topic, run, TEN_MINUTES)
    before = sorted(p for p in (tmp_path / "ckpt").rglob("*"))
    assert [(r.team, r.total_goals) for r in open_windows(spark, run.append_checkpoint).collect()] == [("B", 5)]
    assert sorted(p for p in (tmp_path / "ckpt").rglob("*")) == before
    topic.publish(_messages(spark, [("Z", "01:30", 0)]))
    run_windowed_job(spark, topic, run, TEN_MINUTES)
    assert _appended(spark, run) == {("00:00", "A", 1), ("00:30", "B", 5)}
