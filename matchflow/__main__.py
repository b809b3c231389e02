"""Command line: run one job over a folder of input tables.

    python -m matchflow list
    python -m matchflow run prepare_history --input /data/tables --output /data/out/prepared
    python -m matchflow publish --csv /data/scraped --servers broker:9092
    python -m matchflow stream --servers broker:9092 --output /data/windows \
        --checkpoint /data/checkpoints/windows --interval "30 seconds"

``run`` writes a job's result as Parquet to ``--output`` (replaced if
present) and prints its row count; jobs keep their own working output
(checkpoints, models, quarantine tables) under ``spark.checkpoint.dir``.
``prepare`` turns match CSV files into the prepared Parquet table, ``train``
fits, evaluates and saves the outcome model from a prepared table,
``predict`` predicts named match-ups (or a stored fixture table) with a saved
model, and ``extract`` writes the played matches of stored pages as CSV.
``publish`` sends match CSV files to the topic as one message per row.
``stream`` keeps the windowed team-goals job running: closed windows are
appended to ``--output``, and the complete table is shown on the console (or
kept in ``--complete-output``) on every trigger.
"""

from __future__ import annotations

import argparse
import logging
import sys

from matchflow.jobs import JOBS
from matchflow.session import build_session


def _topic(args):
    from matchflow.sources.topic import Topic, stored_topic
    if args.servers:
        return Topic(name=args.topic, servers=args.servers)
    if getattr(args, "table", None):
        return stored_topic(args.folder, args.table, name=args.topic)
    return Topic(name=args.topic, folder=args.folder)


def _add_topic_arguments(parser):
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--servers", help="Kafka bootstrap servers")
    where.add_argument("--folder", help="folder of stored topic records")
    parser.add_argument("--topic", default="match-results")
    parser.add_argument("--table", default=None,
                        help="with --folder: read only the stored table <table>.parquet in it")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen command, return the exit code."""
    parser = argparse.ArgumentParser(prog="matchflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="where the result is written as Parquet")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    prepare = sub.add_parser("prepare", help="prepare match CSV files into a Parquet table")
    prepare.add_argument("--csv", nargs="+", required=True,
                         help="CSV files or folders, one column layout per path")
    prepare.add_argument("--base", default=None, help="record source files relative to this folder")
    prepare.add_argument("--swapped", nargs="*", default=[],
                         help="source-file prefixes whose away_team and away_goals are exchanged")
    prepare.add_argument("--output", required=True)
    prepare.add_argument("--master", default=None)
    train = sub.add_parser("train", help="train and save the outcome model")
    train.add_argument("--prepared", required=True, help="prepared Parquet table")
    train.add_argument("--model", required=True, help="folder to save the model in")
    train.add_argument("--overwrite", action="store_true")
    train.add_argument("--master", default=None)
    predict = sub.add_parser("predict", help="predict match-ups with a saved model")
    predict.add_argument("--model", required=True)
    predict.add_argument("--home", action="append", default=[], help="home team (repeatable)")
    predict.add_argument("--away", action="append", default=[], help="away team (repeatable)")
    predict.add_argument("--fixtures", default=None, help="Parquet table of home_team, away_team")
    predict.add_argument("--output", default=None, help="write predictions here as Parquet")
    predict.add_argument("--master", default=None)
    extract = sub.add_parser("extract", help="write the played matches of stored pages as CSV")
    extract.add_argument("--pages", required=True, help="Parquet table of stored pages")
    extract.add_argument("--output", required=True, help="folder for the extracted table and CSV")
    extract.add_argument("--master", default=None)
    publish = sub.add_parser("publish", help="publish match CSV files as messages")
    publish.add_argument("--csv", nargs="+", required=True, help="CSV files or folders")
    _add_topic_arguments(publish)
    publish.add_argument("--master", default=None)
    stream = sub.add_parser("stream", help="run the windowed team-goals stream")
    _add_topic_arguments(stream)
    stream.add_argument("--output", required=True, help="Parquet folder for closed windows")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder (one per job)")
    stream.add_argument("--complete-output", default=None,
                        help="Parquet folder for the complete table (default: beside the output)")
    stream.add_argument("--window", default="10 minutes")
    stream.add_argument("--delay", default="10 minutes")
    stream.add_argument("--sides", choices=["home", "both"], default="home")
    stream.add_argument("--interval", default=None, help="trigger interval, e.g. '30 seconds'")
    stream.add_argument("--min-partitions", type=int, default=None,
                        help="split topic partitions over at least this many tasks")
    stream.add_argument("--max-offsets-per-trigger", type=int, default=None,
                        help="bound the messages read by one micro-batch")
    stream.add_argument("--files-per-trigger", type=int, default=None,
                        help="merge each trigger's closed windows into at most this many files")
    stream.add_argument("--available-now", action="store_true",
                        help="process what is available, then stop")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    # Jobs report what they wrote and counted on the "matchflow" logger.
    log = logging.getLogger("matchflow")
    if not log.handlers:
        handler = logging.StreamHandler(sys.stderr)
        handler.setFormatter(logging.Formatter("%(asctime)s %(name)s %(message)s"))
        log.addHandler(handler)
        log.setLevel(logging.INFO)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "prepare":
        from matchflow.operators.prepare import source_prefix, swap_columns
        from matchflow.plans.history import run_prepare
        from matchflow.sources.csv import read_match_csv
        spark = build_session("matchflow-prepare", master=args.master)
        raw = read_match_csv(spark, args.csv, base=args.base)
        if args.swapped:
            raw = swap_columns(raw, source_prefix(args.swapped))
        report = run_prepare(raw, args.output)
        print(f"prepared {report.counts['rows_kept']} of {report.counts['rows_read']} rows "
              f"({report.counts['rows_dropped']} dropped) into {args.output}")
        return 0
    if args.command == "train":
        from matchflow.plans.learning import run_training
        spark = build_session("matchflow-train", master=args.master)
        trained = run_training(spark, args.prepared, args.model, overwrite=args.overwrite)
        print(f"holdout accuracy {trained.accuracy:.2%}; model saved to {args.model}")
        return 0
    if args.command == "predict":
        from matchflow.operators import model as om
        from matchflow.sources.fixtures import fixtures
        spark = build_session("matchflow-predict", master=args.master)
        if args.fixtures:
            if not args.output:
                parser.error("--fixtures needs --output: a table's predictions are written, not printed")
            pairs = spark.read.parquet(args.fixtures)
        else:
            if not args.home or len(args.home) != len(args.away):
                parser.error("give --fixtures, or as many --away as --home")
            pairs = fixtures(spark, list(zip(args.home, args.away)))
        predictions = om.predict(om.load(args.model), pairs)
        if args.output:
            predictions.write.mode("overwrite").parquet(args.output)
            print(f"predictions written to {args.output}")
        else:
            # Only match-ups named on the command line are printed.
            for row in predictions.collect():
                print(f"{row.home_team} vs {row.away_team}: {row.predicted_result}")
        return 0
    if args.command == "extract":
        from matchflow.plans.pages import run_extract
        spark = build_session("matchflow-extract", master=args.master)
        report = run_extract(spark.read.parquet(args.pages), f"{args.output}/matches",
                             f"{args.output}/matches_csv")
        print(f"extracted {report.counts['matches']} matches to {args.output}/matches_csv")
        return 0
    if args.command == "publish":
        from matchflow.operators.messages import encode
        from matchflow.sources.csv import read_match_csv
        spark = build_session("matchflow-publish", master=args.master)
        sent = _topic(args).publish(encode(read_match_csv(spark, args.csv)))
        print(f"published {sent} messages to {args.topic}")
        return 0
    if args.command == "stream":
        from matchflow.streaming.jobs import (
            WindowSpec, await_all, start_append, start_complete, team_goals_stream,
        )
        spark = build_session("matchflow-stream", master=args.master)
        spec = WindowSpec(args.window, args.delay, args.sides)
        topic = _topic(args)
        limits = {"min_partitions": args.min_partitions,
                  "max_offsets_per_trigger": args.max_offsets_per_trigger}
        append = start_append(team_goals_stream(spark, topic, spec, **limits), args.output,
                              f"{args.checkpoint}/append", args.available_now, args.interval,
                              files_per_trigger=args.files_per_trigger)
        complete = start_complete(team_goals_stream(spark, topic, spec, watermark=False, **limits),
                                  f"{args.checkpoint}/complete",
                                  args.complete_output or f"{args.output.rstrip('/')}-complete",
                                  args.available_now, args.interval)
        await_all(append, complete)
        return 0
    spark = build_session(f"matchflow-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.input)
    result.write.mode("overwrite").parquet(args.output)
    print(f"{args.job}: {spark.read.parquet(args.output).count()} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
