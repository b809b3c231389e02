"""Batch preparation of the raw history: oracles, laws, dirty rows and CSV files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from matchflow.operators import prepare as prep
from matchflow.plans import history
from matchflow.plans.history import run_load
from matchflow.schemas import RAW_MATCH
from matchflow.sources.csv import read_match_csv, write_match_csv

CASES = [
    (history.typed_history, "typed_history"),
    (history.prepare_history, "prepared_history"),
    (history.history_rejects, "history_rejects"),
    (history.history_load_counts, "history_load_counts"),
    (history.prepare_with_column_map, "repaired_history"),
    (history.match_summary, "match_summaries"),
    (history.outcome_class_balance, "outcome_balance"),
]


def test_rejects_and_prepared_rows_add_up(spark, odd):
    raw = spark.read.parquet(f"{odd}/match_history.parquet")
    assert (history.history_rejects(spark, odd).count() + history.prepare_history(spark, odd).count()
            == raw.count())


def test_typed_rows_without_nulls_are_the_prepared_rows(spark, odd):
    typed = history.typed_history(spark, odd).dropna(
        subset=["date", "home_team", "away_team", "home_goals", "away_goals"]).drop("source_file")
    prepared = history.prepare_history(spark, odd).select(*typed.columns)
    assert typed.exceptAll(prepared).count() == 0 and prepared.exceptAll(typed).count() == 0


def test_swapped_layout_files_keep_nothing_until_repaired(spark, sf001):
    counts = history.history_load_counts(spark, sf001)
    sample = counts.filter(F.col("source_file").startswith("sample/"))
    assert sample.count() > 0
    assert sample.agg(F.max("rows_kept")).first()[0] == 0
    repaired = history.prepare_with_column_map(spark, sf001)
    assert repaired.filter(F.col("source_file").startswith("sample/")).count() > 0
    others = repaired.filter(~F.col("source_file").startswith("sample/")).drop("source_file")
    assert others.exceptAll(history.prepare_history(spark, sf001)).count() == 0


def dirty_rows(spark):
    # Made-up raw rows covering the cleaning rules.
    data = [
        ("f", "s", "2021-03-09", "A", "B", "2", "1"),
        ("f", "s", "2021-03-10", "A", "B", "0", "0"),
        ("f", "s", "2021-03-11", "A", "B", "1", "4"),
        ("f", "s", "2021-03-12", "A", "B", "2.7", "2"),
        ("f", "s", None, "A", "B", "1", "0"),
        ("f", "s", "2021-03-13", "A", "B", "abc", "1"),
        ("f", "s", "14.03.2021", "A", "B", "1", "0"),
        ("f", "s", "31.02.2021", "A", "B", "1", "0"),
        ("f", "s", "2021-03-15", None, "B", "1", "0"),
        ("f", None, "2021-03-16", "A", "B", "1", "0"),
        ("f", "s", "2021-03-17", " a ", "", "1", "0"),
        ("f", "s", "2021-03-17", " a ", "", "1", "0"),
    ]
    return spark.createDataFrame(data, RAW_MATCH)


def test_dirty_rows(spark):
    out = prep.prepare(dirty_rows(spark)).orderBy("date").collect()
    got = [(r.date, r.total_goals, r.goal_difference, r.result, r.match_year, r.season, r.home_team)
           for r in out]
    assert got == [
        (date(2021, 3, 9), 3, 1, "home_win", 2021, "s", "A"),
        (date(2021, 3, 10), 0, 0, "draw", 2021, "s", "A"),
        (date(2021, 3, 11), 5, -3, "away_win", 2021, "s", "A"),
        (date(2021, 3, 12), 4, 0, "draw", 2021, "s", "A"),
        (date(2021, 3, 14), 1, 1, "home_win", 2021, "s", "A"),
        (date(2021, 3, 16), 1, 1, "home_win", 2021, None, "A"),
        (date(2021, 3, 17), 1, 1, "home_win", 2021, "s", " a "),
        (date(2021, 3, 17), 1, 1, "home_win", 2021, "s", " a "),
    ]
    assert prep.rejects(dirty_rows(spark)).count() == 4


def test_summary_text(spark):
    text = [r.summary for r in prep.summarise(prep.prepare(dirty_rows(spark))).orderBy("date").collect()]
    assert text[0] == "2021-03-09 A 2-1 B"
    assert text[-1] == "2021-03-17  a  1-0 "


def test_prepare_job_writes_and_reports(spark, tmp_path):
    report = history.run_prepare(dirty_rows(spark), str(tmp_path / "prepared"))
    assert report.counts == {"rows_read": 12, "rows_kept": 8, "rows_dropped": 4}
    assert spark.read.parquet(str(tmp_path / "prepared")).count() == 8


def test_csv_round_trip_keeps_texts_and_binds_columns_by_name(spark, tmp_path):
    prepared = prep.prepare(dirty_rows(spark))
    write_match_csv(prepared, str(tmp_path / "a"))
    reordered = prepared.select("away_goals", "home_team", "date", "season", "away_team", "home_goals")
    reordered.write.option("header", "true").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .csv(str(tmp_path / "b"))
    back = read_match_csv(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert set(back.columns) >= {"source_file", "season", "date", "home_team", "away_team",
                                 "home_goals", "away_goals"}
    again = prep.prepare(back).drop("source_file")
    expected = prepared.unionByName(prepared)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_missing_input_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_match_csv(spark, str(tmp_path / "absent.csv")).count()


def test_preview_and_schema_description(spark):
    from matchflow.operators.inspect import describe_schema, preview
    prepared = prep.prepare(dirty_rows(spark))
    first = preview(prepared, 2, ["date", "home_team"], order_by=["date"]).collect()
    assert [r.date for r in first] == [date(2021, 3, 9), date(2021, 3, 10)]
    described = describe_schema(prepared).collect()
    assert [(r.column, r.type) for r in described][:3] == [("season", "string"), ("date", "date"),
                                                           ("home_team", "string")]


def test_fixture_source_keeps_names_as_given(spark):
    from matchflow.sources.fixtures import fixtures
    rows = fixtures(spark, [("A ", "b"), ("C", None)]).collect()
    assert [(r.home_team, r.away_team) for r in rows] == [("A ", "b"), ("C", None)]


def test_csv_source_files_relative_to_a_base_drive_the_repair(spark, tmp_path):
    # Made-up files: one in the normal layout, one with the away columns swapped.
    (tmp_path / "history").mkdir()
    (tmp_path / "sample").mkdir()
    (tmp_path / "history" / "a.csv").write_text(
        "date,home_team,away_team,home_goals,away_goals\n2021-03-09,A,B,2,1\n", encoding="utf-8")
    (tmp_path / "sample" / "b.csv").write_text(
        "date,home_team,home_goals,away_team,away_goals\n2021-03-10,C,1,0,D\n", encoding="utf-8")
    raw = read_match_csv(spark, [str(tmp_path / "history"), str(tmp_path / "sample")], base=str(tmp_path))
    assert sorted(r.source_file for r in raw.collect()) == ["history/a.csv", "sample/b.csv"]
    repaired = prep.prepare(prep.swap_columns(raw, prep.source_prefix(["sample/"])), keep=["source_file"])
    got = sorted((r.source_file, r.home_team, r.away_team, r.home_goals, r.away_goals)
                 for r in repaired.collect())
    assert got == [("history/a.csv", "A", "B", 2, 1), ("sample/b.csv", "C", "D", 1, 0)]


def test_csv_source_keeps_line_breaks_and_finds_a_base_with_spaces(spark, tmp_path):
    base = tmp_path / "my files+100%"
    base.mkdir()
    (base / "a.csv").write_text(  # a made-up club name with a line break
        'date,home_team,away_team,home_goals,away_goals\n2021-03-09,"Real\n City",B,3,1\n', encoding="utf-8")
    row, = read_match_csv(spark, str(base), base=str(base), multi_line=True).collect()
    assert (row.source_file, row.home_team, row.home_goals) == ("a.csv", "Real\n City", "3")


def test_huge_scores_never_fail_the_job(spark):
    # Made-up row whose scores sum past the 32-bit range.
    raw = spark.createDataFrame([("f", "s", "2021-03-09", "A", "B", "2147483647", "1")], RAW_MATCH)
    row = prep.prepare(raw).first()
    assert (row.home_goals, row.away_goals, row.total_goals, row.goal_difference, row.result) == (
        2147483647, 1, None, 2147483646, "home_win")


def test_loading_keeps_intact_records_and_sets_damaged_ones_apart(spark, tmp_path):
    # Made-up CSV files in two layouts, with quoted breaks and records of the wrong length.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text(
        'source_file,season,date,home_team,away_team,home_goals,away_goals\n'
        'f1,,2020-01-01,"A, ""B""",  C ,1,""\n'
        'f2,s,2020-01-02,"two\nlines",D,1,2\n'
        'f3,s,,E,F,1\n'
        'f4,s,2020-01-03,E,F,1,2,3\n', encoding="utf-8")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "y.csv").write_text(
        'source_file,date,home_team,home_goals,away_team,away_goals,season\nf5,d,H,1,G,2,s\n', encoding="utf-8")
    report = run_load(spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "out"), str(tmp_path / "bad"))
    assert report.counts == {"records": 5, "damaged": 2}
    rows = {r.source_file: tuple(r)[1:8] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    nothing = (None,) * 6 + (True,)
    assert rows == {"f1": (None, "2020-01-01", 'A, "B"', "  C ", "1", "", False),
                    "f2": ("s", "2020-01-02", "two\nlines", "D", "1", "2", False), "f3": nothing, "f4": nothing,
                    "f5": ("s", "d", "H", "G", "1", "2", False)}
    damaged = {r.source_file: r.damaged_record.strip() for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert damaged == {"f3": "f3,s,,E,F,1", "f4": "f4,s,2020-01-03,E,F,1,2,3"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_load(spark, [str(tmp_path / "absent")], str(tmp_path / "o"), str(tmp_path / "q"))
