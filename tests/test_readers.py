"""Column readers on hand-written values, including the awkward ones."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from matchflow.functions import (
    coerce_score, day_month_date, label_decode, label_encode, match_result,
    read_date, read_event_time, read_score,
)


# The values below are made up to cover each reading rule and its edge cases.


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_scores_are_decimal_text_truncated_toward_zero(spark):
    values = ["2", " 3 ", "2.7", "-0.5", "+4", ".5", "2.", "1e3", "abc", "-", "", "n/a", "postp.",
              None, "99999999999", "0002"]
    assert one_column(spark, values, read_score) == [
        2, 3, 2, 0, 4, 0, 2, None, None, None, None, None, None, None, None, 2]
    assert one_column(spark, ["abc", None, "2.7"], coerce_score) == [0, 0, 2]


def test_dates_iso_with_optional_time_or_dotted(spark):
    values = ["2021-03-09", " 2021-03-09 ", "2021-03-09 00:00:00", "2021-03-09T10:15", "14.03.2021",
              "31.02.2021", "2026-02-30", "TBD", "", None, "2021-3-9", "2021-03-09 25:00:00",
              "2021-03-09x"]
    assert one_column(spark, values, read_date) == [
        date(2021, 3, 9), date(2021, 3, 9), date(2021, 3, 9), date(2021, 3, 9), date(2021, 3, 14),
        None, None, None, None, None, None, None, None]


def test_event_times_are_utc_instants_whatever_the_session_zone(spark):
    values = ["2025-08-01 14:49:00", "2025-08-01T14:49:00", "2025-08-01", "01.08.2025",
              "nan", "31.02.2026", "", None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.unix_micros(read_event_time("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

    def micros(*parts):
        return int(datetime(*parts, tzinfo=timezone.utc).timestamp() * 1_000_000)

    assert got == [micros(2025, 8, 1, 14, 49), micros(2025, 8, 1, 14, 49), micros(2025, 8, 1),
                   micros(2025, 8, 1), None, None, None, None]


@pytest.mark.parametrize("status, start, expected", [
    ("7.9, 17:00", 2020, date(2020, 9, 7)),
    ("01.08", 2020, date(2020, 8, 1)),
    ("31.07", 2020, date(2021, 7, 31)),
    ("  29.02 , 18:00", 2023, date(2024, 2, 29)),
    ("29.02", 2024, None),
    ("31.02", 2020, None),
    ("07.09.20", 2020, None),
    ("Finished", 2020, None),
    (None, 2020, None),
])
def test_block_dates_roll_over_in_august(spark, status, start, expected):
    df = spark.createDataFrame([(status, start)], "s string, y int")
    assert df.select(day_month_date("s", "y")).first()[0] == expected


def test_results_and_labels(spark):
    df = spark.createDataFrame([(2, 1), (0, 0), (1, 4), (None, 1)], "h int, a int")
    assert [r[0] for r in df.select(match_result("h", "a")).collect()] == [
        "home_win", "draw", "away_win", None]
    assert one_column(spark, ["home_win", "draw", "away_win", "abandoned", None], label_encode) == [
        0.0, 1.0, 2.0, 1.0, 1.0]
    assert one_column(spark, [0.0, 1.0, 2.0, 3.0, None], label_decode, "double") == [
        "Home Win", "Draw", "Away Win", "Unknown", "Unknown"]
