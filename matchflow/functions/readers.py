"""Readers that turn raw text into typed values without ever failing.

Every reader is a native Column expression, so it stays inside whole-stage
code generation and works the same on batch and streaming DataFrames.  Text
that cannot be read gives NULL; no input value makes a job fail, whatever the
session's ANSI setting.

Each reader checks the shape of the text with one anchored pattern and then
takes the parts at fixed positions, so a row costs one or two pattern
matches however many parts are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a value: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Pages also pad with no-break and other wide spaces.
PAGE_SPACE = WHITE_SPACE + "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# A decimal number: optional sign, digits with an optional fraction, or a bare
# fraction such as ".5".
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# An ISO day, optionally followed by a space or "T" and a time of day
# (hh:mm, hh:mm:ss or hh:mm:ss.ffffff).
ISO_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,6})?)?)?$")
# An event time: an ISO day, optionally followed by a space or "T" and
# hh:mm:ss.
EVENT_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                      r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z")
# A dotted day.month.year.
DOTTED_DATE_PATTERN = r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}\z"

# The part of a page's match status before the first comma: "day.month".
DAY_MONTH_PATTERN = r"^[0-9]+[.][0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def read_score(c: Column | str) -> Column:
    """Read a score written as a decimal number, truncated toward zero.

    ``" 2 "`` is 2, ``"2.7"`` is 2, ``"-0.5"`` is 0; any other text, and a
    value that does not fit a 32-bit integer, is NULL.  Truncation works on
    the text (the part before the point), so it is exact for any length.
    """
    text = strip_space(c)
    whole = F.substring_index(text, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(text.rlike(DECIMAL_PATTERN), value)


def coerce_score(c: Column | str) -> Column:
    """The publishing rule for scores: unreadable or missing scores are 0."""
    return F.coalesce(read_score(c), F.lit(0))


def read_date(c: Column | str) -> Column:
    """Read a calendar date from ``yyyy-MM-dd[( |T)HH:mm[:ss]]`` or ``dd.MM.yyyy``.

    Surrounding white space is ignored; impossible days (``31.02.2021``) and
    any other text give NULL.
    """
    text = strip_space(c)
    dotted = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    # A cast reads such text several times faster than a date pattern does.
    return (F.when(text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))
            .when(text.rlike(DOTTED_DATE_PATTERN), dotted.try_cast("date")))


def read_event_time(c: Column | str, as_history: bool = False) -> Column:
    """Read an event time as a UTC timestamp.

    ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss`` keep their time of day; a
    bare ``yyyy-MM-dd`` or ``dd.MM.yyyy`` day means midnight UTC.  Anything else,
    impossible days and times included, is NULL.  ``as_history`` also takes the
    padding and the times of day that :func:`read_date` takes, to the second.

    The text is brought to one canonical form carrying an explicit UTC offset, so
    the instant does not depend on the session time zone.
    """
    text, pattern = (strip_space(c), ISO_DATE_PATTERN) if as_history else (_col(c), EVENT_TIME_PATTERN)
    clock = F.substring(text, 12, 8)
    clock = F.when(clock == "", F.lit("00:00:00")).otherwise(F.rpad(clock, 8, ":00"))
    canonical = (
        F.when(text.rlike(pattern),
               F.concat(F.substring(text, 1, 10), F.lit(" "), clock))
        .when(text.rlike(DOTTED_DATE_PATTERN),
              F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                       F.substring(text, 1, 2), F.lit(" 00:00:00"))))
    return F.try_to_timestamp(F.concat(canonical, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss xxx"))


def day_month_date(status: Column | str, season_start: Column | str,
                   rollover_month: int = 8) -> Column:
    """Date of a results-page block from its ``day.month, hh:mm`` status.

    The part before the first comma, trimmed, must be two integers joined by
    one dot.  Months from ``rollover_month`` on belong to the season's first
    calendar year, earlier months to the next one.  Other shapes
    (``Finished``, ``07.09.20``) and impossible days (``31.02``) give NULL.
    """
    part = F.btrim(F.substring_index(_col(status), ",", 1), F.lit(PAGE_SPACE))
    day = F.substring_index(part, ".", 1).try_cast("int")
    month = F.substring_index(part, ".", -1).try_cast("int")
    start = _col(season_start).cast("int")
    year = F.when(month >= rollover_month, start).otherwise(F.try_add(start, F.lit(1)))
    in_range = day.between(1, 31) & month.between(1, 12) & year.between(1, 9999)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(part.rlike(DAY_MONTH_PATTERN) & in_range, F.try_to_date(text, "yyyy-MM-dd"))
