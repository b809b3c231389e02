"""Match messages: encode rows as JSON payloads, decode payloads with the
fixed six-field schema, and split off the ones that can never be used.

All of it is native JSON and string expressions, so it runs inside
whole-stage code generation on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from matchflow.functions.readers import coerce_score, read_date, read_event_time
from matchflow.operators.partitioning import spread
from matchflow.operators.prepare import enrich
from matchflow.schemas import MATCH_COLUMNS, MESSAGE, MESSAGE_FIELDS

# JSON writer settings: a NULL text becomes JSON null instead of a missing key.
_JSON_WRITE = {"ignoreNullFields": "false"}


def payload(date: Column | str = "date", season: Column | str = "season",
            home_team: Column | str = "home_team", away_team: Column | str = "away_team",
            home_goals: Column | str = "home_goals", away_goals: Column | str = "away_goals") -> Column:
    """One JSON object with the six message keys in publishing order."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.to_json(F.struct(
        c(date).alias("date"), c(season).alias("season"),
        c(home_team).alias("home_team"), c(away_team).alias("away_team"),
        c(home_goals).alias("home_goals"), c(away_goals).alias("away_goals"),
    ), _JSON_WRITE)


def encode(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw match rows to messages: ``value`` plus the six values it encodes.

    Texts are published as they stand (NULL as JSON null); scores are read
    as decimal numbers truncated toward zero, and anything unreadable or
    missing is published as 0.
    """
    keep = keep or []
    coerced = rows.select(
        *keep,
        F.col("date").cast("string").alias("date"),
        F.col("season").cast("string").alias("season"),
        F.col("home_team").cast("string").alias("home_team"),
        F.col("away_team").cast("string").alias("away_team"),
        coerce_score("home_goals").alias("home_goals"),
        coerce_score("away_goals").alias("away_goals"),
    )
    return coerced.select(*keep, payload().alias("value"), *MESSAGE_FIELDS)


def encode_matches(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed matches (date as ``date``, int scores) to messages with an ISO date."""
    keep = keep or []
    out = matches.select(*keep, F.date_format("date", "yyyy-MM-dd").alias("date"),
                         *[c for c in MATCH_COLUMNS if c != "date"])
    return out.select(*keep, payload().alias("value"), *MESSAGE_FIELDS)


# Follows every payload in the list it is parsed in, and marks the objects found.
_END = StructField("~end", IntegerType())


def _parsed() -> Column:
    """An array with the one JSON object that ``value`` is, or with NULL.

    The parser ignores text behind a complete value.  So the payload is parsed as the first
    element of a list whose second is an end mark: whatever else the text holds, closing
    brackets included, keeps the mark from being the second and last element.
    """
    text = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(',{"~end":1}]'))
    objects = F.from_json(text, ArrayType(StructType([*MESSAGE.fields, _END])), {"allowSingleQuotes": "false"})
    # The lambda names the parsed list, so that it is parsed once.
    return F.transform(F.array(objects), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1)).getField(_END.name) == 1),
        F.get(found, F.lit(0)).withField(f"`{_END.name}`", F.lit(1))))


def decode(records: DataFrame, keep: list[str] | None = None, history_dates: bool = False,
           readable: bool = False) -> DataFrame:
    """Topic records to the six message fields and ``event_time``.

    A payload that is not a JSON object gives six NULLs; a missing key, a JSON
    null, or a score that is not a JSON integer gives NULL for that field
    only; other keys are ignored.  Keys match exactly.  ``history_dates`` reads
    event times from dates as raw history files write them; ``readable`` adds a column of
    this name that tells whether the payload is a JSON object.
    """
    keep = keep or []
    # The fields come out of a generator over the one parsed struct, so that
    # filters on them stay above it: pushed below, each field test would
    # parse the payload again.  Parsing is the costly step, so a batch input
    # with fewer splits than cores is spread first.
    parsed = spread(records).select(*keep, F.inline(_parsed()))
    if readable:
        parsed = parsed.withColumn("readable", F.col(f"`{_END.name}`").isNotNull())
    parsed = parsed.drop(_END.name)
    return parsed.withColumn("event_time", read_event_time("date", history_dates))


def undecodable(records: DataFrame) -> DataFrame:
    """Records that can never reach a window: no readable event time.

    Returns partition, offset, broker timestamp and the payload as text.
    """
    event_time = read_event_time(F.get(_parsed(), F.lit(0)).getField("date"))
    return spread(records).filter(event_time.isNull()).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def to_prepared(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages to prepared match rows, with the history's cleaning.

    The message date becomes a calendar date (time of day dropped); rows
    missing a date, team or score are dropped; season may be NULL.
    """
    keep = keep or []
    typed_rows = decoded.select(*keep, "season", read_date("date").alias("date"),
                                "home_team", "away_team", "home_goals", "away_goals")
    kept = typed_rows.filter(F.col("date").isNotNull() & F.col("home_team").isNotNull()
                             & F.col("away_team").isNotNull() & F.col("home_goals").isNotNull()
                             & F.col("away_goals").isNotNull())
    return enrich(kept)
