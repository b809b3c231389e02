"""Goals per team in tumbling event-time windows.

The same functions build the batch aggregate and the streaming one: with a
watermark delay the aggregate becomes a stateful streaming aggregation whose
closed windows can be appended once; without one it is a plain batch
aggregate (or a complete-mode stream).  The plan is a partial hash aggregate,
one shuffle on (window, team), and a final aggregate, so each task ships at
most one row per window and team it saw, however hot a team is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOME, BOTH = "home", "both"


def goal_events(decoded: DataFrame, sides: str = HOME, time_col: str = "event_time") -> DataFrame:
    """One ``(event_time, team, goals)`` row per counted side of each message.

    ``sides="home"`` counts the home team's goals only; ``sides="both"`` also
    emits the away team with its goals at the same event time.  Rows without
    an event time are dropped here, since they can belong to no window.
    """
    timed = decoded.filter(F.col(time_col).isNotNull())
    if sides == HOME:
        return timed.select(F.col(time_col).alias("event_time"),
                            F.col("home_team").alias("team"), F.col("home_goals").alias("goals"))
    if sides == BOTH:
        return timed.select(F.col(time_col).alias("event_time"), F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("home_goals").alias("goals")),
            F.struct(F.col("away_team").alias("team"), F.col("away_goals").alias("goals")),
        )))
    raise ValueError(f"sides must be {HOME!r} or {BOTH!r}, not {sides!r}")


def team_goals_by_window(events: DataFrame, size: str = "10 minutes",
                         delay: str | None = None) -> DataFrame:
    """Sum goals per team per ``[start, end)`` window aligned to the epoch.

    A NULL team is its own group; NULL goals are ignored, and a group whose
    goals are all NULL totals NULL.  ``delay`` sets the watermark (latest
    event time seen minus ``delay``) for streaming input.
    """
    if delay:
        events = events.withWatermark("event_time", delay)
    return (events.groupBy(F.window("event_time", size).alias("window"), "team")
            .agg(F.sum("goals").alias("total_goals"))
            .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"),
                    "team", "total_goals"))
