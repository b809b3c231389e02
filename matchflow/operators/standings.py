"""League standings and the form of teams, from prepared matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON_FIRST_MONTH = 8
FORM = ["played", "points", "goal_difference"]


def _outcomes() -> tuple[Column, Column, Column]:
    """Matches won, matches drawn, and the points they give."""
    won, drawn = F.count_if(F.col("own") > F.col("other")), F.count_if(F.col("own") == F.col("other"))
    return won, drawn, 3 * won + drawn


def distinct_matches(prepared: DataFrame) -> DataFrame:
    """Matches delivered repeatedly (same date, teams and scores) once each."""
    return prepared.select("date", "home_team", "away_team", "home_goals", "away_goals", "result").distinct()


def team_matches(matches: DataFrame) -> DataFrame:
    """Each match once for its home team and once for its away team, with the
    year its season began and both sides' goals as 64-bit integers."""
    home, away = F.col("home_goals").cast("bigint"), F.col("away_goals").cast("bigint")
    season = F.year("date") - F.when(F.month("date") < SEASON_FIRST_MONTH, 1).otherwise(0)

    def side(team: str, own: Column, other: Column) -> Column:
        return F.struct(F.col(team).alias("team"), own.alias("own"), other.alias("other"))

    return matches.select(season.cast("int").alias("season_start"), "date",
                          F.inline(F.array(side("home_team", home, away), side("away_team", away, home))))


def standings(prepared: DataFrame) -> DataFrame:
    """Matches, points and goals of every team in every season it played."""
    won, drawn, points = _outcomes()
    return team_matches(distinct_matches(prepared)).groupBy("season_start", "team").agg(
        F.count(F.lit(1)).alias("played"), won.alias("won"), drawn.alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"),
        points.alias("points"))


def form_before(prepared: DataFrame) -> DataFrame:
    """Every match with both teams' matches, points and goal difference in the
    season so far, from earlier dates only, and its result.

    Matches are added up per team and day before the running totals, so a
    season is a few hundred rows however often a team plays.
    """
    matches = distinct_matches(prepared)
    days = team_matches(matches).groupBy("season_start", "team", "date").agg(
        F.count(F.lit(1)).alias("played"), _outcomes()[2].alias("points"),
        F.sum(F.col("own") - F.col("other")).alias("goal_difference"))
    earlier = (Window.partitionBy("season_start", "team").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    form = days.select("team", "date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in FORM])
    out = matches
    for side in ("home", "away"):
        own = form.withColumnsRenamed({"team": f"{side}_team"} | {c: f"{side}_{c}" for c in FORM})
        out = out.join(own, [f"{side}_team", "date"])
    return out.select(*matches.columns, *[f"{side}_{c}" for side in ("home", "away") for c in FORM])
