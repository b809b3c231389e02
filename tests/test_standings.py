"""Standings against SQL, and the laws that hold for any league."""

from matchflow.plans.history import league_table
from matchflow.plans.oracle import reference_sql
from tests.conftest import assert_same


def test_standings_match_sql(spark, sf001):
    assert_same(league_table(spark, sf001), reference_sql("standings"), sf001)


def test_wins_and_goals_balance(spark, odd):
    table = league_table(spark, odd).toPandas()
    sums = table.groupby("season_start")[["won", "lost", "goals_for", "goals_against"]].sum()
    assert (table["played"] == table["won"] + table["drawn"] + table["lost"]).all()
    assert (sums["won"] == sums["lost"]).all() and (sums["goals_for"] == sums["goals_against"]).all()
